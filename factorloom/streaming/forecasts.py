"""Streaming jobs that monitor model performance as forecasts and realised returns arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorloom.functions.numeric import is_finite
from factorloom.functions.statistics import r_squared
from factorloom.operators import portfolio
from factorloom.operators.evaluation import WINDOW_SECTION_KEYS
from factorloom.sources import forecasts, sinks
from factorloom.streaming.streams import StreamJob, recompute_affected_months

ACCURACY_SCHEMA = "model string, eom date, n_rows bigint, mse double, oos_r2 double, running_r2 double"
RETURN_SCHEMA = "model string, window_no int, eom date, n_rows bigint, ret double, market_ret double"


def track_accuracy(
    spark: SparkSession, job: StreamJob, models: Sequence[str]
) -> StreamingQuery:
    """Maintain each model's monthly and cumulative R-squared in the ``accuracy`` table.

    Squared errors are additive, so the state is only three values per model and month and needs no watermark.
    A late row changes the cumulative value of every later month, so each batch overwrites the whole (small) table.
    """
    long_df = forecasts.to_long(
        job.read(spark, forecasts.build_forecast_schema(models))
    ).where(is_finite("y_null"))
    error_sums_df = long_df.groupBy("model", "eom").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.pow(F.col("y") - F.col("pred"), 2)).alias("sse"),
        F.sum(F.pow(F.col("y") - F.col("y_null"), 2)).alias("sse_null"),
    )

    def write_accuracy(monthly_df: DataFrame, _: int) -> None:
        running_window = Window.partitionBy("model").orderBy("eom")
        accuracy_df = monthly_df.select(
            "model",
            "eom",
            "n_rows",
            (F.col("sse") / F.col("n_rows")).alias("mse"),
            r_squared(F.col("sse"), F.col("sse_null")).alias("oos_r2"),
            r_squared(
                F.sum("sse").over(running_window),
                F.sum("sse_null").over(running_window),
            ).alias("running_r2"),
        )
        sinks.write_parquet(accuracy_df, job.path("accuracy"))

    return job.start(
        error_sums_df.writeStream.outputMode("complete").foreachBatch(write_accuracy)
    )


def read_accuracy(spark: SparkSession, job: StreamJob) -> DataFrame:
    return sinks.read_parquet_with_schema(
        spark, job.path("accuracy"), StructType.fromDDL(ACCURACY_SCHEMA)
    )


def track_returns(
    spark: SparkSession, job: StreamJob, models: Sequence[str]
) -> StreamingQuery:
    """Maintain each model's demeaned long-short return per window and month in the ``returns`` table.

    A late row changes every portfolio weight in its month, so affected months are recomputed in full.
    """

    def compute_monthly_returns(df: DataFrame) -> DataFrame:
        return portfolio.demeaned_returns(
            forecasts.to_long(df), WINDOW_SECTION_KEYS, materialise=False
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        recompute_affected_months(
            batch_df,
            batch_id,
            job.path("arrivals"),
            job.path("returns"),
            compute_monthly_returns,
        )

    return job.start(
        job.read(
            spark, forecasts.build_forecast_schema(models)
        ).writeStream.foreachBatch(upsert_batch)
    )


def read_returns(spark: SparkSession, job: StreamJob) -> DataFrame:
    return sinks.read_parquet_with_schema(
        spark, job.path("returns"), StructType.fromDDL(RETURN_SCHEMA)
    )
