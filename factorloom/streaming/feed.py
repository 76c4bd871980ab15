"""Streaming jobs that consume the supplier feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.cluster import create_literal_table
from factorloom.operators import versions
from factorloom.plans.scoring import Scorer
from factorloom.sources import feed, sinks
from factorloom.streaming.streams import StreamJob, recompute_affected_months

SCORE_SCHEMA = "delivery_id bigint, id bigint, eom date, pred double"


def score_deliveries(
    spark: SparkSession, job: StreamJob, model_dir: str
) -> StreamingQuery:
    """Append a forecast for each valid delivery to the ``scores`` table, exactly once.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ``delivery_id`` stays in state.
    """
    scorer = Scorer.load(spark, model_dir)
    valid_df = feed.parse_feed(
        feed.filter_valid_keys(job.read(spark, feed.build_feed_schema(scorer.features)))
    )
    scores_df = scorer.score(valid_df, ["delivery_id", "id", "eom"]).dropDuplicates(
        ["delivery_id"]
    )
    return job.start(
        scores_df.writeStream.format("parquet").option("path", job.path("scores"))
    )


def read_scores(spark: SparkSession, job: StreamJob) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(job.path("scores"))


def upsert_latest_versions(
    spark: SparkSession, job: StreamJob, value_columns: Sequence[str]
) -> StreamingQuery:
    """Upsert the latest record for each stock and month into the ``latest`` table.

    ``value_columns`` lists the feed's numeric columns. Invalid rows are deduplicated and written to ``rejected``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_rejected_rows(
            feed.rejected(batch_df).distinct(), batch_id, job.path("rejected")
        )
        valid_df = feed.parse_feed(feed.filter_valid_keys(batch_df))
        recompute_affected_months(
            valid_df,
            batch_id,
            job.path("arrivals"),
            job.path("latest"),
            _get_latest_versions,
        )

    return job.start(
        job.read(spark, feed.build_feed_schema(value_columns)).writeStream.foreachBatch(
            upsert_batch
        )
    )


def read_latest_versions(
    spark: SparkSession, job: StreamJob, value_columns: Sequence[str]
) -> DataFrame:
    schema = _get_latest_versions(
        feed.parse_feed(
            create_literal_table(spark, [], feed.build_feed_schema(value_columns))
        )
    ).schema
    return sinks.read_parquet_with_schema(spark, job.path("latest"), schema)


def _get_latest_versions(arrivals: DataFrame) -> DataFrame:
    return versions.get_latest_records(arrivals.dropDuplicates(["delivery_id"]))


def _write_rejected_rows(rejected_df: DataFrame, batch_id: int, path: str) -> None:
    if batch_id > 0:
        existing_df = rejected_df.sparkSession.read.schema(
            "delivery_id bigint, batch bigint"
        ).parquet(path)
        rejected_df = rejected_df.join(
            existing_df.where(existing_df["batch"] < batch_id),
            "delivery_id",
            "left_anti",
        )
    sinks.write_parquet(rejected_df, f"{path}/batch={batch_id}")
