"""Streaming jobs that process all available input and then stop. Pass the same ``output_dir`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.cluster import resolve_output_dir
from factorloom.plans import scoring
from factorloom.sources.feed import get_value_columns
from factorloom.sources.forecasts import get_model_names
from factorloom.sources.panel import read_panel
from factorloom.sources.tables import read_parquet, table_path
from factorloom.streaming import feed, forecasts
from factorloom.streaming.streams import StreamJob


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid delivery with the saved model, training it first if it does not exist."""
    job = StreamJob(
        table_path(data_dir, "panel_feed"),
        resolve_output_dir(spark, "feed-scores", output_dir),
    )
    model_dir = job.path("ridge")
    if not scoring.is_trained(spark, model_dir):
        scoring.train_model(read_panel(spark, data_dir), model_dir)
    feed.score_deliveries(spark, job, model_dir).awaitTermination()
    return feed.read_scores(spark, job)


def stream_feed_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest delivered version for each stock and month."""
    job = StreamJob(
        table_path(data_dir, "panel_feed"),
        resolve_output_dir(spark, "feed-latest", output_dir),
    )
    value_columns = get_value_columns(read_parquet(spark, job.source))
    feed.upsert_latest_versions(spark, job, value_columns).awaitTermination()
    return feed.read_latest_versions(spark, job, value_columns).select(
        "id", "eom", "delivery_id", "n_versions", "excntry", *value_columns
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's monthly and running out-of-sample R-squared."""
    job = StreamJob(
        table_path(data_dir, "forecasts"),
        resolve_output_dir(spark, "forecast-accuracy", output_dir),
    )
    forecasts.track_accuracy(
        spark, job, get_model_names(read_parquet(spark, job.source))
    ).awaitTermination()
    return forecasts.read_accuracy(spark, job)


def stream_portfolio_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's monthly long-short return, updating it when late rows arrive."""
    job = StreamJob(
        table_path(data_dir, "forecasts"),
        resolve_output_dir(spark, "forecast-returns", output_dir),
    )
    forecasts.track_returns(
        spark, job, get_model_names(read_parquet(spark, job.source))
    ).awaitTermination()
    return forecasts.read_returns(spark, job)
