"""Incrementally load feeds into Parquet panel tables by upsert or append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.cluster import checkpoint, run_concurrently
from factorloom.operators import versions
from factorloom.operators.windows import get_observed_months
from factorloom.sources import feed as feeds
from factorloom.sources import sinks
from factorloom.sources.batches import BatchStore
from factorloom.sources.panel import Panel


def merge_feed(panel: Panel, feed: DataFrame, output_dir: str) -> DataFrame:
    """Upsert ``feed`` into the table ``<output_dir>/panel`` and return that table.

    The first run writes ``panel`` with the feed merged in. Later runs overwrite only the affected month
    partitions. The latest version of each record is kept across feeds, so feeds can arrive out of order
    or be replayed. Invalid deliveries are deduplicated and quarantined in ``rejected``.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/panel"
    updates_df, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                versions.get_latest_records(
                    feeds.parse_feed(feeds.filter_valid_keys(feed))
                ).drop("n_versions")
            ),
            lambda: _quarantine_rejected(feed, output_dir),
        ],
    )
    null_version_columns = {
        name: F.lit(None).cast(updates_df.schema[name].dataType)
        for name in versions.VERSION_COLUMNS
    }
    base_df = panel.roles.restore(panel.cleaned()).withColumns(null_version_columns)
    if sinks.is_committed(spark, path):
        _upsert_months(spark, updates_df, path, f"{output_dir}/staged", base_df.schema)
    else:
        sinks.write_months(
            versions.upsert(base_df, updates_df), path, keep_others=False
        )
    return sinks.read_parquet_with_schema(spark, path, base_df.schema)


def append_feed(
    panel: Panel, feed: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Append new valid deliveries to ``appended_panel``, which is initialised from ``panel`` on the first run.

    Returns that table and all ``deliveries`` ingested so far. Invalid deliveries are quarantined in
    ``rejected``. Each feed is committed to all three tables as one atomic batch, so rerunning after a
    failure at any point stores every delivery exactly once.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/appended_panel"
    base_df = panel.roles.restore(panel.rows)
    deliveries_df = feeds.parse_unique_deliveries(feeds.filter_valid_keys(feed))
    if not sinks.is_committed(spark, path):
        sinks.write_parquet(base_df, path)
    store = BatchStore(spark, output_dir)

    def filter_new_deliveries(df: DataFrame, table_name: str) -> DataFrame:
        return df.join(
            store.read(table_name, df.select("delivery_id").schema),
            "delivery_id",
            "left_anti",
        )

    new_deliveries_df = checkpoint(filter_new_deliveries(deliveries_df, "deliveries"))
    store.append(
        {
            "appended_panel": versions.append(base_df.limit(0), new_deliveries_df).to(
                base_df.schema.toNullable()
            ),
            "deliveries": new_deliveries_df,
            "rejected": filter_new_deliveries(
                feeds.rejected(feed).distinct(), "rejected"
            ),
        }
    )
    return store.read("appended_panel", base_df.schema), store.read(
        "deliveries", deliveries_df.schema
    )


def _quarantine_rejected(feed: DataFrame, output_dir: str) -> None:
    sinks.append_new_keys(
        feeds.rejected(feed).distinct(), f"{output_dir}/rejected", "delivery_id"
    )


def _upsert_months(
    spark: SparkSession,
    updates_df: DataFrame,
    path: str,
    staging_path: str,
    schema: StructType,
) -> None:
    """Upsert ``updates_df`` into the affected month partitions, after recovering any interrupted write.

    Partition overwrites are not atomic, so each month's new rows are first written in full to ``staging_path``.
    """
    if sinks.is_committed(spark, staging_path):
        staged_df = sinks.read_parquet_with_schema(spark, staging_path, schema)
        existing_df = sinks.read_parquet_with_schema(spark, path, schema).where(
            F.col("eom").isin(get_observed_months(staged_df))
        )
        incomplete_months = get_observed_months(
            staged_df.groupBy("eom")
            .count()
            .subtract(existing_df.groupBy("eom").count())
        )
        if incomplete_months:
            sinks.write_months(
                staged_df.where(F.col("eom").isin(incomplete_months)), path
            )
    affected_df = sinks.read_parquet_with_schema(spark, path, schema).where(
        F.col("eom").isin(get_observed_months(updates_df))
    )
    sinks.write_months(
        sinks.write_parquet(versions.upsert(affected_df, updates_df), staging_path),
        path,
    )
