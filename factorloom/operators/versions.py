"""Append, deduplicate and upsert versioned deliveries of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import broadcast_if_small
from factorloom.functions.names import quoted

KEY_COLUMNS = ["id", "eom"]
VERSION_COLUMNS = ["stated_at", "delivery_id"]


def append(panel: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union both DataFrames by name, keeping only the panel's columns and filling missing ones with null."""
    return panel.unionByName(new_rows, allowMissingColumns=True).selectExpr(
        *map(quoted, panel.columns)
    )


def get_latest_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest record per stock and month, with the count of its distinct deliveries as ``n_versions``.

    Uses an aggregation rather than a window, so a key with many versions is reduced before the shuffle.
    """
    payload = F.expr(
        f"struct({', '.join(map(quoted, deliveries.drop(*KEY_COLUMNS).columns))})"
    )
    latest_record = F.max_by(payload, F.struct(*VERSION_COLUMNS)).alias("newest")
    return (
        deliveries.groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("n_versions"), latest_record)
        .select(*KEY_COLUMNS, "n_versions", "newest.*")
    )


def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df``, replacing all target rows of a key unless the target version is the same or newer.

    Target rows that did not come from a delivery have a null version, which counts as the oldest. Only keys
    and versions are compared; the target rows are not shuffled if the changed keys are few enough to broadcast.
    """
    target_versions = target_df.where(F.col("delivery_id").isNotNull()).select(
        *KEY_COLUMNS, F.struct(*VERSION_COLUMNS).alias("held")
    )
    is_newer = F.col("held").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("held"))
    changed_df = updates_df.join(target_versions, KEY_COLUMNS, "left").where(is_newer)
    unchanged_df = target_df.join(
        broadcast_if_small(changed_df.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti"
    )
    return append(unchanged_df.selectExpr(*map(quoted, target_df.columns)), changed_df)
