"""Baseline forecasts that use no features, for benchmarking models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import broadcast_if_small


def with_entity_mean(
    df: DataFrame, train_df: DataFrame, output_col: str = "pred"
) -> DataFrame:
    """Add each stock's mean training target as ``output_col``, the global mean ``y_null``, and ``is_seen``.

    Stocks without training rows fall back to the global mean.
    """
    entity_stats = broadcast_if_small(
        train_df.groupBy("id").agg(F.sum("y").alias("total"), F.count("y").alias("n"))
    )
    global_mean = entity_stats.agg(F.sum("total") / F.sum("n")).scalar()
    entity_mean = F.col("total") / F.col("n")
    return (
        df.join(entity_stats, "id", "left")
        .withColumn("y_null", global_mean)
        .select(
            *df.columns,
            F.coalesce(entity_mean, "y_null").alias(output_col),
            "y_null",
            entity_mean.isNotNull().alias("is_seen"),
        )
    )
