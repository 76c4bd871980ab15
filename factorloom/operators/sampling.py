"""Deterministic uniform sampling with an exact sample size per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint, broadcast_if_small
from factorloom.functions.names import quoted
from factorloom.operators.ranks import compute_range_offsets

RANGE_BITS = 12
COPIES_PER_TASK = 100_000
# With this margin, the probability that too few rows pass the hash threshold is below 1e-20.
OVERSAMPLING_STDDEVS = 10


def sample_per_group(
    rows: DataFrame, by: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, numbered by ``draw_no`` from 1.

    Rows are ordered by a hash of their content, so input order does not matter and any prefix of the
    sample is also uniform. Duplicate rows are numbered and hashed separately, which takes one shuffle.
    Only rows below a hash threshold, slightly more than ``size`` per group, are checkpointed and then
    sorted within each hash range.
    """
    columns = [quoted(name) for name in rows.columns]
    oversample_size = size + OVERSAMPLING_STDDEVS * (
        math.sqrt(size) + OVERSAMPLING_STDDEVS
    )
    fractions = broadcast_if_small(
        rows.groupBy(*by).agg((oversample_size / F.count("*")).alias("share"))
    )
    distinct_rows = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .join(fractions, list(by))
    )
    chunks = distinct_rows.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_TASK)))
    )
    is_overflow = F.col("first_copy") > 1
    last_copy = F.least(F.col("first_copy") + (COPIES_PER_TASK - 1), "copies")
    candidates = checkpoint(
        chunks.where(~is_overflow)
        .unionByName(
            chunks.where(is_overflow).repartition(
                rows.sparkSession.sparkContext.defaultParallelism
            )
        )
        .withColumn("copy", F.explode(F.sequence("first_copy", last_copy)))
        .withColumn("ticket", F.xxhash64(F.lit(seed), "copy", *columns))
        .where(F.col("ticket") / 2.0**64 + 0.5 <= F.col("share"))
        .withColumn("range", F.shiftright("ticket", 64 - RANGE_BITS))
    )
    offsets = compute_range_offsets(
        candidates.groupBy(*by, "range").agg(F.count("*").alias("n")), by
    )
    selected_ranges = broadcast_if_small(
        offsets.where(F.col("rows_below") < size).select(*by, "range", "rows_below")
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*by, "range").orderBy("ticket", "copy", *columns)
    )
    return (
        candidates.join(selected_ranges, [*by, "range"])
        .select(
            *columns, (F.col("rows_below") + rank_in_range).cast("int").alias("draw_no")
        )
        .where(F.col("draw_no") <= size)
    )
