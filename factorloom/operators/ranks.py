"""Exact average ranks of single columns within groups of any size.

A window function sorts each group in one task, which scales poorly on skewed data, such as one month
holding a third of the table. Group sizes are therefore counted first. Large groups are range-partitioned
by value, and each range is ranked separately and offset by the number of rows below it. A value that is
frequent enough to be a cut point needs no sort, since all its rows share one rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import (
    collect_bounded,
    run_concurrently,
    create_literal_table,
    broadcast_if_small,
)
from factorloom.functions.names import nested_literal

MAX_SORTED_ROWS = 200_000
MAX_RANGES = 1 << 16


@dataclass(frozen=True)
class ValueRanges:
    """Cut points that range-partition the large groups by ``column``.

    ``cuts`` holds the cut points of all groups as one array literal in the query plan, so each row only
    needs its group's offset and length, joined from ``places``. ``most_cuts`` is the maximum length.
    """

    by: list[str]
    column: str
    cuts: Column
    places: DataFrame
    most_cuts: int

    @classmethod
    def of(
        cls,
        large_rows: DataFrame,
        by: Sequence[str],
        column: str,
        largest: int,
        max_rows: int,
    ) -> ValueRanges:
        """Build ranges of about ``max_rows`` rows each. ``large_rows`` must have a ``group_rows`` column."""
        cut_points = compute_cut_points(
            large_rows, by, column, compute_range_count(largest, max_rows), max_rows
        )
        cuts, offsets = [], []
        for group in collect_bounded(cut_points, "cut points").to_pylist():
            offsets.append(
                (*(group[name] for name in by), len(cuts), len(group["cuts"]))
            )
            cuts += group["cuts"]
        schema = f"{cut_points.select(*by).schema.toDDL()}, first_cut int, n_cuts int"
        lookup = F.broadcast(
            create_literal_table(cut_points.sparkSession, offsets, schema)
        )
        return cls(
            list(by),
            column,
            nested_literal(cuts, dict(cut_points.dtypes)["cuts"]),
            lookup,
            max(row[-1] for row in offsets),
        )

    def locate(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``range``: 2i for values between cuts i-1 and i, and 2i+1 for values equal to cut i.

        With a left join, rows of small groups get range 0.
        """
        value = F.col(self.column)

        def get_cut(index: Column) -> Column:
            return F.when(
                index < F.col("n_cuts"), F.get(self.cuts, F.col("first_cut") + index)
            )

        binary_search = F.aggregate(
            F.lit([1 << bit for bit in reversed(range(self.most_cuts.bit_length()))]),
            F.lit(0),
            lambda i, stride: F.when(
                get_cut(i + stride - 1) < value, i + stride
            ).otherwise(i),
            lambda i: 2 * i + get_cut(i).eqNullSafe(value).cast("int"),
        )
        range_id = F.when(F.col("n_cuts").isNull(), 0).otherwise(binary_search)
        return (
            rows.join(self.places, self.by, how)
            .withColumn("range", range_id)
            .drop("first_cut", "n_cuts")
        )


def with_ranks(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    largest: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``<column>_rank`` for each non-null column, and ``group_rows``, the size of the group.

    Ranks ascend from 1 and ties get their average rank. ``rows`` is scanned more than once; passing
    ``largest``, an upper bound on the group size, saves one scan.
    """
    largest, max_rows = (
        get_max_group_size(rows, by) if largest is None else largest
    ), max_rows or MAX_SORTED_ROWS
    large_groups = find_large_groups(rows, by, max_rows) if largest > max_rows else None
    if large_groups is None or large_groups.isEmpty():
        ranks = {f"{column}_rank": _average_rank(by, column) for column in columns}
        return rows.withColumns(ranks | {"group_rows": _group_size(by, columns[0])})

    def build_ranges(column: str) -> tuple[ValueRanges, DataFrame]:
        ranges = ValueRanges.of(
            rows.join(large_groups, list(by)), by, column, largest, max_rows
        )
        counts = ranges.locate(rows).groupBy(*by, "range").agg(F.count("*").alias("n"))
        return ranges, broadcast_if_small(compute_range_offsets(counts, by))

    ranked = rows
    for ranges, offsets in run_concurrently(
        rows.sparkSession, [partial(build_ranges, column) for column in columns]
    ):
        ranked = _rank_by_range(
            ranges.locate(ranked.drop("group_rows"), "left"),
            offsets,
            by,
            ranges.column,
            max_rows,
        )
    return ranked


def get_max_group_size(rows: DataFrame, by: Sequence[str]) -> int:
    return rows.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def find_large_groups(rows: DataFrame, by: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows and their ``group_rows``, broadcast if small enough."""
    return broadcast_if_small(
        rows.groupBy(*by)
        .agg(F.count("*").alias("group_rows"))
        .where(F.col("group_rows") > max_rows)
    )


def compute_range_count(largest: int, max_rows: int) -> int:
    return min(math.ceil(largest / max_rows), MAX_RANGES)


def centred_rank(rank_col: str) -> Column:
    """Return the rank minus the mean rank of its group."""
    return F.col(rank_col) - (F.col("group_rows") + 1) / 2


def compute_cut_points(
    rows: DataFrame, by: Sequence[str], column: str, n_ranges: int, max_rows: int
) -> DataFrame:
    """Return sorted, distinct ``cuts`` that split each group's ``group_rows`` into ranges of about ``max_rows``.

    The cut points are approximate, which affects only load balancing.
    """
    probabilities = nested_literal(
        [i / n_ranges for i in range(n_ranges + 1)], "array<double>"
    )
    quantiles = F.percentile_approx(column, probabilities, 10 * n_ranges).alias("cuts")
    stride = F.greatest(F.floor(n_ranges * max_rows / F.col("group_rows")), F.lit(1))
    downsampled_cuts = F.array_distinct(F.filter("cuts", lambda _, i: i % stride == 0))
    return (
        rows.groupBy(*by, "group_rows")
        .agg(quantiles)
        .select(*by, downsampled_cuts.alias("cuts"))
    )


def compute_range_offsets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``range_rows``, ``rows_below`` and ``group_rows`` from the row count ``n`` of each ``range``."""
    group_window = Window.partitionBy(*by)
    return counts.select(
        *by,
        "range",
        F.col("n").alias("range_rows"),
        (F.sum("n").over(group_window.orderBy("range")) - F.col("n")).alias(
            "rows_below"
        ),
        F.sum("n").over(group_window).alias("group_rows"),
    )


def _average_rank(partition_cols: Sequence[str], column: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(column)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def _group_size(partition_cols: Sequence[str], column: str) -> Column:
    """Count the rows per partition, using the same ordering as the ranks so both share one window operator."""
    window = Window.partitionBy(*partition_cols).orderBy(column)
    return F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _rank_by_range(
    bucketed: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    column: str,
    max_rows: int,
) -> DataFrame:
    range_keys = [*by, "range"]
    rank_col = f"{column}_rank"
    offset = F.coalesce("rows_below", F.lit(0))
    large_ties = broadcast_if_small(
        offsets.where((F.col("range") % 2 == 1) & (F.col("range_rows") > max_rows))
    )
    has_large_ties = not large_ties.isEmpty()
    to_sort = (
        bucketed.join(large_ties, range_keys, "left_anti")
        if has_large_ties
        else bucketed
    )
    ranked = to_sort.join(offsets, range_keys, "left").withColumns(
        {
            rank_col: offset + _average_rank(range_keys, column),
            "group_rows": F.coalesce("group_rows", _group_size(range_keys, column)),
        }
    )
    if has_large_ties:
        ranked = ranked.unionByName(
            bucketed.join(large_ties, range_keys).withColumn(
                rank_col, offset + (F.col("range_rows") + 1) / 2
            )
        )
    return ranked.drop("range", "range_rows", "rows_below")
