"""Exact order statistics for every feature, without a global sort or a shuffle of the rows.

Spark's ``percentile`` collects a group's distinct values in one buffer. This module uses radix selection
instead. Doubles with the same leading bits form a range, so a histogram over those bits identifies the
range containing a target rank. The next pass refines only that range, until a single value remains.
Tasks shuffle histograms rather than rows, so one huge group costs the same as many small ones. Two passes
suffice for half a million rows per group, and no input needs more than six.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from factorloom.cluster import collect_bounded
from factorloom.operators import matrices
from factorloom.operators.matrices import VectorMap, LazyVectors, unchanged

# Number of trailing bits of a double ignored in each pass. The first pass has four bins per power of two.
IGNORED_BITS = (50, 40, 30, 20, 10, 0)
# With many ranks, most of those bins would need refining. A finer first pass leaves few bins to refine,
# and resolves most ranks when ``slack`` allows an approximate result.
IGNORED_BITS_FOR_CUTS = (48, 42, 32, 21, 10, 0)
# A range with at most this many values is resolved in one pass, using one bin per distinct value.
MAX_LISTED_VALUES = 1 << 16
MAX_LISTED_PER_CUT = 32
# When at most this many features have unresolved ranges, only those features are sent to the Python workers.
MAX_SELECTED_FEATURES = 32
BIN_FIELDS = "pos int, parent double, bin long, n long, low double, high double"
POWER_SUMS = ("s0", "s1", "s2", "s3")
MOMENTS = ("mean", "variance", "third_moment", "span")
MEDIAN_RANKS = {"median_floor": "(n_values - 1) div 2", "median_ceil": "n_values div 2"}

# A feature's sorted finite values followed by NaN, and the row count of each (None if every count is one).
ColumnCounts = tuple[np.ndarray, np.ndarray | None]
# Feature position, lower bound of the range being refined, bits to ignore, and the range's values and counts.
ColumnSlice = tuple[int, float, int, np.ndarray, np.ndarray | None]


def order_statistics(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    ranks: Mapping[str, str],
    max_listed: int = MAX_LISTED_VALUES,
    inputs: VectorMap = unchanged,
    slack: float = 0.0,
    parts: DataFrame | None = None,
    moments: bool = False,
    passes: Sequence[int] = IGNORED_BITS,
) -> pd.DataFrame:
    """Return the finite values at the given zero-based ranks for each element of ``inputs(key, x)``.

    ``ranks`` maps names to SQL expressions over ``n_values`` (the number of finite values) and
    ``n_rows``. The result is indexed by key and ``pos``. It has both counts and one column per name,
    which is NaN if no value has that rank. The result and the state kept between passes are both
    only a few numbers per feature.

    ``slack`` is the relative rank error: a returned value's rank may be lower than requested by that
    fraction of the values. The result is still deterministic, regardless of row order or partitioning.

    Rows shared by several keys need not be duplicated. They can have a ``part`` column instead of the
    key columns, with ``parts`` as a small lookup table that maps each ``part`` to its keys.

    ``rows`` may yield ``ValueCounts`` in ascending order, with missing values last as NaN. In that case
    no pass needs to sort.

    If ``moments`` is set, the first pass also computes the ``MOMENTS`` of the finite values.
    """
    feature_keys = [*by, "pos"]
    owners = (
        None if parts is None else collect_bounded(parts.select(*by, "part"), "parts")
    )
    schema = matrices.keyed_schema(rows if parts is None else parts, by, BIN_FIELDS)
    histogram_fn = partial(_build_histogram, rows, by, owners, schema, inputs)
    first_bits, *later_bits = passes
    feature_window = _ascending_window(feature_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "n_rows": F.sum("n").over(feature_window),
        "n_values": F.expr("sum(if(low IS NULL, 0, n))").over(feature_window),
    }
    bins = histogram_fn(first_bits, powers=moments).withColumns(
        counts | {"below": _count_below(feature_keys)}
    )
    if moments:
        bins = _with_central_moments(bins, feature_window)
    stack_args = ", ".join(f"'{name}', bigint({rank})" for name, rank in ranks.items())
    ranges = _find_rank_bins(
        bins.selectExpr("*", f"stack({len(ranks)}, {stack_args}) AS (name, rank)"),
        feature_keys,
    )
    moment_cols = list(MOMENTS if moments else ())
    moment_stats = (
        ranges.select([*feature_keys, *moment_cols])
        .to_pandas()
        .drop_duplicates(feature_keys)
        .set_index(feature_keys)
    )
    ranges = ranges.drop_columns(moment_cols)

    resolved = []
    is_unresolved = pc.field("low").is_valid() & (pc.field("low") < pc.field("high"))
    # Without the casts, Arrow compares in single precision and rejects counts above 2^24.
    is_unresolved &= (
        pc.field("n").cast("double") > pc.field("n_values").cast("double") * slack
    )
    for ignored_bits in later_bits:
        if not ranges.filter(is_unresolved).num_rows:
            break
        resolved.append(ranges.filter(~is_unresolved))
        ranges = _refine_ranges(
            rows.sparkSession,
            histogram_fn,
            by,
            ranges.filter(is_unresolved),
            ignored_bits,
            max_listed,
        )

    final_ranges = pa.concat_tables(
        [*resolved, ranges], promote_options="default"
    ).to_pandas()
    values = final_ranges.pivot(
        index=[*feature_keys, *counts], columns="name", values="low"
    ).reindex(columns=list(ranks))
    return values.reset_index(list(counts)).assign(**moment_stats)


def compute_cut_matrices(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    ranks: Sequence[str],
    inputs: VectorMap = unchanged,
    slack: float = 0.0,
) -> dict[tuple, np.ndarray]:
    """Compute :func:`order_statistics` at many ``ranks``, returning a matrix per key with one row per input."""
    named_ranks = {f"cut_{i}": rank for i, rank in enumerate(ranks)}
    stats = order_statistics(
        rows,
        by,
        named_ranks,
        MAX_LISTED_PER_CUT,
        inputs,
        slack,
        passes=IGNORED_BITS_FOR_CUTS,
    )
    stats, cuts_by_key = stats.sort_index(), {}
    for (*key, _), cuts in zip(
        stats.index.to_frame().itertuples(index=False),
        stats[list(named_ranks)].to_numpy(),
    ):
        cuts_by_key.setdefault(tuple(key), []).append(cuts)
    return {key: np.array(key_cuts) for key, key_cuts in cuts_by_key.items()}


def _with_central_moments(bins: DataFrame, feature_window: WindowSpec) -> DataFrame:
    """Add ``MOMENTS`` by shifting the power sums from their centres (``parent``) to the feature mean and summing."""

    def average(term_sql: str) -> Column:
        return F.try_divide(
            F.expr(f"sum({term_sql})").over(feature_window),
            F.sum("s0").over(feature_window),
        )

    centred = bins.withColumn("mean", average("s0 * parent + s1")).withColumn(
        "gap", F.expr("parent - mean")
    )
    return centred.withColumns(
        {
            "variance": average("s2 + gap * (2 * s1 + gap * s0)"),
            "third_moment": average("s3 + gap * (3 * s2 + gap * (3 * s1 + gap * s0))"),
            "span": F.max("high").over(feature_window)
            - F.min("low").over(feature_window),
        }
    )


def _refine_ranges(
    spark: SparkSession,
    histogram_fn: Callable,
    by: Sequence[str],
    ranges: pa.Table,
    ignored_bits: int,
    max_listed: int,
) -> pa.Table:
    """Run one pass that narrows each range to the bin containing its target rank."""
    feature_keys = [*by, "pos"]
    ranges_by_key = {
        key: {
            (r.pos, r.low, r.high, ignored_bits * (r.n > max_listed))
            for r in matrices.records(ranges.take(indices))
        }
        for key, indices in matrices.group_row_indices(ranges, by)
    }
    parents = spark.createDataFrame(
        ranges.drop_columns(["n", "high"]).rename_columns({"low": "parent"})
    )
    bins = (
        histogram_fn(ignored_bits, spark.sparkContext.broadcast(ranges_by_key))
        .withColumn("below_in_parent", _count_below([*feature_keys, "parent"]))
        .join(F.broadcast(parents), [*feature_keys, "parent"])
        .withColumn("below", F.expr("below + below_in_parent"))
    )
    return _find_rank_bins(bins, feature_keys)


def _ascending_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.asc_nulls_last("low"))


def _count_below(keys: Sequence[str]) -> Column:
    return F.sum("n").over(
        _ascending_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n")


def _find_rank_bins(bins: DataFrame, feature_keys: Sequence[str]) -> pa.Table:
    """Collect the bin containing each ``rank``. Missing values sort last, so ranks past the finite values give null."""
    matching_bins = bins.where("rank >= below AND rank < below + n")
    columns = [
        *feature_keys,
        "n_rows",
        "n_values",
        "name",
        "rank",
        "low",
        "high",
        "n",
        "below",
    ]
    columns += [name for name in MOMENTS if name in bins.columns]
    return collect_bounded(matching_bins.selectExpr(*columns), "quantile ranges")


def _build_histogram(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    owners: pa.Table | None,
    schema: StructType,
    inputs: VectorMap,
    ignored_bits: int,
    ranges: Broadcast | None = None,
    powers: bool = False,
) -> DataFrame:
    """Compute the count, min and max per bin, over all values or only those within ``ranges``.

    If ``powers`` is set, the :func:`_compute_power_sums` results for all values are appended as zero-count bins.
    """
    group_cols = by if owners is None else ["part"]
    sum_cols = POWER_SUMS if powers else ()
    schema = StructType(
        [*schema, *(StructField(name, DoubleType()) for name in sum_cols)]
    )
    index_by_pos = {}
    if ranges is not None and inputs is unchanged and not isinstance(rows, LazyVectors):
        unresolved_positions = sorted(
            {pos for key_ranges in ranges.value.values() for pos, *_ in key_ranges}
        )
        if len(unresolved_positions) <= MAX_SELECTED_FEATURES:
            rows = rows.withColumn(
                "x", F.array(*(F.get("x", pos) for pos in unresolved_positions))
            )
            index_by_pos = {
                pos: index for index, pos in enumerate(unresolved_positions)
            }

    def get_output_keys(
        group: tuple, group_keys: pa.Table
    ) -> list[tuple[tuple, pa.Table]]:
        if owners is None:
            return [(group, group_keys.select(list(by)))]
        keys = owners.filter(pc.equal(owners["part"], group[0])).select(by)
        return [
            (key, keys.take(indices))
            for key, indices in matrices.group_row_indices(keys, by)
        ]

    def make_column_getter(
        group: tuple, x: np.ndarray | matrices.ValueCounts
    ) -> tuple[int, Callable[[int], ColumnCounts]]:
        if isinstance(x, list):
            return len(x), x.__getitem__
        columns = inputs(group, x).T
        if ranges is None:
            columns = np.ascontiguousarray(columns)
        return len(columns), cache(
            lambda pos: (_sort_finite(columns[index_by_pos.get(pos, pos)]), None)
        )

    def count_bins(groups: matrices.Groups) -> matrices.Batches:
        for group, group_keys, x in groups:
            output_keys = [
                pair
                for pair in get_output_keys(group, group_keys)
                if ranges is None or pair[0] in ranges.value
            ]
            if not output_keys:
                continue
            n_features, get_sorted_column = make_column_getter(group, x)
            if ranges is None:
                value_counts = list(map(get_sorted_column, range(n_features)))
                bins = _bin_runs(
                    [
                        (pos, 0.0, ignored_bits, *column)
                        for pos, column in enumerate(value_counts)
                    ]
                )
                if powers:
                    combined = pa.concat_tables(
                        map(pa.table, (bins, _compute_power_sums(value_counts))),
                        promote_options="default",
                    )
                    bins = dict(
                        zip(combined.column_names, combined.combine_chunks().columns)
                    )
            for key, keys in output_keys:
                if ranges is not None:
                    bins = _bin_runs(
                        [
                            _slice_column(get_sorted_column, *range_spec)
                            for range_spec in ranges.value.get(key, ())
                        ]
                    )
                if bins:
                    yield from matrices.keyed_table(keys, **bins).to_batches()

    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    return (
        LazyVectors.of(rows, group_cols)
        .map(count_bins, schema)
        .groupBy(*by, "pos", "parent", "bin")
        .agg(*(F.sum(name).alias(name) for name in ("n", *sum_cols)), *bounds)
    )


def _compute_power_sums(value_counts: Sequence[ColumnCounts]) -> dict:
    """Compute each feature's power sums of order 0 to 3, over its deviations from a centre (``parent``).

    The centre is the mean, rounded to roughly the mean absolute deviation. It is close enough to avoid
    precision loss, and coarse enough that most blocks share it, so their sums combine before the shuffle.
    """

    def compute_column_sums(values: np.ndarray, counts: np.ndarray | None) -> tuple:
        def weighted_sum(terms: np.ndarray) -> float:
            return (terms if counts is None else terms * counts[: len(terms)]).sum()

        n = weighted_sum(np.isfinite(values))
        values = values[: values.searchsorted(np.inf)]
        mean = weighted_sum(values) / max(n, 1) + 0.0
        mean_abs_dev = weighted_sum(np.abs(values - mean)) / max(n, 1)
        step = np.ldexp(0.5, np.frexp(mean_abs_dev)[1])
        centre = np.round(mean / step) * step if mean_abs_dev > 0 else mean
        deviations = values - centre
        squares = deviations * deviations
        return (
            centre,
            n,
            weighted_sum(deviations),
            weighted_sum(squares),
            weighted_sum(squares * deviations),
        )

    centres, *sums = np.array(
        [compute_column_sums(*column) for column in value_counts], float
    ).T
    bins = {
        "pos": np.arange(len(value_counts), dtype=np.int32),
        "parent": centres,
        "n": np.zeros(len(value_counts), int),
    }
    return bins | dict(zip(POWER_SUMS, sums))


def _sort_finite(column: np.ndarray) -> np.ndarray:
    """Return the sorted values, with non-finite ones last as NaN. Adding 0.0 normalizes -0.0 to 0.0."""
    values = column + 0.0
    values[~np.isfinite(values)] = np.nan
    values.sort()
    return values


def _slice_column(
    get_sorted_column: Callable[[int], ColumnCounts],
    pos: int,
    low: float,
    high: float,
    bits: int,
) -> ColumnSlice:
    values, counts = get_sorted_column(pos)
    in_range = slice(values.searchsorted(low), values.searchsorted(high, "right"))
    return (
        pos,
        low,
        bits,
        values[in_range],
        None if counts is None else counts[in_range],
    )


def _bin_runs(slices: Sequence[ColumnSlice]) -> dict:
    """Build one bin per run of values with equal leading bits in each sorted column slice."""
    if not any(len(values) for *_, values, _ in slices):
        return {}
    positions, parents, bits, columns, counts = zip(*slices)
    offsets = np.cumsum([0, *map(len, columns)])
    values = np.concatenate(columns)
    bins = values.view(np.int64) >> (
        np.repeat(bits, np.diff(offsets)) if len(set(bits)) > 1 else bits[0]
    )
    is_boundary = np.r_[True, bins[1:] != bins[:-1], True]
    is_boundary[offsets] = True
    edges = np.flatnonzero(is_boundary)
    starts, ends = edges[:-1], edges[1:]
    slice_indices = offsets.searchsorted(starts, "right") - 1
    return {
        "pos": np.take(positions, slice_indices).astype(np.int32),
        "parent": np.take(parents, slice_indices),
        "bin": np.where(np.isnan(values[starts]), np.iinfo(np.int64).max, bins[starts]),
        "n": (
            ends - starts
            if counts[0] is None
            else np.add.reduceat(np.concatenate(counts), starts, dtype=np.int64)
        ),
        "low": pa.array(values[starts], from_pandas=True),
        "high": pa.array(values[ends - 1], from_pandas=True),
    }
