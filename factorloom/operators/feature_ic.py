"""Information coefficients: the monthly rank correlation between a feature and next month's returns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import statistics
from factorloom.functions.numeric import ratio_or_zero
from factorloom.operators import matrices
from factorloom.operators.ranks import (
    MAX_SORTED_ROWS,
    ValueRanges,
    find_large_groups,
    get_max_group_size,
    with_ranks,
)
from factorloom.operators.vector_ranks import (
    centred_ranks,
    rank_vectors,
    max_rows_per_matrix,
)

MIN_MONTH_ROWS = 30
TASKS_PER_TIE = 1024
RANK_SUM_FIELDS = (
    "pos int, n_rows long, n_pairs long, a double, aa double, ab double, bb double"
)

RowExpander = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def compute_monthly_ic(
    rows: DataFrame,
    n_features: int,
    by: Sequence[str] = (),
    min_rows: int = MIN_MONTH_ROWS,
    expand: RowExpander = _identity,
) -> DataFrame:
    """Compute the Spearman correlation ``ic`` with the finite target ``y`` for each feature (``pos``) and month.

    Both sides are ranked over the ``n_pairs`` rows, out of ``n_rows``, where the feature is present. ``ic`` is null
    if the month has fewer than ``min_rows`` rows or either side is constant. The target is shuffled and sorted
    once for all features, and tasks return sums rather than ranks.

    When keys overlap, ``expand`` can replicate each row for the keys that use its month and preprocess its
    ``x``. A month that fits in one task is then shuffled only once for all of those keys.
    """
    month_keys = [*by, "eom"]
    max_rows = max_rows_per_matrix(n_features)
    input_keys = [name for name in month_keys if name in rows.columns]
    rows = rows.select(*input_keys, "y", "x")
    max_group_size = get_max_group_size(rows, input_keys)

    def aggregate_months(batches: matrices.Batches) -> matrices.Batches:
        for chunks in matrices.iter_sorted_groups(batches, month_keys):
            yield from _compute_rank_sums(
                centred_ranks(pa.concat_tables(chunks)), month_keys
            ).to_batches()

    def aggregate_small_groups(small_rows: DataFrame) -> DataFrame:
        partitioned = (
            expand(small_rows.repartition(*input_keys))
            .select(*month_keys, "y", "x")
            .sortWithinPartitions(*month_keys)
        )
        return matrices.map_batches(
            partitioned,
            aggregate_months,
            matrices.keyed_schema(partitioned, month_keys, RANK_SUM_FIELDS),
        )

    if max_group_size <= max_rows:
        sums = aggregate_small_groups(rows)
    else:
        large_groups = find_large_groups(rows, input_keys, max_rows)
        large_rows = expand(rows.join(large_groups, input_keys)).select(
            *month_keys, "y", "x", "group_rows"
        )
        large_sums = _compute_rank_sums_by_range(
            large_rows, month_keys, n_features, max_group_size
        )
        sums = (
            aggregate_small_groups(rows.join(large_groups, input_keys, "left_anti"))
            .drop("a")
            .unionByName(large_sums)
        )
    ic = F.when(
        F.col("n_rows") >= min_rows,
        statistics.correlation_from_sums(F.col("ab"), F.col("aa"), F.col("bb")),
    )
    return sums.select(*month_keys, "pos", "n_rows", "n_pairs", ic.alias("ic"))


def _compute_rank_sums(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Compute per-feature sums from feature ranks ``a`` (given in ``x``) and target ranks ``b`` (centred within ``rows``)."""
    _, tie_group = np.unique(rows["y"].to_numpy(), return_inverse=True)
    sums = []
    for ranks in matrices.to_matrix(rows["x"]).T:
        is_present = ~np.isnan(ranks)
        a = ranks[is_present]
        counts = np.bincount(tie_group[is_present])
        b = (np.cumsum(counts) - (counts + len(a)) / 2)[tie_group[is_present]]
        sums.append(
            (len(rows), len(a), a.sum(), (a * a).sum(), (a * b).sum(), (b * b).sum())
        )
    columns = dict(zip(("n_rows", "n_pairs", "a", "aa", "ab", "bb"), zip(*sums)))
    return matrices.keyed_table(
        rows.select(keys), pos=np.arange(len(sums), dtype=np.int32), **columns
    )


def _compute_rank_sums_by_range(
    rows: DataFrame, month_keys: Sequence[str], n_features: int, max_group_size: int
) -> DataFrame:
    """Compute rank sums for oversized months per target range, then shift them by each range's mean rank.

    In a range holding a single tied value all centred target ranks are 0, so its rows can be salted
    across tasks and summed in arbitrary chunks.
    """
    range_keys = [*month_keys, "range"]

    def aggregate_ranges(batches: matrices.Batches) -> matrices.Batches:
        for chunks in matrices.iter_sorted_groups(batches, range_keys):
            buffered = []
            for chunk in chunks:
                if chunk["range"][0].as_py() % 2:
                    yield from _compute_rank_sums(chunk, range_keys).to_batches()
                else:
                    buffered.append(chunk)
            if buffered:
                yield from _compute_rank_sums(
                    pa.concat_tables(buffered), range_keys
                ).to_batches()

    ranges = ValueRanges.of(
        rows, month_keys, "y", max_group_size, max_rows_per_matrix(n_features)
    )
    bucketed = ranges.locate(
        rank_vectors(
            rows.drop("group_rows"),
            month_keys,
            n_features,
            centred=True,
            largest=max_group_size,
        )
    )
    salt = F.pmod(F.hash("x"), F.lit(TASKS_PER_TIE)) * (F.col("range") % 2)
    partitioned = bucketed.repartition(*range_keys, salt).sortWithinPartitions(
        *range_keys
    )
    partial_sums = matrices.map_batches(
        partitioned,
        aggregate_ranges,
        matrices.keyed_schema(bucketed, range_keys, RANK_SUM_FIELDS),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in partial_sums.drop(*range_keys, "pos").columns
    ]

    feature_window = Window.partitionBy(*month_keys, "pos")
    n = F.col("n_pairs")
    shift = F.col("shift")
    return (
        partial_sums.groupBy(*range_keys, "pos")
        .agg(*sum_exprs)
        .withColumn(
            "shift",
            F.sum(n).over(feature_window.orderBy("range"))
            - (n + F.sum(n).over(feature_window)) / 2,
        )
        .withColumns(
            {
                "ab": F.col("ab") + shift * F.col("a"),
                "bb": F.col("bb") + n * shift * shift,
            }
        )
        .groupBy(*month_keys, "pos")
        .agg(*sum_exprs)
        .drop("a")
    )


def compute_mean_ic(
    rows: DataFrame,
    n_features: int,
    by: Sequence[str] = (),
    min_rows: int = MIN_MONTH_ROWS,
    expand: RowExpander = _identity,
) -> DataFrame:
    """Compute the unweighted mean ``ic`` per key and feature over its ``n_months`` non-null months. Expects complete vectors."""
    return (
        compute_monthly_ic(rows, n_features, by, min_rows, expand)
        .groupBy(*by, "pos")
        .agg(F.count("ic").alias("n_months"), F.avg("ic").alias("ic"))
    )


def newey_west_t_stat(
    series: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    lags: int | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Compute the autocorrelation-robust t-statistic of each series' mean (Newey and West, 1987).

    Rows with null values or keys are dropped and the rest are treated as consecutive; ``order_col`` must be
    unique within a series. ``lags`` defaults to ``floor(4 (n / 100)^(2/9))``. Returns ``n_values``, ``n_lags``,
    ``mean`` and ``t_stat``, which is 0 for a constant series. Passing ``longest``, an upper bound on the series
    length, saves one pass over the data, or two if it is at most ``MAX_SORTED_ROWS``.

    With L lags, the Bartlett-weighted sum of autocovariances equals the sum of squares of all moving
    sums of L + 1 deviations, divided by n (L + 1). Two aggregations therefore replace a self-join per lag.
    """
    non_null = series.where(F.col(value_col).isNotNull()).select(
        *by, order_col, value_col
    )
    ranked = with_ranks(non_null, by, [order_col], longest)
    if longest is not None and longest <= MAX_SORTED_ROWS:
        series_window = (
            Window.partitionBy(*by)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        min_value, max_value, avg_value = (
            agg_func(value_col).over(series_window)
            for agg_func in (F.min, F.max, F.avg)
        )
        ranked = ranked.withColumn(
            "mean", F.when(min_value == max_value, min_value).otherwise(avg_value)
        ).dropna(subset=list(by))
    else:
        ranked = ranked.join(
            non_null.groupBy(*by).agg(statistics.mean(value_col).alias("mean")),
            list(by),
        )
    n = F.col("n_values")
    requested_lags = (
        F.floor(4 * F.pow(n / 100, 2 / 9)) if lags is None else F.lit(max(lags, 0))
    )
    time_index = F.col(f"{order_col}_rank").cast("long")
    group_cols = [*by, "n_values", "n_lags", "mean"]
    moving_sums = (
        ranked.withColumnRenamed("group_rows", "n_values")
        .withColumn("n_lags", F.least(requested_lags, n - 1).cast("int"))
        .withColumn(
            "span", F.explode(F.sequence(time_index, time_index + F.col("n_lags")))
        )
        .groupBy(*group_cols, "span")
        .agg(F.sum(F.col(value_col) - F.col("mean")).alias("deviation"))
    )
    variance = (
        F.sum(F.col("deviation") * F.col("deviation")) / (F.col("n_lags") + 1) / n
    )
    return moving_sums.groupBy(*group_cols).agg(
        ratio_or_zero(F.col("mean"), F.sqrt(variance / n)).alias("t_stat")
    )
