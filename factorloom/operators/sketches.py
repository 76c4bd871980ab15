"""Sketch-based approximations of statistics that are expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import collect_bounded, run_concurrently
from factorloom.functions.names import nested_literal
from factorloom.functions.numeric import finite_sql
from factorloom.operators import factors, matrices
from factorloom.operators.moments import grouped_moments
from factorloom.operators.quantiles import MEDIAN_RANKS, order_statistics

# KLL sketch size (Karnin, Lang and Liberty, 2016) that gives a rank error of about 0.0004.
HIGH_PRECISION_SKETCH_SIZE = 8000
# The 0.499 and 0.501 quantiles bracket the true median. The outer two detect ties at either bound.
NEAR_MEDIAN_QUANTILES = (0.497, 0.499, 0.5, 0.501, 0.503)
MEDIAN_TOLERANCE = 0.001
RANK_GRID_POINTS = 512
DISTINCT_COUNT_ERROR = 0.015


def build_quantile_sketches(
    rows: DataFrame,
    width: int,
    by: Sequence[str] = (),
    size: int = HIGH_PRECISION_SKETCH_SIZE,
) -> DataFrame:
    """Build one KLL ``sketch`` of the finite values per key and element (``pos``) of ``x``, in a single pass."""
    sketch_exprs = ", ".join(
        f"kll_sketch_agg_double({finite_sql(f'x[{pos}]')}, {size})"
        for pos in range(width)
    )
    aggregated = rows.groupBy(*by).agg(
        F.expr(f"array({sketch_exprs})").alias("sketches")
    )
    return aggregated.select(*by, F.posexplode("sketches").alias("pos", "sketch"))


def merge_sketches(
    sketches: DataFrame, by: Sequence[str], size: int = HIGH_PRECISION_SKETCH_SIZE
) -> DataFrame:
    return sketches.groupBy(*by, "pos").agg(
        F.kll_merge_agg_double("sketch", size).alias("sketch")
    )


def sketch_count() -> Column:
    """Return the exact number of values in ``sketch``."""
    return F.kll_sketch_get_n_double("sketch")


def sketch_quantiles(probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, or null if ``sketch`` is empty."""
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", nested_literal(list(probabilities), "array<double>")
    )
    return F.when(sketch_count() > 0, quantiles)


def expanding_quantiles(
    rows: DataFrame,
    width: int,
    test_years: Sequence[int],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute ``n_values`` and ``quantiles`` per ``test_year`` and ``pos`` over all rows before that year.

    Each row is added only to the sketch of the first refit that uses it. Later refits merge the earlier
    sketches, so the input is scanned once regardless of the number of refits.
    """
    years = nested_literal(sorted(test_years), "array<int>")
    first_test_year = F.array_min(F.filter(years, lambda year: year > F.year("eom")))
    training_rows = rows.select(first_test_year.alias("first_use"), "x").where(
        F.col("first_use").isNotNull()
    )
    applicable_years = F.explode(
        F.filter(years, lambda year: year >= F.col("first_use"))
    )
    sketches = build_quantile_sketches(training_rows, width, ["first_use"]).withColumn(
        "test_year", applicable_years
    )
    return merge_sketches(sketches, ["test_year"]).select(
        "test_year",
        "pos",
        sketch_count().alias("n_values"),
        sketch_quantiles(probabilities).alias("quantiles"),
    )


def approximate_spearman(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the pooled rank correlation ``matrix`` of median-imputed features without shuffling the rows.

    Ranks are looked up in a grid of approximate quantiles. An approximate median next to tied values is
    refined, because falling on the wrong side of a large tie would shift the rank of every imputed value.
    """
    probabilities = (np.arange(RANK_GRID_POINTS) + 0.5) / RANK_GRID_POINTS
    grids = build_quantile_sketches(rows, len(features)).select(
        "pos",
        sketch_count().alias("n_values"),
        sketch_quantiles(probabilities.tolist()).alias("grid"),
        sketch_quantiles(NEAR_MEDIAN_QUANTILES).alias("middle"),
    )
    n_rows, grids = run_concurrently(
        rows.sparkSession,
        [rows.count, partial(collect_bounded, grids, "quantile grids")],
    )
    grid_rows = list(matrices.records(grids.drop_null()))
    medians = _resolve_medians(rows, {row.pos: row.middle for row in grid_rows})
    feature_stats = [
        (row.pos, row.grid, medians[row.pos], row.n_values / n_rows)
        for row in grid_rows
    ]

    def estimate_ranks(_: tuple, x: np.ndarray) -> np.ndarray:
        ranks = np.zeros_like(x)
        for pos, grid, median, finite_share in feature_stats:
            values = np.where(np.isfinite(x[:, pos]), x[:, pos], median)
            twice_grid_rank = np.searchsorted(grid, values, "left") + np.searchsorted(
                grid, values, "right"
            )
            ranks[:, pos] = finite_share * twice_grid_rank / RANK_GRID_POINTS + (
                1 - finite_share
            ) * np.sign(values - median)
        return ranks

    return factors.correlations_from_moments(
        grouped_moments(rows, inputs=estimate_ranks)
    )


def _resolve_medians(
    rows: DataFrame, quantiles_by_pos: Mapping[int, np.ndarray]
) -> dict[int, float]:
    """Return each feature's median from its ``NEAR_MEDIAN_QUANTILES``, rescanning only those next to a tie."""
    medians = {pos: quantiles[2] for pos, quantiles in quantiles_by_pos.items()}
    ambiguous_positions = [
        pos
        for pos, (below, low, _, high, above) in quantiles_by_pos.items()
        if low < high and (below == low or high == above)
    ]
    if ambiguous_positions:
        projected = rows.select(
            F.array(*(F.col("x")[pos] for pos in ambiguous_positions)).alias("x")
        )
        refined = order_statistics(
            projected, (), MEDIAN_RANKS, slack=MEDIAN_TOLERANCE
        ).sort_index()
        medians.update(
            zip(ambiguous_positions, refined[list(MEDIAN_RANKS)].mean(axis=1))
        )
    return medians


def count_window_entities(window_rows: DataFrame) -> DataFrame:
    """Count rows (exact) and distinct stocks (approximate) per window and role, with totals under role ``both``."""
    approx_stocks = F.approx_count_distinct("id", DISTINCT_COUNT_ERROR).alias(
        "approx_stocks"
    )
    roles = window_rows.select(
        "window_no", "id", F.explode(F.array("role", F.lit("both"))).alias("role")
    )
    return roles.groupBy("window_no", "role").agg(
        F.count("*").alias("n_rows"), approx_stocks
    )
