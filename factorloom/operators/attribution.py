"""Build long-short factors from raw features and attribute return series to them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import broadcast_if_small
from factorloom.operators import matrices, portfolio
from factorloom.operators.portfolio import EPSILON_WEIGHTING, RankWeighting
from factorloom.operators.vector_ranks import rank_vectors

RETURN_TOLERANCE = 1e-12
# Singular values and residuals below this relative threshold are treated as rounding error.
RELATIVE_TOLERANCE = 1e-9


def factor_returns(
    df: DataFrame, n_features: int, weighting: RankWeighting = EPSILON_WEIGHTING
) -> DataFrame:
    """Compute the rank-weighted return ``ret`` per month and feature (``pos``).

    Each factor uses only the rows where its feature is present, and its return defaults to 0.
    All features are ranked in a single shuffle of the rows, after which only aggregates are shuffled.
    """
    finite_counts_sql = ", ".join(
        f"count_if(abs(get(x, {pos})) < double('inf'))" for pos in range(n_features)
    )
    counts_df = df.groupBy("eom").agg(
        F.count("*").alias("n_rows"), F.expr(f"array({finite_counts_sql}) AS n_values")
    )
    counts_df = broadcast_if_small(counts_df, extra_bytes=F.lit(8 * n_features))
    max_group_rows = counts_df.agg(F.max("n_rows")).first()[0] or 0
    ranks_df = (
        rank_vectors(
            df.select("eom", "y", "x"), ["eom"], n_features, largest=max_group_rows
        )
        .join(counts_df, "eom")
        .select("eom", "y", "n_values", F.posexplode("x").alias("pos", "pred_rank"))
        .where(F.col("pred_rank").isNotNull())
        .withColumn("group_rows", F.get("n_values", "pos"))
    )
    factor_grid_df = counts_df.select(
        "eom", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))).alias("pos")
    )
    returns_df = portfolio.returns_from_ranks(ranks_df, ["eom", "pos"], weighting)
    return returns_df.join(factor_grid_df, ["eom", "pos"], "right").fillna(0.0, ["ret"])


def align_factor_signs(returns_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Negate factors with a negative total return up to ``cutoff_date``, so factors in a theme do not cancel out."""
    in_sample_return = F.sum(F.when(F.col("eom") <= cutoff_date, F.col("ret"))).over(
        Window.partitionBy("pos")
    )
    return returns_df.withColumn(
        "ret",
        F.when(in_sample_return < -RETURN_TOLERANCE, 0 - F.col("ret")).otherwise(
            F.col("ret")
        ),
    )


def regress_series(
    series_df: DataFrame, by: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Fit OLS of each group's monthly ``y`` on an intercept and the ``terms`` in ``x``, skipping null ``x``.

    Returns one row per group and ``term`` with ``n_months``, ``coef``, its classical ``t_stat`` (null for
    a perfect fit) and the group's centred ``r2``. The last three are null unless there are more months
    than coefficients, the terms are linearly independent and ``y`` is not constant. Each group has one
    row per month, so it is always small.
    """
    term_names = ["intercept", *terms]

    def fit_group(group: pa.Table) -> pa.Table:
        valid_rows = group.filter(group["x"].is_valid())
        x = matrices.flatten_values(valid_rows["x"]).reshape(
            len(valid_rows), len(terms)
        )
        fit_stats = _fit_least_squares(
            np.insert(x, 0, 1.0, axis=1), valid_rows["y"].to_numpy()
        )
        columns = {
            name: pa.array(values, from_pandas=True)
            for name, values in zip(("coef", "t_stat", "r2"), fit_stats)
        }
        return matrices.keyed_table(
            group.select(by),
            term=term_names,
            n_months=[len(valid_rows)] * len(term_names),
            **columns,
        )

    output_fields = (
        "term string, n_months bigint, coef double, t_stat double, r2 double"
    )
    return matrices.map_groups(
        series_df.select(*by, "y", "x"),
        by,
        fit_group,
        matrices.keyed_schema(series_df, by, output_fields),
    )


def _fit_least_squares(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return an array whose rows are the coefficients, t-statistics and R-squared, with NaN where undefined."""
    (n, k), nan_result = design.shape, np.full((3, design.shape[1]), np.nan)
    if (
        n <= k
        or np.ptp(np.column_stack([design[:, 1:], y]), axis=0).min() < RETURN_TOLERANCE
    ):
        return nan_result
    norms = np.linalg.norm(design, axis=0)
    u, singular_values, vt = np.linalg.svd(design / norms, full_matrices=False)
    if singular_values[-1] < RELATIVE_TOLERANCE * singular_values[0]:
        return nan_result
    scaled_v = vt.T / singular_values / norms[:, None]
    coef = scaled_v @ (u.T @ y)
    rss = ((y - design @ coef) ** 2).sum()
    tss = n * y.var()
    residual_variance = rss / (n - k) if rss > RELATIVE_TOLERANCE**2 * tss else np.nan
    return np.array(
        [
            coef,
            coef / np.sqrt(residual_variance * (scaled_v**2).sum(axis=1)),
            np.full(k, 1 - rss / tss),
        ]
    )
