"""Stacking (Breiman, 1996): fit non-negative forecast weights that sum to 1 and minimise past squared error.

Under these constraints the combined error is the weighted sum of the models' errors. The error
cross-products are therefore sufficient statistics, computed as a cumulative sum over months.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint
from factorloom.operators.matrices import solve_per_key

WEIGHT_TOLERANCE = 1e-9
# Both are relative to the largest squared error: a ridge penalty that only breaks ties, and the rounding tolerance.
TIE_PENALTY = 1e-10
ROUNDING_TOLERANCE = 1e-13


def fit_stacking_weights(forecasts: DataFrame, n_models: int) -> DataFrame:
    """Fit ``weights`` for the forecasts ``x`` per ``window_no``, using the ``n_train`` rows before its first month.

    Ties resolve to the minimum-norm solution, so a window with no history gets equal weights.
    """
    errors = [F.get("x", pos) - F.col("y") for pos in range(n_models)]
    products = {
        f"product_{index}": a * b
        for index, (a, b) in enumerate(combinations_with_replacement(errors, 2))
    }
    sum_exprs = {"n_train": F.lit(1)} | products
    partial_sums = checkpoint(
        forecasts.groupBy("window_no", "eom").agg(
            *(F.sum(v).alias(name) for name, v in sum_exprs.items())
        )
    )

    prior_months = Window.orderBy("eom").rowsBetween(Window.unboundedPreceding, -1)
    monthly_sums = partial_sums.groupBy("eom").agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    cumulative_sums = monthly_sums.select(
        "eom", *(F.sum(name).over(prior_months).alias(name) for name in sum_exprs)
    ).fillna(0)
    window_starts = partial_sums.groupBy("window_no").agg(F.min("eom").alias("eom"))

    def solve_weights(row: Any) -> Iterator[tuple]:
        upper = np.zeros((n_models, n_models))
        upper[np.triu_indices(n_models)] = row.products
        yield row.n_train, minimise_on_simplex(upper + np.triu(upper, 1).T)

    window_stats = window_starts.join(cumulative_sums, "eom").select(
        "window_no", "n_train", F.array(*products).alias("products")
    )
    return solve_per_key(
        window_stats,
        ["window_no"],
        solve_weights,
        "n_train bigint, weights array<double>",
    )


def minimise_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return the minimum-norm ``w`` on the simplex that minimises ``w @ gram @ w``."""
    gram = gram / (np.diag(gram).max() or 1.0)
    support = _find_support(gram + TIE_PENALTY * np.eye(len(gram)))
    sub_gram = gram[np.ix_(support, support)]
    uniform = np.full(support.sum(), 1 / support.sum())
    centring = np.eye(len(uniform)) - uniform
    eigenvalues, eigenvectors = np.linalg.eigh(centring @ sub_gram @ centring)
    basis = eigenvectors[:, eigenvalues > ROUNDING_TOLERANCE]
    weights = np.zeros(len(gram))
    weights[support] = uniform - basis @ (
        uniform @ sub_gram @ basis / eigenvalues[eigenvalues > ROUNDING_TOLERANCE]
    )
    weights[weights < WEIGHT_TOLERANCE] = 0.0
    return weights / weights.sum()


def _find_support(gram: np.ndarray) -> np.ndarray:
    """Return the minimiser's support mask for a positive definite ``gram`` (Lawson-Hanson active-set method)."""
    weights = np.zeros(len(gram))
    support = np.zeros(len(gram), bool)
    visited = set()
    while (
        neg_gradient := np.where(support, 0.0, 1 - gram @ weights)
    ).max() > ROUNDING_TOLERANCE and support.tobytes() not in visited:
        visited.add(support.tobytes())
        support[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(gram))
            candidate[support] = np.linalg.solve(
                gram[np.ix_(support, support)], np.ones(support.sum())
            )
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights += step_sizes.min() * (candidate - weights)
            support[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    return support
