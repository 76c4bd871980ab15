"""L2-regularised logistic regression using Newton's method. All penalties share each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import collect_bounded, create_literal_table
from factorloom.operators import matrices
from factorloom.operators.matrices import LazyVectors

MODEL_SCHEMA = "grid_pos int, alpha double, intercept double, coef array<double>"
MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the error after the final step is far below this tolerance.
STEP_TOLERANCE = 1e-5


def fit_logistic(
    rows: DataFrame | LazyVectors,
    width: int,
    alphas: Sequence[float],
    label: str = "label",
) -> DataFrame:
    """Minimise the total log loss of ``label`` (boolean or 0/1) plus ``alpha`` times the sum of squared coefficients.

    Return the log-odds intercept and coefficients per ``grid_pos`` and ``alpha``. The intercept is not penalised.
    """
    if not min(alphas, default=0) > 0:
        raise ValueError(f"Logistic regression needs positive penalties, not {alphas}.")
    penalties = np.outer(alphas, np.append(0.0, np.ones(width)))
    best_params, steps, best_objectives = (
        np.zeros(penalties.shape),
        np.zeros(penalties.shape),
        np.full(len(alphas), np.inf),
    )
    for _ in range(MAX_ITERATIONS):
        trial_params = best_params + steps
        losses, gradients, hessians = _compute_loss_derivatives(
            LazyVectors.of(rows, (), label), label, trial_params
        )
        objectives = losses + (penalties * trial_params**2).sum(axis=1)
        hessians = hessians + 2 * penalties[:, None] * np.eye(width + 1)
        newton_steps = -np.linalg.solve(
            hessians, (gradients + 2 * penalties * trial_params)[..., None]
        )[..., 0]
        # Backtrack by halving any step that increases the objective by more than rounding error.
        accepted = objectives <= best_objectives * (1 + 1e-12)
        best_params[accepted], best_objectives[accepted] = (
            trial_params[accepted],
            objectives[accepted],
        )
        steps = np.where(accepted[:, None], newton_steps, steps / 2)
        if np.abs(steps).max() < STEP_TOLERANCE:
            model_rows = [
                (pos, float(alphas[pos]), params[0], params[1:])
                for pos, params in enumerate(best_params + steps)
            ]
            return create_literal_table(rows.sparkSession, model_rows, MODEL_SCHEMA)
    raise ArithmeticError("Logistic regression did not converge.")


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    negative_margin = F.when(label, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def _compute_loss_derivatives(
    rows: LazyVectors, label_col: str, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total log loss, gradient and Hessian for each row of ``models`` (intercept, then coefficients)."""

    def aggregate_block(other_columns: pa.Table, x: np.ndarray) -> np.ndarray:
        x = np.insert(x, 0, 1.0, axis=1)
        label = other_columns[label_col].to_numpy()
        sums = []
        for log_odds in models @ x.T:
            prob = (1 + np.tanh(log_odds / 2)) / 2
            loss = np.logaddexp(0, np.where(label, -log_odds, log_odds)).sum(
                keepdims=True
            )
            sums += [loss, (prob - label) @ x, (x.T * (prob * (1 - prob)) @ x).ravel()]
        return np.concatenate(sums)

    def aggregate_partition(groups: matrices.Groups) -> matrices.Batches:
        sums = np.atleast_1d(
            sum(
                (aggregate_block(other_columns, x) for _, other_columns, x in groups),
                0.0,
            )
        )
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = rows.map(aggregate_partition, "cell bigint, value double")
    totals = collect_bounded(
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")), "logistic sums"
    )
    sums = totals.sort_by("cell")["value"].to_numpy().reshape(len(models), -1)
    n_params = models.shape[1]
    return (
        sums[:, 0],
        sums[:, 1 : n_params + 1],
        sums[:, n_params + 1 :].reshape(-1, n_params, n_params),
    )
