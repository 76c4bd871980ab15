"""Least squares, ridge and lasso regression, fitted per key from moments and applied to rows.

Fitted models, cluster factors and principal components share one representation: a *linear form*,
stored as a row with ``intercept`` and ``coef``. :func:`apply_linear_forms` applies any table of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.names import name_at
from factorloom.functions.statistics import r_squared
from factorloom.operators import matrices
from factorloom.operators.moments import Moments

MODEL_FIELDS = "intercept double, coef array<double>, n_train long, y_null double"
# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
RANK_TOLERANCE = 1e-13
LASSO_TOLERANCE = 1e-11
LASSO_MAX_SWEEPS = 10_000


def fit_ridge(
    moments: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Fit ridge regression for each ``alpha``, minimising the sum of squared errors plus ``alpha * ||coef||^2``.

    The intercept is not penalised, and alpha 0 gives the minimum-norm least-squares fit. If ``moments``
    has a ``basis`` column (see :func:`stack_basis`), the regression uses those derived features; ``coef``
    still refers to the original features, and an empty basis gives a model that predicts 0.
    """

    def solve(row: Any) -> Iterator[tuple]:
        n, mean, scatter = Moments.load(row)
        n_features = len(mean) - 1
        basis = np.reshape(getattr(row, "basis", np.eye(n_features)), (-1, n_features))
        is_empty = len(basis) == 0
        basis = basis * (np.diag(scatter)[:-1] > 0)
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ scatter[:-1, :-1] @ basis.T)
        is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0.0)
        axes = basis.T @ eigenvectors[:, is_nonzero]
        for grid_pos, alpha in enumerate(alphas):
            coef = (
                axes @ (scatter[-1, :-1] @ axes / (eigenvalues[is_nonzero] + alpha))
                + 0.0
            )
            intercept = 0.0 if is_empty else mean[-1] - mean[:-1] @ coef
            yield grid_pos, float(alpha), intercept, coef, int(n), mean[-1]

    if min(alphas, default=-1) < 0:
        raise ValueError(
            f"Ridge needs at least one penalty and no negative ones, not {alphas}."
        )
    return matrices.solve_per_key(
        moments, keys, solve, f"grid_pos int, alpha double, {MODEL_FIELDS}"
    )


def fit_ols(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return fit_ridge(moments, keys, [0.0]).drop("grid_pos", "alpha")


def fit_lasso(
    moments: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Fit lasso regression for each ``penalty``, minimising half the mean squared error plus ``penalty * ||coef||_1``."""

    def solve(row: Any) -> Iterator[tuple]:
        n, mean, scatter = Moments.load(row)
        gram = scatter[:-1, :-1] / n
        xy_cov = scatter[-1, :-1] / n
        coef = np.zeros(len(xy_cov))
        for grid_pos, penalty in enumerate(penalties):
            coef = _solve_lasso(gram, xy_cov, penalty, start=coef)
            half_mse = (scatter[-1, -1] / n + coef @ gram @ coef) / 2 - coef @ xy_cov
            objective = half_mse + penalty * np.abs(coef).sum()
            yield grid_pos, float(penalty), objective, mean[-1] - mean[
                :-1
            ] @ coef, coef, int(n), mean[-1]

    fields = f"grid_pos int, penalty double, objective double, {MODEL_FIELDS}"
    return matrices.solve_per_key(moments, keys, solve, fields)


def stack_basis(forms: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Stack each key's linear forms, sorted by ``order``, into the row-major matrix ``basis``."""
    sorted_coefs = F.sort_array(F.collect_list(F.struct(order, "coef")))["coef"]
    return forms.groupBy(*keys).agg(F.flatten(sorted_coefs).alias("basis"))


def build_linear_map(
    forms: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ()
) -> matrices.VectorMap:
    """Build an executor-side function that evaluates a key's linear forms, in ascending ``order``.

    Keys without any forms map to empty vectors.
    """

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = (
            table.sort_by([(name, "ascending") for name in order]) if order else table
        )
        return table["intercept"].to_numpy(), matrices.to_matrix(table["coef"])

    broadcast_forms = matrices.broadcast_groups(
        forms.select(*by, *order, "intercept", "coef"), by, to_arrays, "linear forms"
    )
    return lambda key, x: (
        apply_affine(*broadcast_forms.value[key], x)
        if key in broadcast_forms.value
        else x[:, :0]
    )


def apply_linear_forms(
    df: DataFrame, forms: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Replace ``x`` with the values of the linear forms for the row's key."""
    return matrices.map_vectors(df, by, build_linear_map(forms, by, order))


def predict(df: DataFrame, models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace ``x`` with the prediction ``pred``, given one model per key."""
    return (
        apply_linear_forms(df, models, by).withColumn("pred", F.get("x", 0)).drop("x")
    )


def terms(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode coefficients to one row per model and ``term``: the feature name at position ``pos``, or ``intercept``."""
    other_cols = models.drop("intercept", "coef").columns
    exploded = models.select(
        *other_cols,
        F.posexplode(F.array_append("coef", F.col("intercept"))).alias("pos", "coef"),
    )
    return exploded.withColumn("term", name_at([*features, "intercept"]))


def compute_holdout_errors(
    models: DataFrame,
    model_keys: Sequence[str],
    moments: DataFrame,
    sample_keys: Sequence[str],
) -> DataFrame:
    """Compute ``n_rows``, ``mse`` and ``oos_r2`` (against ``y_null``) for every model on every sample.

    A linear model's squared error can be derived from the sample's moments, so no row-level predictions are needed.
    """
    model_params = models.select(*model_keys, "intercept", "coef", "y_null")
    broadcast_models = matrices.broadcast_groups(
        model_params, (), lambda table: list(matrices.records(table)), "models"
    )

    def score(row: Any) -> Iterator[tuple]:
        n, mean, scatter = Moments.load(row)
        for model in broadcast_models.value.get((), ()):
            residual_coef = np.r_[-model.coef, 1.0]
            sse = (
                max(residual_coef @ scatter @ residual_coef, 0.0)
                + n * (mean @ residual_coef - model.intercept) ** 2
            )
            sse_null = scatter[-1, -1] + n * (mean[-1] - model.y_null) ** 2
            yield *(getattr(model, key) for key in model_keys), int(n), sse, sse_null

    key_fields = "".join(
        f"{key} {models.schema[key].dataType.simpleString()}, " for key in model_keys
    )
    scored = matrices.solve_per_key(
        moments,
        sample_keys,
        score,
        f"{key_fields}n_rows long, sse double, sse_null double",
    )
    return scored.select(
        *model_keys,
        *sample_keys,
        "n_rows",
        (F.col("sse") / F.col("n_rows")).alias("mse"),
        r_squared(F.col("sse"), F.col("sse_null")).alias("oos_r2"),
    )


def apply_affine(
    intercepts: np.ndarray, coefs: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Compute ``x @ coefs.T + intercepts`` one feature at a time, as BLAS may round identical rows differently and break ties."""
    columns = np.ascontiguousarray(x.T)
    values = np.zeros((len(coefs), len(x)))
    for total, coef in zip(values, coefs):
        for pos in np.flatnonzero(coef):
            total += coef[pos] * columns[pos]
    return values.T + intercepts


def _solve_lasso(
    gram: np.ndarray, xy_cov: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Solve the lasso by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).

    Plain coordinate descent converges slowly on nearly collinear features, so each sweep ends with a Newton
    step on the active set, truncated where a coefficient would change sign.
    """
    coef = start.copy()
    for _ in range(LASSO_MAX_SWEEPS):
        for j in np.flatnonzero(np.diag(gram) > 0):
            residual_cov = xy_cov[j] - gram[j] @ coef + gram[j, j] * coef[j]
            coef[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - penalty, 0.0)
                / gram[j, j]
                + 0.0
            )
        # Rounding error can leave a tiny coefficient on a feature that duplicates an active one.
        coef[np.abs(coef) * np.diag(gram) < LASSO_TOLERANCE / (2 * len(coef))] = 0.0
        neg_gradient = xy_cov - gram @ coef - penalty * np.sign(coef)
        active = coef != 0
        if np.all(
            np.abs(neg_gradient) <= np.where(active, 0.0, penalty) + LASSO_TOLERANCE
        ):
            return coef
        step = np.linalg.lstsq(
            gram[np.ix_(active, active)], neg_gradient[active], rcond=RANK_TOLERANCE
        )[0]
        overshoot = np.max(-step / coef[active], initial=1.0)
        coef[active] += step / overshoot
    raise ArithmeticError(f"Lasso did not converge at penalty {penalty}.")
