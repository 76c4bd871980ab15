"""Preprocessing recipes and the derivation of their parameters from raw feature statistics.

Median imputation, the signed logarithm and clipping all preserve the order of values. Every median and
quantile of a recipe can therefore be derived from six order statistics of the raw feature, regardless of
the order of its steps, so fitting does not need to transform the rows step by step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import create_literal_table
from factorloom.functions.numeric import signed_log
from factorloom.operators.quantiles import MEDIAN_RANKS

PARAMETER_TYPES = {
    "pos": "int",
    "feature": "string",
    "n_values": "bigint",
    "skewness": "double",
    "is_logged": "boolean",
    "winsor_lower": "double",
    "winsor_upper": "double",
    "impute_median": "double",
    "scale_mean": "double",
    "scale_std": "double",
}
PARAMETER_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PARAMETER_TYPES.items()
)


@dataclass(frozen=True)
class Recipe:
    """Settings for the signed logarithm, clipping and scaling, with median imputation first or after clipping.

    A feature is log-transformed if it is in ``log_features``, or if its absolute skewness exceeds
    ``skew_limit`` (or equals it, with ``limit_inclusive``). ``quantiles=None`` disables clipping.
    """

    impute_first: bool
    skew_limit: float | None = None
    limit_inclusive: bool = False
    log_features: tuple[str, ...] = ()
    quantiles: tuple[float, float] | None = (0.01, 0.99)
    standardize: bool = True

    def __post_init__(self) -> None:
        if self.quantiles and not 0 <= self.quantiles[0] <= self.quantiles[1] <= 1:
            raise ValueError(
                f"Quantiles must be ordered and lie in [0, 1], not {self.quantiles}."
            )


IMPUTE_FIRST = Recipe(impute_first=True, skew_limit=10.0)
LOG_FIRST = Recipe(impute_first=False, skew_limit=1.0, limit_inclusive=True)
WINSOR_FIRST = Recipe(impute_first=False)
IMPUTE_ONLY = Recipe(impute_first=True, quantiles=None, standardize=False)
RECIPES = {
    "impute_first": IMPUTE_FIRST,
    "log_first": LOG_FIRST,
    "winsor_first": WINSOR_FIRST,
}


def required_rank_exprs(recipe: Recipe) -> dict[str, str]:
    """Return SQL expressions for the raw ranks on either side of the median and of each clipping bound.

    Imputing first inserts a run of medians into the middle of the sorted values. Positions inside the
    run have no raw rank (null), and positions after it are offset by its length.
    """
    ranks = dict(MEDIAN_RANKS)
    n_imputed = "(n_rows - n_values)" if recipe.impute_first else "0"
    midpoint = "n_values div 2"
    for bound, q in zip(("lower", "upper"), recipe.quantiles or ()):
        for side in ("floor", "ceil"):
            position = f"{side}({float(q)}D * (n_values + {n_imputed} - 1))"
            shifted_rank = f"if({position} - {n_imputed} >= {midpoint}, {position} - {n_imputed}, NULL)"
            ranks[f"{bound}_{side}"] = (
                f"if({position} < {midpoint}, {position}, {shifted_rank})"
            )
    return ranks


def derive_parameters(
    spark: SparkSession,
    raw_stats: pd.DataFrame,
    features: Sequence[str],
    recipe: Recipe,
) -> pd.DataFrame:
    """Derive all parameters except scaling from the raw order statistics and moments."""
    n = raw_stats["n_rows" if recipe.impute_first else "n_values"]
    order_stats = raw_stats[list(required_rank_exprs(recipe))].assign(
        median=raw_stats["median_floor"] / 2 + raw_stats["median_ceil"] / 2
    )
    fitted = pd.DataFrame(np.nan, raw_stats.index, list(PARAMETER_TYPES)).drop(
        columns="pos"
    )
    fitted["feature"] = [
        features[pos] for pos in raw_stats.index.get_level_values("pos")
    ]
    fitted["n_values"] = raw_stats["n_values"].astype("int64")

    fitted["is_logged"] = fitted["feature"].isin(recipe.log_features) & (
        raw_stats["n_values"] > 0
    )
    if recipe.skew_limit is not None:
        fitted["skewness"] = _imputed_skewness(raw_stats, n, order_stats["median"])
        excess_skew = fitted["skewness"].abs() - recipe.skew_limit
        fitted["is_logged"] |= (
            excess_skew >= 0 if recipe.limit_inclusive else excess_skew > 0
        )
    transformed = apply_signed_log(spark, order_stats, fitted["is_logged"])

    for bound, q in zip(("lower", "upper"), recipe.quantiles or ()):
        low, high = (
            transformed[f"{bound}_{side}"].fillna(transformed["median"])
            for side in ("floor", "ceil")
        )
        fitted[f"winsor_{bound}"] = low + (high - low) * (q * (n - 1) % 1)
    median_bounds = transformed[["median_floor", "median_ceil"]].clip(
        fitted["winsor_lower"], fitted["winsor_upper"], axis=0
    )
    fitted["impute_median"] = (
        order_stats["median"] if recipe.impute_first else median_bounds.mean(axis=1)
    )
    return fitted


def apply_signed_log(
    spark: SparkSession, stats: pd.DataFrame, is_logged: pd.Series
) -> pd.DataFrame:
    """Apply the signed logarithm to the rows selected by ``is_logged``, using Spark.

    NumPy's logarithm can differ in the last bit, which would break ties at a clipping bound or median.
    """
    transformed = stats.astype(float)
    if is_logged.any():
        table = create_literal_table(
            spark,
            [(transformed[is_logged].to_numpy().ravel(),)],
            "points array<double>",
        )
        values = table.select(F.transform("points", signed_log)).first()[0]
        transformed[is_logged] = np.reshape(values, (-1, stats.shape[1]))
    return transformed


def _imputed_skewness(
    raw_stats: pd.DataFrame, n: pd.Series, fill: pd.Series
) -> pd.Series:
    """Compute the adjusted Fisher-Pearson skewness of the finite values, padded to ``n`` values with ``fill``."""
    observed_frac = raw_stats["n_values"] / n
    imputed_frac = (n - raw_stats["n_values"]) / n
    delta = fill - raw_stats["mean"]
    m2 = observed_frac * (raw_stats["variance"] + imputed_frac * delta**2)
    m3 = observed_frac * (
        raw_stats["third_moment"]
        + imputed_frac
        * delta
        * ((observed_frac - imputed_frac) * delta**2 - 3 * raw_stats["variance"])
    )
    skewness = m3 / m2**1.5 * np.sqrt(n * (n - 1.0)) / (n - 2)
    return skewness.where((n >= 3) & (raw_stats["span"] > 0), 0.0).where(
        raw_stats["n_values"] > 0
    )
