"""Aggregate expressions that are exact on constant input and never divide by zero.

Floating-point rounding gives a constant series a variance near 1e-35, which would inflate a Sharpe
ratio or t-statistic. Constant input is therefore detected with ``min = max``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.numeric import (
    as_column,
    clip,
    ratio_or_zero,
    zero_if_negligible,
)

MONTHS_PER_YEAR = 12
CORRELATION_TOLERANCE = 1e-12


def is_constant(column: str | Column) -> Column:
    return F.min(column) == F.max(column)


def mean(column: str | Column) -> Column:
    return F.when(is_constant(column), F.min(column)).otherwise(F.avg(column))


def std(column: str | Column, sample: bool = True) -> Column:
    """Return the standard deviation. The sample estimate is null for fewer than two values."""
    stddev = F.stddev_samp(column) if sample else F.stddev_pop(column)
    return F.when(stddev.isNotNull() & is_constant(column), 0.0).otherwise(stddev)


def sample_skewness(column: str | Column) -> Column:
    """Return the adjusted Fisher-Pearson skewness, or 0 for constant input or fewer than three values."""
    n = F.count(column).cast("double")
    adjusted = F.skewness(column) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n >= 3) & ~is_constant(column), adjusted).otherwise(0.0)


def t_statistic(column: str | Column) -> Column:
    """Return the mean divided by its standard error, or null if the values do not vary."""
    return F.try_divide(F.avg(column) * F.sqrt(F.count(column)), std(column))


def correlation_from_sums(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    """Compute a correlation from centred sums. The result is null if either variable has zero variance."""
    correlation = F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b))
    return zero_if_negligible(clip(correlation, -1.0, 1.0), CORRELATION_TOLERANCE)


def centred_correlation(a: Column, b: Column) -> Column:
    """Return the correlation of two zero-mean columns."""
    return correlation_from_sums(F.sum(a * b), F.sum(a * a), F.sum(b * b))


def r_squared(squared_error: Column, benchmark_error: Column) -> Column:
    """Return the out-of-sample R-squared against a benchmark forecast, or null if the benchmark error is zero."""
    return 1 - F.try_divide(squared_error, benchmark_error)


def annualised_metrics(
    return_col: str = "ret", sample: bool = True, flat_as_zero: bool = False
) -> list[Column]:
    """Return the ``ann_ret``, ``ann_vol`` and ``sharpe`` aggregates of monthly returns.

    At zero volatility the Sharpe ratio is null. With ``flat_as_zero`` it is 0 instead, so a model
    that takes no position can still be compared during tuning.
    """
    ann_ret = MONTHS_PER_YEAR * F.avg(return_col)
    ann_vol = math.sqrt(MONTHS_PER_YEAR) * std(return_col, sample)
    sharpe = (
        ratio_or_zero(ann_ret, ann_vol)
        if flat_as_zero
        else F.try_divide(ann_ret, ann_vol)
    )
    return [ann_ret.alias("ann_ret"), ann_vol.alias("ann_vol"), sharpe.alias("sharpe")]


def ic_summary(ic: str = "ic") -> list[Column]:
    """Return the ``ic_mean``, ``ic_std`` and ``t_stat`` aggregates of the non-null monthly rank correlations."""
    return [
        F.avg(ic).alias("ic_mean"),
        std(ic).alias("ic_std"),
        t_statistic(ic).alias("t_stat"),
    ]


def sign_stability_summary(
    ic: str | Column = "ic", tolerance: float = CORRELATION_TOLERANCE
) -> list[Column]:
    """Return aggregates for the mean, standard deviation and sign stability of a series of rank correlations."""
    ic = as_column(ic)
    n_pos = F.count_if(ic > tolerance)
    n_neg = F.count_if(ic < -tolerance)
    dominant_sign = F.when(n_pos > n_neg, "+").when(n_neg > n_pos, "-").otherwise("tie")
    return [
        mean(ic).alias("ic_mean"),
        F.when(F.count(ic) == 1, 0.0).otherwise(std(ic)).alias("ic_std"),
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        (F.count(ic) - n_pos - n_neg).alias("n_zero"),
        F.try_divide(F.greatest(n_pos, n_neg), n_pos + n_neg).alias("sign_stability"),
        dominant_sign.alias("dominant_sign_label"),
    ]
