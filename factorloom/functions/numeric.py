"""Row-wise numeric expressions that always represent missing values as null."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: str | Column) -> Column:
    """Test for finite values with a predicate that supports Parquet pushdown. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: str | Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_sql(expression: str) -> str:
    """Return the SQL equivalent of :func:`finite`, for use in wide projections."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"


def all_finite_sql(expressions: Iterable[str]) -> str:
    """Build a SQL predicate that is true if all expressions are finite, and false or null otherwise.

    Relies on ``x * 0`` being 0 only for finite ``x``. One comparison per column would make the filter
    on a wide table too large for HotSpot to JIT-compile. Terms are summed pairwise to keep the
    expression tree shallow.
    """
    terms = [f"{expression} * 0D" for expression in expressions]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return f"{terms[0]} = 0D"


def signed_log(value: str | Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, which compresses both tails while preserving zero, sign and order."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_log_sql(expression: str) -> str:
    return f"signum({expression}) * log1p(abs({expression}))"


def clipped_log1p(value: str | Column) -> Column:
    """Compute ``ln(1 + max(x, 0))`` for size features. Null and non-finite inputs return null."""
    return F.when(is_finite(value), F.log1p(F.greatest(value, F.lit(0.0))))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to ``[lower, upper]``. Null values stay null and null bounds are ignored."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with zero to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
