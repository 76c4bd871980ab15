"""Out-of-sample evaluation of long-format predictions: ``model``, ``window_no``, ``eom``, ``y``, ``pred``, ``y_null``.

Rows are ranked and aggregated once, in :func:`compute_monthly_metrics`. Every report is then an
aggregation of that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import is_finite
from factorloom.functions.statistics import (
    annualised_metrics,
    centred_correlation,
    correlation_from_sums,
    ic_summary,
    r_squared,
)
from factorloom.operators import portfolio
from factorloom.operators.portfolio import EPSILON_WEIGHTING, RankWeighting
from factorloom.operators.ranks import centred_rank, with_ranks
from factorloom.operators.windows import get_observed_months

WINDOW_SECTION_KEYS = ("model", "window_no", "eom")
POOLED_SECTION_KEYS = ("model", "eom")
MARKET = "market"


def compute_rank_ic(
    predictions: DataFrame, section_keys: Sequence[str] = POOLED_SECTION_KEYS
) -> DataFrame:
    """Return ``n_rows`` and the Spearman correlation ``ic`` of prediction and target (null if either is constant)."""
    ic = centred_correlation(centred_rank("pred_rank"), centred_rank("y_rank"))
    ranked = with_ranks(predictions, section_keys, ["pred", "y"])
    return ranked.groupBy(*section_keys).agg(
        F.count("*").alias("n_rows"), ic.alias("ic")
    )


def squared_error_columns() -> dict[str, Column]:
    """Return the per-row terms summed by :func:`accuracy_aggregates`. R-squared uses only rows with a finite ``y_null``."""
    error = F.col("y") - F.col("pred")
    null_error = F.col("y") - F.col("y_null")
    return {
        "n_rows": F.lit(1),
        "sse": error * error,
        "sse_model": F.when(is_finite("y_null"), error * error),
        "sse_null": F.when(is_finite("y_null"), null_error * null_error),
    }


def accuracy_aggregates() -> list[Column]:
    """Return the ``n_rows``, ``mse`` and ``oos_r2`` aggregates over :func:`squared_error_columns` or their monthly sums."""
    return [
        F.sum("n_rows").alias("n_rows"),
        (F.sum("sse") / F.sum("n_rows")).alias("mse"),
        r_squared(F.sum("sse_model"), F.sum("sse_null")).alias("oos_r2"),
    ]


def compute_monthly_metrics(
    predictions: DataFrame,
    section_keys: Sequence[str] = WINDOW_SECTION_KEYS,
    weighting: RankWeighting = EPSILON_WEIGHTING,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute the rank-weighted return ``ret``, rank correlation ``ic`` and error sums for each cross-section."""
    a = centred_rank("pred_rank")
    b = centred_rank("y_rank")
    error_columns = squared_error_columns()
    ranked = with_ranks(predictions, section_keys, ["pred", "y"], max_group_size)
    sums = portfolio.returns_from_ranks(
        ranked, section_keys, weighting, ab=a * b, aa=a * a, bb=b * b, **error_columns
    )
    return sums.select(
        *section_keys,
        "ret",
        correlation_from_sums(F.col("ab"), F.col("aa"), F.col("bb")).alias("ic"),
        *error_columns,
    )


def compute_model_metrics(
    predictions: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute forecast errors, rank-weighted performance and extra aggregates over months per model, pooling windows."""
    monthly_metrics = compute_monthly_metrics(predictions, POOLED_SECTION_KEYS)
    return monthly_metrics.groupBy("model").agg(
        *accuracy_aggregates(),
        *annualised_metrics(flat_as_zero=True),
        *extra_aggregates,
    )


def compute_window_metrics(monthly_metrics: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_monthly_metrics` output to accuracy, performance and rank correlation per window and model."""
    metrics = monthly_metrics.groupBy("window_no", "model").agg(
        F.min("eom").alias("test_start"),
        *accuracy_aggregates(),
        *annualised_metrics(flat_as_zero=True),
        *ic_summary(),
    )
    return metrics.drop("n_rows", "mse", "ann_vol").withColumnRenamed("oos_r2", "r2")


def build_return_series(
    window_returns: DataFrame, market_rows: DataFrame | None = None
) -> DataFrame:
    """Return ``ret`` and ``cum_ret`` per model and month, averaging overlapping windows.

    Passing ``market_rows`` (``window_no``, ``eom``, ``y``) adds an equal-weighted model named ``market``.
    """
    returns = window_returns.select(*WINDOW_SECTION_KEYS, "ret")
    if market_rows is not None:
        market = portfolio.market_returns(
            market_rows.withColumn("model", F.lit(MARKET)), WINDOW_SECTION_KEYS
        )
        returns = returns.unionByName(market.drop("n_rows"))
    return portfolio.with_cumulative_returns(
        portfolio.average_overlaps(returns, ["model"]), ["model"]
    )


def compute_pooled_ic(monthly_metrics: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the monthly ``ic`` with overlapping windows ranked together. Only overlapping months are re-ranked."""
    overlap_months = get_observed_months(
        monthly_metrics.groupBy(*POOLED_SECTION_KEYS).count().where(F.col("count") > 1)
    )
    is_overlap = F.col("eom").isin(overlap_months)
    single_window_ic = monthly_metrics.where(~is_overlap).select(
        *POOLED_SECTION_KEYS, "n_rows", "ic"
    )
    return (
        single_window_ic.union(compute_rank_ic(predictions.where(is_overlap)))
        if overlap_months
        else single_window_ic
    )


def summary(returns: DataFrame, ics: DataFrame) -> DataFrame:
    """Join each model's annualised performance from monthly ``returns`` with the summary of its monthly ``ics``."""
    performance = returns.groupBy("model").agg(
        F.count("*").alias("n_months"), *annualised_metrics()
    )
    return performance.join(ics.groupBy("model").agg(*ic_summary()), "model", "left")
