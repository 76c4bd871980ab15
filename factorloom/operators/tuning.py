"""Hyperparameter selection. These DataFrames have one row per candidate, not per stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.statistics import annualised_metrics

# Large penalties rank stocks identically, so their Sharpe ratios differ only by rounding error.
SHARPE_TOLERANCE = 1e-9


def mark_best(
    candidates: DataFrame,
    score: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``is_best``, flagging the first candidate by ``order_by`` within ``tolerance`` of the top score.

    Exactly one row per group is flagged. If all scores are null, the first row is chosen.
    """
    group_window = Window.partitionBy(*by)
    is_top_score = F.coalesce(
        score >= F.max(score).over(group_window) - tolerance, F.lit(False)
    )
    row_number = F.row_number().over(group_window.orderBy(F.desc("leads"), *order_by))
    return (
        candidates.withColumn("leads", is_top_score)
        .withColumn("is_best", row_number == 1)
        .drop("leads")
    )


def mean_score(score: str | Column) -> Column:
    """Return the mean score, rounded so that identical models tie regardless of summation order."""
    return F.round(F.avg(score), 12)


def compute_window_sharpes(
    returns: DataFrame, candidate_keys: Sequence[str]
) -> DataFrame:
    """Compute ``sharpe`` per candidate and window, using 0 where the returns are constant."""
    window_metrics = returns.groupBy(*candidate_keys, "window_no").agg(
        *annualised_metrics(flat_as_zero=True)
    )
    return window_metrics.select(*candidate_keys, "window_no", "sharpe")


def choose_by_window_sharpe(
    candidates: DataFrame,
    returns: DataFrame,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``n_windows``, ``mean_sharpe`` and ``is_best`` to candidates identified by ``slot``.

    The score is the mean of the per-window Sharpe ratios, not the ratio of the pooled months. Ties
    are broken by the lowest ``slot``.
    """
    scores = (
        compute_window_sharpes(returns, [*by, "slot"])
        .groupBy(*by, "slot")
        .agg(F.count("*").alias("n_windows"), mean_score("sharpe").alias("mean_sharpe"))
    )
    scored_df = candidates.join(scores, [*by, "slot"], "left").fillna(0, ["n_windows"])
    return mark_best(scored_df, F.col("mean_sharpe"), ["slot"], by, tolerance)


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based ``rank_no``."""
    rank_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(F.col("rank_no") <= k)
