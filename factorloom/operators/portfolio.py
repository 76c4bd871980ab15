"""Long-short portfolios from forecasts: weights, monthly returns and compounding.

Input is a long-format table with ``pred`` and ``y``. ``section`` lists the columns that identify one
cross-section, such as model, window and month. Cross-sectional sums use partial aggregation rather than
window functions, so a skewed month is spread across tasks. Returns are gross of :mod:`trading_costs`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint, broadcast_if_small
from factorloom.functions import statistics
from factorloom.functions.numeric import clip, ratio_or_zero, zero_if_negligible
from factorloom.operators.ranks import centred_rank, with_ranks
from factorloom.operators.vector_ranks import rank_vectors

WEIGHT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class RankWeighting:
    """Weighting rule that normalises centred ranks to a gross exposure of 1, clips to ``cap`` and renormalises.

    ``eps`` is added to both denominators. With ``balanced``, the last step scales the long and short
    legs to 0.5 each. Because renormalisation follows clipping, final weights can exceed ``cap``.
    """

    cap: float = 0.05
    eps: float = 1e-8
    balanced: bool = False

    def __post_init__(self) -> None:
        if not self.cap > 0:
            raise ValueError(f"The weight cap must be positive, not {self.cap}.")

    def rescaled(self, long_amount: Column, short_amount: Column) -> Column:
        """Sum the amounts from the clipped long and short legs, applying the final renormalisation."""
        long_size = F.col("long_size")
        short_size = F.col("short_size")
        if self.balanced:
            return (
                ratio_or_zero(long_amount, long_size)
                + ratio_or_zero(short_amount, short_size)
            ) / 2
        return ratio_or_zero(
            long_amount + short_amount, long_size + short_size + self.eps
        )


EPSILON_WEIGHTING = RankWeighting()
EXACT_WEIGHTING = RankWeighting(eps=0.0)
BALANCED_WEIGHTING = RankWeighting(eps=0.0, balanced=True)


def rank_weights(
    predictions: DataFrame,
    section: Sequence[str],
    rule: RankWeighting = EPSILON_WEIGHTING,
) -> DataFrame:
    """Add ``weight`` under ``rule``; no target is required. Ranked rows are checkpointed, so keep the input narrow."""
    ranked = checkpoint(with_ranks(predictions, section, ["pred"]))
    exposures = _aggregate_legs(ranked.withColumn("y", F.lit(0.0)), section, rule)
    exposures = broadcast_if_small(
        exposures.select(*section, "gross", "long_size", "short_size")
    )
    clipped_weight = clip(
        ratio_or_zero(centred_rank("pred_rank"), F.col("gross") + rule.eps),
        -rule.cap,
        rule.cap,
    )
    weight = rule.rescaled(
        F.greatest(clipped_weight, F.lit(0.0)), F.least(clipped_weight, F.lit(0.0))
    )
    return ranked.join(exposures, list(section)).select(
        *predictions.columns, weight.alias("weight")
    )


def rank_weighted_returns(
    predictions: DataFrame,
    section: Sequence[str],
    rule: RankWeighting = EPSILON_WEIGHTING,
) -> DataFrame:
    """Compute the portfolio return ``ret`` per cross-section under ``rule``."""
    return returns_from_ranks(with_ranks(predictions, section, ["pred"]), section, rule)


def returns_from_ranks(
    ranked: DataFrame,
    section: Sequence[str],
    rule: RankWeighting,
    **sum_columns: Column,
) -> DataFrame:
    """Compute :func:`rank_weighted_returns` from pre-ranked rows, summing any ``sum_columns`` in the same pass."""
    ret = rule.rescaled(F.col("long_gain"), F.col("short_gain"))
    return _aggregate_legs(ranked, section, rule, **sum_columns).select(
        *section, ret.alias("ret"), *sum_columns
    )


def grid_returns(
    scored: DataFrame,
    section: Sequence[str],
    width: int,
    rule: RankWeighting = EPSILON_WEIGHTING,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute :func:`rank_weighted_returns` for the ``width`` candidate forecasts in ``x``, keyed by index ``slot``."""
    ranked = rank_vectors(
        scored.select(*section, "y", "x"), section, width, largest=max_group_rows
    )
    candidates = ranked.select(
        *section, "y", "group_rows", F.posexplode("x").alias("slot", "pred_rank")
    )
    return returns_from_ranks(candidates, [*section, "slot"], rule)


def demeaned_weights(predictions: DataFrame, section: Sequence[str]) -> DataFrame:
    """Add ``weight``: the demeaned forecast, normalised to a gross exposure of 1."""
    demeaned = _with_demeaned_forecast(predictions, section)
    gross_exposure = broadcast_if_small(
        demeaned.groupBy(*section).agg(F.sum(F.abs("tilt")).alias("gross"))
    )
    weight = zero_if_negligible(
        ratio_or_zero(F.col("tilt"), F.col("gross")), WEIGHT_TOLERANCE
    )
    return demeaned.join(gross_exposure, list(section)).select(
        *predictions.columns, weight.alias("weight")
    )


def demeaned_returns(
    predictions: DataFrame,
    section: Sequence[str],
    materialise: bool = True,
    **sum_columns: Column,
) -> DataFrame:
    """Aggregate ``n_rows``, ``sum_columns``, ``ret`` under :func:`demeaned_weights` and ``market_ret`` per cross-section.

    If ``materialise`` is false, no checkpoint is created and adaptive query execution decides whether to broadcast.
    """
    sum_exprs = [
        F.sum(amount).alias(name)
        for name, amount in ({"n_rows": F.lit(1)} | sum_columns).items()
    ]
    ret = ratio_or_zero(F.sum(F.col("tilt") * F.col("y")), F.sum(F.abs("tilt")))
    return (
        _with_demeaned_forecast(predictions, section, materialise)
        .groupBy(*section)
        .agg(*sum_exprs, ret.alias("ret"), F.avg("y").alias("market_ret"))
    )


def market_returns(df: DataFrame, section: Sequence[str]) -> DataFrame:
    """Compute the equal-weighted benchmark per cross-section: ``n_rows`` and the mean target as ``ret``."""
    return df.groupBy(*section).agg(
        F.count("*").alias("n_rows"), F.avg("y").alias("ret")
    )


def average_overlaps(returns: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Average ``ret`` per series and month over the ``n_windows`` test windows that cover that month."""
    return returns.groupBy(*series_keys, "eom").agg(
        F.count("*").alias("n_windows"), F.avg("ret").alias("ret")
    )


def with_cumulative_returns(
    returns: DataFrame, series_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``cum_ret``, null where ``ret`` is null. A series has one row per date, so window partitions stay small."""
    expanding_window = (
        Window.partitionBy(*series_keys)
        .orderBy("eom")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    growth = F.product(1 + F.col("ret")).over(expanding_window)
    return returns.withColumn("cum_ret", F.when(F.col("ret").isNotNull(), growth - 1))


def _with_demeaned_forecast(
    predictions: DataFrame, section: Sequence[str], materialise: bool = True
) -> DataFrame:
    means = predictions.groupBy(*section).agg(
        statistics.mean("pred").alias("mean_pred")
    )
    means = broadcast_if_small(means) if materialise else means
    return predictions.join(means, list(section)).withColumn(
        "tilt", F.col("pred") - F.col("mean_pred")
    )


def _aggregate_legs(
    ranked: DataFrame,
    section: Sequence[str],
    rule: RankWeighting,
    **sum_columns: Column,
) -> DataFrame:
    """Aggregate the ``gross`` centred rank and each leg's size and gain after clipping, per cross-section.

    A leg's weights sum to 0.5, so the cap can bind only within ``0.5 / cap`` ranks of either tail.
    Those few ranks are grouped individually and the rest of each leg is summed, so a single pass
    suffices even though clipping depends on a total.
    """
    centred = centred_rank("pred_rank")
    in_tail = (F.col("group_rows") + 1) / 2 - F.abs(centred) <= 0.5 / rule.cap
    amounts = {"size": F.abs(centred), "gain": centred * F.col("y"), **sum_columns}
    rank_buckets = (
        ranked.groupBy(
            *section,
            (centred > 0).alias("is_long"),
            F.when(in_tail, F.abs(centred)).alias("edge"),
        )
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumn("gross", F.sum("size").over(Window.partitionBy(*section)))
    )
    unclipped_scale = ratio_or_zero(F.lit(1.0), F.col("gross") + rule.eps)
    scale = F.least(unclipped_scale, F.try_divide(F.lit(rule.cap), F.col("edge")))
    leg_conditions = {"long": F.col("is_long"), "short": ~F.col("is_long")}
    return rank_buckets.groupBy(*section, "gross").agg(
        *(
            F.sum(F.when(in_leg, scale * F.col(amount)).otherwise(0.0)).alias(
                f"{leg}_{amount}"
            )
            for leg, in_leg in leg_conditions.items()
            for amount in ("size", "gain")
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
