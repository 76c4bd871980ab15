"""Liquidity-constrained holdings, with monthly trades capped at a fraction of each stock's volume."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.names import nested_literal
from factorloom.functions.numeric import is_finite
from factorloom.operators import matrices

FUND_SIZES = (10**8, 10**9, 10**10)
PARTICIPATION_RATE = 0.05


def with_volumes(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the mean finite, non-negative ``volume`` from ``quotes`` for each stock and month, defaulting to 0."""
    valid_quotes = quotes.where(is_finite("volume") & (F.col("volume") >= 0))
    volumes = valid_quotes.groupBy("id", "eom").agg(F.avg("volume").alias("volume"))
    return positions.join(volumes, ["id", "eom"], "left").fillna(0.0, ["volume"])


def compute_constrained_holdings(
    target_weights: DataFrame,
    fund_sizes: Sequence[int] = FUND_SIZES,
    participation_rate: float = PARTICIPATION_RATE,
) -> DataFrame:
    """Return one row per input row and ``fund_size``, with the ``holding`` closest to ``goal`` within the trade limit.

    ``target_weights`` has one row per ``model``, ``id`` and ``month_no``, with the stock's ``volume``. ``holding`` and
    ``goal`` are fractions of the fund. A position starts from 0 unless it was held in the previous month. Each
    holding depends on the previous one, so tasks iterate over months, vectorised across stocks.
    """
    if min(fund_sizes, default=0) <= 0 or participation_rate <= 0:
        raise ValueError("Fund sizes and the share of volume must be positive.")

    def simulate_trades(batches: matrices.Batches) -> matrices.Batches:
        last_holdings = np.zeros(len(fund_sizes))
        for batch in batches:
            target, volume, is_consecutive = (
                np.array(batch[name])[:, None]
                for name in ("goal", "volume", "continues")
            )
            trade_limits = participation_rate * volume / np.array(fund_sizes)
            row_indices = np.arange(len(batch))
            months_held = row_indices - np.maximum.accumulate(
                np.where(is_consecutive[:, 0], 0, row_indices)
            )
            # holdings[i + 1] is the result for row i, so holdings[i] is the position it starts from.
            holdings = np.vstack([last_holdings, np.zeros_like(trade_limits)])
            for indices in np.split(
                months_held.argsort(), np.bincount(months_held).cumsum()[:-1]
            ):
                previous = holdings[indices] * is_consecutive[indices]
                holdings[indices + 1] = target[indices].clip(
                    previous - trade_limits[indices], previous + trade_limits[indices]
                )
            last_holdings = holdings[-1]
            yield batch.drop_columns("continues").append_column(
                "holdings", matrices.to_vectors(holdings[1:])
            )

    previous_month = F.lag("month_no").over(
        Window.partitionBy("model", "id").orderBy("month_no")
    )
    flagged_targets = target_weights.withColumn(
        "continues", previous_month.eqNullSafe(F.col("month_no") - 1)
    )
    schema = matrices.keyed_schema(
        target_weights, target_weights.columns, "holdings array<double>"
    )
    holdings_df = matrices.map_batches(
        flagged_targets.sortWithinPartitions("model", "id", "month_no"),
        simulate_trades,
        schema,
    )
    per_fund = holdings_df.select(
        *target_weights.columns, F.posexplode("holdings").alias("fund_no", "holding")
    )
    return per_fund.withColumn(
        "fund_size", F.get(nested_literal(list(fund_sizes), "array<long>"), "fund_no")
    ).drop("fund_no")
