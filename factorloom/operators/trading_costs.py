"""Monthly portfolio turnover and transaction costs based on bid-ask spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import broadcast_if_small
from factorloom.functions.numeric import is_finite

DEFAULT_SPREAD = 0.01


def compute_trades(weights: DataFrame, months: DataFrame) -> DataFrame:
    """Compute ``trade`` per ``model``, ``eom`` and ``id``: the absolute position change since the model's prior month.

    A position is a stock's total ``weight`` for the month divided by ``n_windows`` from ``months``.
    Positions start at 0, do not drift, and stay open after the last month. Each weight is emitted as a
    positive delta in its own month and a negative delta in the next, which avoids a self-join.
    """
    next_month = (
        F.lead("eom")
        .over(Window.partitionBy("model").orderBy("eom"))
        .alias("following")
    )
    calendar = broadcast_if_small(
        months.select("model", "eom", "n_windows", next_month), F.octet_length("model")
    )
    position = F.col("weight") / F.col("n_windows")
    position_deltas = F.stack(F.lit(2), "eom", position, "following", -position).alias(
        "eom", "change"
    )
    return (
        weights.join(calendar, ["model", "eom"])
        .select("model", "id", position_deltas)
        .where(F.col("eom").isNotNull())
        .groupBy("model", "eom", "id")
        .agg(F.abs(F.sum("change")).alias("trade"))
    )


def compute_monthly_costs(
    trades: DataFrame, quotes: DataFrame, default_spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Compute ``turnover`` and ``cost`` per model and month, charging half the spread on each trade.

    A stock's spread is the monthly mean of its finite, non-negative ``spread`` values in ``quotes``,
    forward-filled into months without any. Trades and quotes are both aggregated by month first, which
    keeps each stock's window partition small.
    """
    valid_quotes = quotes.where(is_finite("spread") & (F.col("spread") >= 0))
    spreads = valid_quotes.groupBy("id", "eom").agg(F.avg("spread").alias("spread"))
    latest_spread = F.last("spread", ignorenulls=True).over(
        Window.partitionBy("id").orderBy("eom")
    )
    return (
        trades.unionByName(spreads, allowMissingColumns=True)
        .withColumn("spread", F.coalesce(latest_spread, F.lit(default_spread)))
        .where(F.col("trade").isNotNull())
        .groupBy("model", "eom")
        .agg(
            F.sum("trade").alias("turnover"),
            F.sum(F.col("trade") * F.col("spread") / 2).alias("cost"),
        )
    )
