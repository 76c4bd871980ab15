"""Forecast table analyses: model comparison, ensembling, trading simulation and return attribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    broadcast_if_small,
    spread,
)
from factorloom.functions.names import (
    name_at,
    pack_columns,
    position_of,
    quoted,
    unpack_columns,
)
from factorloom.functions.numeric import finite, is_finite, zero_if_negligible
from factorloom.functions.splits import STUDY_SPLITS, add_date_pushdown_filter
from factorloom.functions.statistics import annualised_metrics
from factorloom.operators import (
    attribution,
    evaluation,
    liquidity,
    portfolio,
    trading_costs,
)
from factorloom.operators.evaluation import WINDOW_SECTION_KEYS
from factorloom.operators.stacking import fit_stacking_weights
from factorloom.sources import forecasts, sinks
from factorloom.sources.panel import Panel, Roles

SPREAD_COLUMN = "bidaskhl_21d"
VOLUME_COLUMN = "dolvol"
RETURN_TOLERANCE = 1e-12


def compare_models(
    forecast_df: DataFrame, models: Sequence[str] | None = None, roles: Roles = Roles()
) -> DataFrame:
    """Score ``models`` (default: all) on the rows where all their forecasts, the target and ``y_null`` are finite."""
    models = list(dict.fromkeys(models or forecasts.get_model_names(forecast_df)))
    scores = evaluation.compute_model_metrics(
        forecasts.to_long_complete_cases(forecast_df, models, roles),
        F.count("*").alias("n_months"),
    )
    list_pos = position_of(models, "model").alias("list_pos")
    return checkpoint(
        scores.select(
            "model", list_pos, "n_rows", "n_months", "oos_r2", "ann_ret", "sharpe"
        )
    )


def combine_models(
    forecast_df: DataFrame, output_dir: str, roles: Roles = Roles()
) -> DataFrame:
    """Return ensemble weights, accuracy and demeaned returns per window and ``method`` (``average`` or ``stacked``).

    Only rows with a finite target and ``y_null`` are used, and missing forecasts are imputed with ``y_null``.
    The ensemble predictions are written to the forecast table ``combined``, with one model per method.
    """
    models = forecasts.get_model_names(forecast_df)
    raw_preds = pack_columns([forecasts.PREDICTION_PREFIX + model for model in models])
    imputed_preds = F.transform(
        raw_preds, lambda pred: F.coalesce(finite(pred), "y_null")
    ).alias("x")
    base_columns = ["id", "eom", "window_no", "y", "y_null"]
    labelled_df = (
        forecasts.filter_labelled(forecast_df, roles)
        .where(is_finite("y_null"))
        .select(*base_columns, imputed_preds)
    )
    stacking_weights = broadcast_if_small(
        fit_stacking_weights(labelled_df, len(models)),
        extra_bytes=F.lit(8 * len(models)),
    )
    equal_weights = F.array_repeat(F.lit(1 / len(models)), len(models))

    def weighted_sum(weights: Column) -> Column:
        return sum(F.get("x", pos) * F.get(weights, pos) for pos in range(len(models)))

    ensemble_df = labelled_df.join(stacking_weights, "window_no").select(
        *base_columns,
        weighted_sum(equal_weights).alias("pred_average"),
        weighted_sum(F.col("weights")).alias("pred_stacked"),
    )
    predictions = forecasts.to_long(
        sinks.write_parquet(roles.restore(ensemble_df), f"{output_dir}/combined"), roles
    )
    scores = (
        portfolio.demeaned_returns(
            predictions, WINDOW_SECTION_KEYS, **evaluation.squared_error_columns()
        )
        .groupBy("window_no", F.col("model").alias("method"))
        .agg(*evaluation.accuracy_aggregates(), *annualised_metrics(flat_as_zero=True))
    )
    is_stacked = F.col("method") == "stacked"
    weight_names = [f"w_{model}" for model in models]
    scores_with_weights = scores.join(stacking_weights, "window_no").withColumns(
        {
            "n_train": F.when(is_stacked, F.col("n_train")).otherwise(0),
            "weights": F.when(is_stacked, F.col("weights")).otherwise(equal_weights),
        }
    )
    output_columns = [
        "window_no",
        "method",
        "n_train",
        "n_rows",
        *weight_names,
        "oos_r2",
        "ann_ret",
        "sharpe",
    ]
    return unpack_columns(scores_with_weights, weight_names, "weights").select(
        *map(quoted, output_columns)
    )


def apply_trading_costs(
    forecast_df: DataFrame,
    panel: Panel,
    output_dir: str,
    spread_column: str = SPREAD_COLUMN,
    default_spread: float = trading_costs.DEFAULT_SPREAD,
) -> DataFrame:
    """Compute gross and net rank-weighted returns per model and month, using the bid-ask spreads in ``panel``.

    Writes the returns to ``monthly``, and each model's mean turnover and annualised performance to ``summary``.
    """
    predictions = forecasts.to_long(forecast_df, panel.roles).select(
        *WINDOW_SECTION_KEYS, "id", "pred", "y"
    )
    weights = portfolio.rank_weights(predictions, WINDOW_SECTION_KEYS)
    window_returns = weights.groupBy(*WINDOW_SECTION_KEYS).agg(
        F.sum(F.col("weight") * F.col("y")).alias("ret")
    )
    gross_returns = checkpoint(
        portfolio.average_overlaps(window_returns, ["model"]).withColumnRenamed(
            "ret", "gross_ret"
        )
    )
    spreads = unpack_columns(panel.with_features([spread_column]).vectors(), ["spread"])
    costs = trading_costs.compute_monthly_costs(
        trading_costs.compute_trades(weights, gross_returns), spreads, default_spread
    )

    net_returns = gross_returns.join(costs, ["model", "eom"]).withColumn(
        "ret", F.col("gross_ret") - F.col("cost")
    )
    net_returns = portfolio.with_cumulative_returns(
        net_returns, ["model"]
    ).withColumnsRenamed({"ret": "net_ret", "cum_ret": "cum_net_ret"})
    metric_names = ("gross_ret", "turnover", "cost", "net_ret", "cum_net_ret")
    monthly = checkpoint(
        net_returns.select(
            "model",
            "eom",
            *(
                zero_if_negligible(F.col(name), RETURN_TOLERANCE).alias(name)
                for name in metric_names
            ),
        )
    )

    summary = (
        monthly.unpivot(
            ["model", "turnover"], ["gross_ret", "net_ret"], "series", "ret"
        )
        .groupBy("model", "series")
        .agg(F.avg("turnover").alias("mean_turnover"), *annualised_metrics())
    )
    sinks.write_report(monthly, f"{output_dir}/monthly", "model", "eom")
    sinks.write_report(summary, f"{output_dir}/summary", "model", "series")
    return monthly


def apply_liquidity_limits(
    forecast_df: DataFrame,
    panel: Panel,
    output_dir: str,
    fund_sizes: Sequence[int] = liquidity.FUND_SIZES,
    participation_rate: float = liquidity.PARTICIPATION_RATE,
    volume_column: str = VOLUME_COLUMN,
) -> DataFrame:
    """Simulate the rank-weighted portfolio under liquidity constraints, per model, fund size and month.

    Each stock's monthly trade is capped at ``participation_rate`` of its volume in ``panel``. ``shortfall``
    is the total absolute deviation of the holdings from their target weights. A position is closed
    immediately when the model stops forecasting the stock. Writes the results to ``monthly``, and the
    annualised performance per model and fund size to ``summary``.
    """
    predictions = forecasts.to_long(forecast_df, panel.roles).select(
        *WINDOW_SECTION_KEYS, "id", "pred", "y"
    )
    weights = portfolio.rank_weights(predictions, WINDOW_SECTION_KEYS)
    window_counts = weights.groupBy("model", "eom").agg(
        F.count_distinct("window_no").alias("n_windows")
    )
    month_no = F.row_number().over(Window.partitionBy("model").orderBy("eom"))
    calendar = broadcast_if_small(
        window_counts.withColumn("month_no", month_no), F.octet_length("model")
    )
    target_weights = (
        weights.groupBy("model", "eom", "id")
        .agg(F.sum("weight").alias("weight"), F.avg("y").alias("y"))
        .join(calendar, ["model", "eom"])
        .select(
            "model",
            "id",
            "eom",
            "month_no",
            "y",
            (F.col("weight") / F.col("n_windows")).alias("goal"),
        )
    )
    first_month, last_month = calendar.agg(F.min("eom"), F.max("eom")).first()
    volumes = add_date_pushdown_filter(
        unpack_columns(
            panel.with_features([volume_column]).dated_vectors(), ["volume"]
        ),
        first_month,
        last_month,
    )
    targets_with_volumes = liquidity.with_volumes(
        target_weights, volumes.where(F.col("eom").between(first_month, last_month))
    )

    series_keys = ["model", "fund_size"]
    holding = F.col("holding")
    metric_exprs = {
        "gross_exposure": F.abs(holding),
        "net_exposure": holding,
        "shortfall": F.abs(F.col("goal") - holding),
        "ret": holding * F.col("y"),
    }
    totals = (
        liquidity.compute_constrained_holdings(
            targets_with_volumes, sorted(set(fund_sizes)), participation_rate
        )
        .groupBy(*series_keys, "eom")
        .agg(
            F.count("*").alias("n_stocks"),
            *(F.sum(expr).alias(name) for name, expr in metric_exprs.items()),
        )
    )
    rounded_metrics = {
        name: zero_if_negligible(F.col(name), RETURN_TOLERANCE)
        for name in (*metric_exprs, "cum_ret")
    }
    monthly = checkpoint(
        portfolio.with_cumulative_returns(totals, series_keys).withColumns(
            rounded_metrics
        )
    )
    sinks.write_report(monthly, f"{output_dir}/monthly", *series_keys, "eom")
    sinks.write_report(
        monthly.groupBy(*series_keys).agg(*annualised_metrics()),
        f"{output_dir}/summary",
        *series_keys,
    )
    return monthly


def attribute_returns(
    forecast_df: DataFrame,
    panel: Panel,
    catalog: DataFrame,
    output_dir: str,
    sign_cutoff: date = STUDY_SPLITS.train_end,
) -> DataFrame:
    """Regress each model's rank-weighted monthly return on the market and on the themes in ``catalog``.

    Each feature defines a long-short factor, signed so that its return up to ``sign_cutoff`` is positive.
    ``theme_<n>`` is the mean of the factors whose ``feature`` has that ``grp_idx``. Writes ``factor_returns``,
    ``theme_returns`` and the result, ``attribution``; see :func:`attribution.regress_series`.
    """
    spark = forecast_df.sparkSession
    labelled_df = panel.labelled().vectors()
    feature_themes = catalog.where(
        F.col("feature").isin(*panel.features) & F.col("grp_idx").isNotNull()
    )

    def compute_factor_returns() -> DataFrame:
        returns = attribution.align_factor_signs(
            attribution.factor_returns(spread(labelled_df), len(panel.features)),
            sign_cutoff,
        )
        return checkpoint(returns.withColumn("feature", name_at(panel.features)))

    def compute_model_returns() -> DataFrame:
        returns = portfolio.rank_weighted_returns(
            forecasts.to_long(forecast_df, panel.roles), WINDOW_SECTION_KEYS
        )
        return checkpoint(
            portfolio.average_overlaps(returns, ["model"]).withColumnRenamed("ret", "y")
        )

    def collect_theme_names() -> list[str]:
        theme_ids = collect_bounded(
            feature_themes.select("grp_idx").distinct(), "themes"
        )["grp_idx"].to_pylist()
        return [f"theme_{theme_id}" for theme_id in sorted(theme_ids)]

    factor_returns, model_returns, theme_names = run_concurrently(
        spark, [compute_factor_returns, compute_model_returns, collect_theme_names]
    )
    term_col = F.concat(F.lit("theme_"), F.col("grp_idx").cast("string")).alias("term")
    terms = [evaluation.MARKET, *theme_names]
    theme_returns = (
        factor_returns.join(feature_themes, "feature")
        .groupBy("eom", term_col)
        .agg(F.avg("ret").alias("ret"))
    )
    market_returns = portfolio.market_returns(labelled_df, ["eom"]).select(
        "eom", F.lit(evaluation.MARKET).alias("term"), "ret"
    )
    ordered_returns = F.sort_array(
        F.collect_list(F.struct(position_of(terms, "term"), "ret"))
    )["ret"]
    regressors = (
        market_returns.union(theme_returns)
        .groupBy("eom")
        .agg(ordered_returns.alias("x"))
    )
    attribution_df = checkpoint(
        attribution.regress_series(
            model_returns.join(regressors, "eom", "left"), ["model"], terms
        )
    )

    sinks.write_wide_report(
        factor_returns,
        f"{output_dir}/factor_returns",
        "eom",
        "feature",
        panel.features,
        "ret",
    )
    sinks.write_wide_report(
        theme_returns, f"{output_dir}/theme_returns", "eom", "term", theme_names, "ret"
    )
    sinks.write_report(attribution_df, f"{output_dir}/attribution", "model", "term")
    return attribution_df
