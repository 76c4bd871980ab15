"""Portfolio construction and evaluation queries for external model forecasts and saved return files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import (
    checkpoint,
    create_literal_table,
    resolve_output_dir,
    spread,
)
from factorloom.functions.numeric import is_finite
from factorloom.operators import evaluation, portfolio, tuning
from factorloom.operators.evaluation import WINDOW_SECTION_KEYS
from factorloom.plans import forecast_studies, saved_returns
from factorloom.plans.walk_forward import Layout
from factorloom.sources import forecasts, sinks
from factorloom.sources.panel import read_panel
from factorloom.sources.tables import read_table

EVAL_START = Layout().eval_start
COMPARED_MODELS = ("blend", "trend", "rating")


def rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-short weights from each model's monthly ranking, with a cap per stock."""
    return portfolio.rank_weights(
        _read_long_forecasts(spark, data_dir), WINDOW_SECTION_KEYS
    ).drop("y")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capped rank weights, with the long and short legs each normalised to a gross exposure of 0.5."""
    return portfolio.rank_weights(
        _read_long_forecasts(spark, data_dir),
        WINDOW_SECTION_KEYS,
        portfolio.BALANCED_WEIGHTING,
    ).drop("y")


def demeaned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-short weights proportional to each forecast's deviation from the monthly mean."""
    return portfolio.demeaned_weights(
        _read_long_forecasts(spark, data_dir), WINDOW_SECTION_KEYS
    ).drop("y")


def portfolio_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's monthly and cumulative rank-weighted returns, and write the monthly ones in wide format."""
    forecasts_df = _read_forecasts(spark, data_dir)
    returns_df = checkpoint(
        evaluation.build_return_series(
            portfolio.rank_weighted_returns(
                forecasts.to_long(forecasts_df), WINDOW_SECTION_KEYS
            )
        )
    )
    sinks.write_monthly_returns(
        returns_df,
        resolve_output_dir(spark, "portfolio", output_dir),
        forecasts.get_model_names(forecasts_df),
    )
    return returns_df


def market_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and cumulative returns of an equal-weighted portfolio of all stocks in the panel."""
    return portfolio.with_cumulative_returns(
        portfolio.market_returns(read_panel(spark, data_dir).labelled().rows, ["eom"])
    )


def prediction_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly rank information coefficient (IC) against realised returns."""
    return evaluation.compute_rank_ic(_read_long_forecasts(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, out-of-sample R-squared, return and Sharpe ratio for every forecast column."""
    return evaluation.compute_model_metrics(
        forecasts.to_long(_read_forecasts(spark, data_dir)).where(is_finite("y_null"))
    )


def named_models_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample R-squared, return and Sharpe ratio for ``COMPARED_MODELS`` on their common rows."""
    return forecast_studies.compare_models(
        _read_forecasts(spark, data_dir), COMPARED_MODELS
    )


def ensemble_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest averaged and stacked ensembles per window, fitting the stacking weights on earlier months."""
    return forecast_studies.combine_models(
        _read_forecasts(spark, data_dir),
        resolve_output_dir(spark, "ensemble", output_dir),
    )


def trading_cost_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's monthly turnover, bid-ask spread cost and net return."""
    output_path = resolve_output_dir(spark, "trading-costs", output_dir)
    return forecast_studies.apply_trading_costs(
        _read_forecasts(spark, data_dir), read_panel(spark, data_dir), output_path
    )


def liquidity_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's exposure and return at three fund sizes, trading at most 5% of a stock's volume per month."""
    output_path = resolve_output_dir(spark, "liquidity", output_dir)
    return forecast_studies.apply_liquidity_limits(
        _read_forecasts(spark, data_dir), read_panel(spark, data_dir), output_path
    )


def factor_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each model's portfolio return to the market and the themes in the feature catalogue."""
    catalog_df = read_table(spark, data_dir, "feature_catalog")
    output_path = resolve_output_dir(spark, "attribution", output_dir)
    return forecast_studies.attribute_returns(
        _read_forecasts(spark, data_dir),
        read_panel(spark, data_dir),
        catalog_df,
        output_path,
    )


def window_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write accuracy, portfolio performance and rank IC per model and test window."""
    predictions_df = forecasts.to_long(_read_forecasts(spark, data_dir))
    metrics_df = checkpoint(
        evaluation.compute_window_metrics(
            evaluation.compute_monthly_metrics(predictions_df)
        )
    )
    sinks.write_report(
        metrics_df,
        f"{resolve_output_dir(spark, 'metrics', output_dir)}/window_metrics",
        "window_no",
        "model",
    )
    return metrics_df


def summary_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each model's annualised performance and rank IC in the evaluation period, with a market benchmark."""
    forecasts_df = _read_forecasts(spark, data_dir).where(F.col("eom") >= EVAL_START)
    predictions_df = forecasts.to_long(forecasts_df)
    monthly_metrics_df = checkpoint(evaluation.compute_monthly_metrics(predictions_df))
    returns_df = evaluation.build_return_series(
        monthly_metrics_df, market_rows=forecasts.filter_labelled(forecasts_df)
    )
    summary_df = checkpoint(
        evaluation.summary(
            returns_df, evaluation.compute_pooled_ic(monthly_metrics_df, predictions_df)
        )
    )
    sinks.write_report(
        summary_df,
        f"{resolve_output_dir(spark, 'metrics', output_dir)}/summary",
        "model",
    )
    return summary_df


def best_model_by_window_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean Sharpe ratio in the tuning and evaluation windows, flagging the best in tuning."""
    forecasts_df = _read_forecasts(spark, data_dir)
    phases_df = forecasts_df.groupBy("window_no").agg(
        (F.max("eom") < EVAL_START).alias("is_tuning")
    )
    sharpes_df = tuning.compute_window_sharpes(
        portfolio.rank_weighted_returns(
            forecasts.to_long(forecasts_df), WINDOW_SECTION_KEYS
        ),
        ["model"],
    )
    tune_sharpe = F.when(F.col("is_tuning"), F.col("sharpe"))
    eval_sharpe = F.when(~F.col("is_tuning"), F.col("sharpe"))
    scores_df = (
        sharpes_df.join(phases_df, "window_no")
        .groupBy("model")
        .agg(
            F.count(tune_sharpe).alias("n_tune"),
            tuning.mean_score(tune_sharpe).alias("tune_sharpe"),
            F.count(eval_sharpe).alias("n_eval"),
            tuning.mean_score(eval_sharpe).alias("eval_sharpe"),
        )
    )
    models_df = create_literal_table(
        spark,
        enumerate(forecasts.get_model_names(forecasts_df)),
        "slot int, model string",
    )
    all_scores_df = models_df.join(scores_df, "model", "left").fillna(
        0, ["n_tune", "n_eval"]
    )
    return tuning.mark_best(all_scores_df, F.col("tune_sharpe"), ["slot"]).drop("slot")


def saved_returns_cumulative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cumulative returns of every strategy in the saved return files."""
    files_df = read_table(spark, data_dir, "return_files")
    return saved_returns.compound_returns(
        files_df, resolve_output_dir(spark, "saved-returns", output_dir)
    )


def saved_returns_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the annualised performance of every strategy in the saved return files."""
    files_df = read_table(spark, data_dir, "return_files")
    return saved_returns.summarize_performance(
        files_df, resolve_output_dir(spark, "saved-returns", output_dir)
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "forecasts"))


def _read_long_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.to_long(_read_forecasts(spark, data_dir)).select(
        *WINDOW_SECTION_KEYS, "id", "pred", "y"
    )
