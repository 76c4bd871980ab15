"""Baseline models for benchmarking: per-stock historical average, OLS and tuned ridge regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import cached, checkpoint, run_concurrently
from factorloom.functions.names import unpack_columns
from factorloom.functions.splits import in_split
from factorloom.functions.statistics import annualised_metrics
from factorloom.operators import evaluation, linear, portfolio, profiling
from factorloom.operators.benchmarks import with_entity_mean
from factorloom.plans import holdout, prepared_splits
from factorloom.sources import forecasts, sinks
from factorloom.sources.panel import Roles

MODELS = ("historical_average", "ols", "ridge")


def compare_baselines(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str,
    alphas: Sequence[float] = holdout.MSE_ALPHAS,
    roles: Roles = Roles(),
) -> DataFrame:
    """Fit the three models on the saved training set and return one row of metrics for each.

    Portfolios weight stocks by their demeaned forecast. Saves ``model_metrics``, ``portfolio_metrics``,
    ``test_predictions`` and ``monthly_returns`` as CSV, and ``summary`` as JSON.
    """
    panel = prepared_splits.load_splits(spark, splits_dir, roles=roles)
    vectors_df = panel.complete().vectors("split")
    moments = holdout.compute_split_moments(vectors_df, ("train", "valid"))
    ridge_grid = holdout.tune_ridge(moments, alphas)
    ols = linear.fit_ols(moments.where(in_split("train"))).withColumn(
        "model", F.lit("ols")
    )
    models_df = ols.unionByName(
        ridge_grid.where("is_best").withColumn("model", F.lit("ridge")),
        allowMissingColumns=True,
    )
    alpha_scores = sinks.collect_records(
        ridge_grid.select("alpha", "valid_mse", "is_best")
    )
    best_alpha = next(row["alpha"] for row in alpha_scores if row["is_best"])

    scored_df = linear.apply_linear_forms(
        vectors_df.where(in_split("valid", "test")), models_df, order=["model"]
    )
    wide_df = with_entity_mean(
        scored_df, vectors_df.where(in_split("train")), "pred_historical_average"
    ).drop("is_seen")
    with cached(unpack_columns(wide_df, ["pred_ols", "pred_ridge"])) as wide_df:
        long_df = forecasts.to_long(wide_df, Roles(target="y"))
        errors = (
            long_df.withColumns(evaluation.squared_error_columns())
            .groupBy("model", "split")
            .agg(*evaluation.accuracy_aggregates())
        )
        returns = checkpoint(
            portfolio.demeaned_returns(
                long_df.where(in_split("test")), ["model", "eom"]
            )
        )
        metrics_df = checkpoint(
            errors.groupBy("model")
            .agg(*holdout.split_error_aggregates())
            .join(
                returns.groupBy("model").agg(*annualised_metrics(sample=False)),
                "model",
                "left",
            )
            .withColumn("alpha", F.when(F.col("model") == "ridge", best_alpha))
            .select(
                "model",
                "alpha",
                "valid_mse",
                "test_oos_r2",
                "ann_ret",
                "ann_vol",
                "sharpe",
            )
        )
        model_metrics = metrics_df.select("model", "alpha", "valid_mse", "test_oos_r2")
        portfolio_metrics = metrics_df.select("model", "ann_ret", "ann_vol", "sharpe")
        predictions = roles.restore(
            wide_df.where(in_split("test")).drop("split", "y_null")
        )

        def build_summary() -> dict:
            return {
                "rows": sinks.collect_records(profiling.count_complete_rows(panel)),
                "alpha_grid": alpha_scores,
                "chosen_alpha": best_alpha,
                "metrics": sinks.collect_records(metrics_df),
            }

        run_concurrently(
            spark,
            [
                lambda: sinks.write_report(
                    model_metrics, f"{output_dir}/model_metrics", "model"
                ),
                lambda: sinks.write_report(
                    portfolio_metrics, f"{output_dir}/portfolio_metrics", "model"
                ),
                lambda: sinks.write_csv(predictions, f"{output_dir}/test_predictions"),
                lambda: sinks.write_monthly_returns(returns, output_dir, MODELS),
                lambda: sinks.write_record(
                    spark, build_summary(), f"{output_dir}/summary"
                ),
            ],
        )
    return metrics_df
