"""Queries for linear model forecasts, hyperparameter tuning and model comparison."""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import run_concurrently, resolve_output_dir
from factorloom.functions.names import unpack_columns
from factorloom.functions.splits import DEFAULT_SPLITS, STUDY_SPLITS, SplitDates
from factorloom.operators import linear, versions
from factorloom.operators.benchmarks import with_entity_mean
from factorloom.operators.features import with_log_size
from factorloom.operators.recipes import LOG_FIRST, RECIPES
from factorloom.plans import category_models, holdout, outperformance
from factorloom.plans.expanding import ExpandingStudy
from factorloom.plans.holdout import Holdout, SharedHoldout
from factorloom.plans.rolling_backtest import ridge_on_factors
from factorloom.plans.rolling_models import RIDGE_ALPHAS
from factorloom.plans.walk_forward import WINDOW_KEYS, WalkForward
from factorloom.sources import feed
from factorloom.sources.panel import Panel, read_panel
from factorloom.sources.tables import read_table

FEATURE_COUNTS = (1, 5, 10, 20)


def entity_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock with its training mean, falling back to the global mean for unseen stocks."""
    panel = read_panel(spark, data_dir).labelled().split_by(STUDY_SPLITS)
    df = panel.rows.select("split", "id", "eom", "y")
    is_training = STUDY_SPLITS.covers("train")
    return panel.roles.restore(
        with_entity_mean(df.where(~is_training), df.where(is_training))
    )


def ols_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pooled OLS on the training split and predict the validation and test splits."""
    with Holdout(read_panel(spark, data_dir), LOG_FIRST) as dataset:
        model = linear.fit_ols(dataset.moments())
        return dataset.panel.roles.restore(
            linear.predict(dataset.labelled("valid", "test"), model)
        )


def outperformance_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out row's probability of beating the monthly median return with tuned logistic regression."""
    return outperformance.classify(
        read_panel(spark, data_dir),
        resolve_output_dir(spark, "outperformance", output_dir),
    )


def tune_alpha_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation MSE for each ridge penalty and flag the best one."""
    with Holdout(
        read_panel(spark, data_dir).through(STUDY_SPLITS, "valid"), LOG_FIRST
    ) as dataset:
        moments = holdout.compute_split_moments(dataset.labelled(), ("train", "valid"))
    return holdout.tune_ridge(moments).select(
        "grid_pos", "alpha", "n_valid", "valid_mse", "is_best"
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients along a penalty grid to show how many predictors a forecast needs."""
    with Holdout(
        read_panel(spark, data_dir).through(STUDY_SPLITS, "train"), LOG_FIRST
    ) as dataset:
        return holdout.fit_lasso_path(dataset).select(
            "grid_pos", "term", "penalty", "objective", "coef"
        )


def feature_count_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ridge on the top k features for increasing k, up to the full feature set."""
    with Holdout(read_panel(spark, data_dir), LOG_FIRST) as dataset:
        return holdout.feature_count_curve(
            dataset, (*FEATURE_COUNTS, len(dataset.features))
        )


def country_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each single-country model and the pooled model on every country."""
    with Holdout(
        read_panel(spark, data_dir), LOG_FIRST, carry=["excntry"], read_once=True
    ) as dataset:
        metrics_df = holdout.evaluate_group_transfer(dataset, "excntry")
    renames = {
        "train_group": "train_country",
        "test_group": "test_country",
        "n_rows": "n_test",
    }
    return metrics_df.replace("group", "country", "scope").withColumnsRenamed(renames)


def preprocessing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare preprocessing recipes by evaluating the same ridge model on the same rows."""

    def evaluate_recipes(
        panel: Panel, dates: SplitDates, *recipes: str
    ) -> list[DataFrame]:
        with SharedHoldout(
            panel, [RECIPES[recipe] for recipe in recipes], dates
        ) as dataset:
            metrics = run_concurrently(
                spark,
                [
                    partial(holdout.ridge_accuracy, variant)
                    for variant in dataset.variants()
                ],
            )
        return [
            df.select(F.lit(recipe).alias("recipe"), "*")
            for recipe, df in zip(recipes, metrics)
        ]

    raw_panel = read_panel(spark, data_dir)
    tasks = [
        partial(evaluate_recipes, raw_panel, STUDY_SPLITS, "impute_first", "log_first"),
        partial(
            evaluate_recipes,
            with_log_size(raw_panel.labelled()),
            DEFAULT_SPLITS,
            "winsor_first",
        ),
    ]
    return reduce(DataFrame.union, chain(*run_concurrently(spark, tasks)))


def tune_alpha_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's validation Sharpe ratio for each ridge penalty and flag the best one."""
    with ExpandingStudy(
        read_panel(spark, data_dir).through(DEFAULT_SPLITS, "valid")
    ) as study:
        return study.alpha_scores


def expanding_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test year with a ridge model refitted on all prior data."""
    with ExpandingStudy(read_panel(spark, data_dir)) as study:
        return study.panel.roles.restore(study.predictions())


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most positive and ten most negative coefficients of the last expanding-window refit."""
    with ExpandingStudy(read_panel(spark, data_dir), refits=slice(-1, None)) as study:
        return study.top_coefficients()


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients for each walk-forward window and penalty to show shrinkage and drift."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        models = linear.fit_ridge(dataset.moments, WINDOW_KEYS, RIDGE_ALPHAS)
        return linear.terms(models, dataset.features).select(
            "window_no", "grid_pos", "term", "alpha", "coef"
        )


def tune_alpha_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penalty's mean Sharpe ratio over the tuning windows, for all features and for cluster factors."""
    with WalkForward(read_panel(spark, data_dir), tuning_only=True) as dataset:
        return ridge_on_factors(dataset).scores.withColumnRenamed("slot", "grid_pos")


def rolling_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the evaluation windows with ridge models fitted on all features and on cluster factors."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        ridge = ridge_on_factors(dataset)
        scored_df = dataset.with_y_null(ridge.scored_rows()).select(
            "window_no", "id", "eom", "y", "y_null", "x"
        )
        return dataset.panel.roles.restore(
            unpack_columns(
                scored_df, [f"pred_ridge_{name}" for name in ridge.sets.names]
            )
        )


def rolling_category_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return walk-forward ridge forecasts, one-hot encoding the countries and sectors in each training window."""
    securities_df = read_table(spark, data_dir, "securities")
    run_dir = resolve_output_dir(spark, "categories", output_dir)
    forecasts_df = category_models.forecast_with_categories(
        read_panel(spark, data_dir), run_dir, register=securities_df
    )
    return forecasts_df.withColumnRenamed("excntry_index", "country_index")


def live_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the most recent months and return forecasts and weights for the latest records of new feed months."""
    securities_df = read_table(spark, data_dir, "securities")
    run_dir = resolve_output_dir(spark, "live", output_dir)
    category_models.train_live_model(
        read_panel(spark, data_dir), run_dir, register=securities_df
    )
    latest_df = versions.get_latest_records(
        feed.parse_feed(
            feed.filter_valid_keys(read_table(spark, data_dir, "panel_feed"))
        )
    )
    return category_models.build_live_portfolio(
        latest_df, run_dir, f"{run_dir}/portfolio", securities_df, keep=["delivery_id"]
    )
