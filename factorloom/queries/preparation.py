"""Preprocessing and feature engineering queries."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import (
    checkpoint,
    run_concurrently,
    create_literal_table,
    resolve_output_dir,
)
from factorloom.functions.splits import DEFAULT_SPLITS, STUDY_SPLITS
from factorloom.operators import features, preprocessing, tuning
from factorloom.operators.encoding import OneHotEncoding
from factorloom.operators.recipes import (
    IMPUTE_FIRST,
    IMPUTE_ONLY,
    LOG_FIRST,
    RECIPES,
    WINSOR_FIRST,
    Recipe,
)
from factorloom.operators.vector_ranks import rank_vectors
from factorloom.plans import prepared_splits
from factorloom.plans.feature_chain import FeatureChain
from factorloom.plans.holdout import Holdout
from factorloom.plans.walk_forward import WalkForward
from factorloom.sources import feed, sinks
from factorloom.sources.panel import Panel, read_panel
from factorloom.sources.tables import read_table

LONG_TAILED_FEATURES = ("me", "dolvol", "ami_126d", "ni_me", "sale_gr1")
SCORE_FEATURES = ("f_score", "qmj", "mispricing_mgmt")
INTERACTING_FEATURES = ("me", "be_me", "gp_at", "at_gr1", "ret_12_1", "rvol_21d")


def prepare_splits_impute_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, log-transform extremely skewed features, winsorise and standardise, then write the three splits."""
    output_path = resolve_output_dir(spark, "splits-impute-first", output_dir)
    return prepared_splits.prepare_splits(
        read_panel(spark, data_dir), output_path, IMPUTE_FIRST
    )


def prepare_splits_log_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log-transform features with at least moderate skew, winsorise, impute and standardise, then write the three splits."""
    output_path = resolve_output_dir(spark, "splits-log-first", output_dir)
    return prepared_splits.prepare_splits(
        read_panel(spark, data_dir), output_path, LOG_FIRST
    )


def prepare_splits_with_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the impute-first splits with the training countries one-hot encoded, dropping the first category."""
    output_path = resolve_output_dir(spark, "splits-with-countries", output_dir)
    return prepared_splits.prepare_splits(
        read_panel(spark, data_dir), output_path, IMPUTE_FIRST, one_hot=["excntry"]
    )


def selective_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write impute-first splits of the labelled rows, leaving the bounded score features unscaled."""
    panel = read_panel(spark, data_dir).labelled()
    output_path = resolve_output_dir(spark, "splits-selective", output_dir)
    return prepared_splits.prepare_splits(
        panel,
        output_path,
        IMPUTE_FIRST,
        DEFAULT_SPLITS,
        raw=SCORE_FEATURES,
        carry=["excntry"],
    )


def apply_saved_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform every valid delivery with each recipe's saved parameters and write the result to ``<recipe>/rows``."""
    panel = read_panel(spark, data_dir)
    output_path = resolve_output_dir(spark, "applied", output_dir)
    deliveries_df = feed.parse_unique_deliveries(
        feed.filter_valid_keys(read_table(spark, data_dir, "panel_feed"))
    )
    deliveries_df = checkpoint(deliveries_df.drop("stated_at", "excntry"))

    def fit_and_apply(recipe_name: str) -> DataFrame:
        _fit_and_save_parameters(
            panel, RECIPES[recipe_name], f"{output_path}/{recipe_name}"
        )
        transformed_df = prepared_splits.apply_saved_transforms(
            deliveries_df,
            f"{output_path}/{recipe_name}",
            f"{output_path}/{recipe_name}/rows",
        )
        return transformed_df.select(F.lit(recipe_name).alias("recipe"), "*")

    impute_first_df, log_first_df = run_concurrently(
        spark, [partial(fit_and_apply, r) for r in ("impute_first", "log_first")]
    )
    return impute_first_df.union(log_first_df)


def impute_first_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the impute-first parameters on the training years and save them for use on new data."""
    return _fit_and_save_parameters(
        read_panel(spark, data_dir),
        IMPUTE_FIRST,
        resolve_output_dir(spark, "parameters", output_dir),
    )


def log_first_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the log-first parameters on the training years and save them for use on new data."""
    return _fit_and_save_parameters(
        read_panel(spark, data_dir),
        LOG_FIRST,
        resolve_output_dir(spark, "parameters", output_dir),
    )


def winsor_first_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return winsorised, imputed and standardised features, with size replaced by log size."""
    panel = features.with_log_size(read_panel(spark, data_dir).labelled())
    with Holdout(panel, WINSOR_FIRST, DEFAULT_SPLITS) as holdout:
        return panel.widen(holdout.prepared())


def rolling_prep_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted impute-first parameters for every walk-forward window."""
    with WalkForward(read_panel(spark, data_dir)) as walk_forward:
        return walk_forward.preprocessor.parameters(spark).drop("pos")


def listed_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and log-transform the known long-tailed features, regardless of their measured skewness."""
    panel = read_panel(spark, data_dir).labelled().with_features(LONG_TAILED_FEATURES)
    with Holdout(
        panel, replace(IMPUTE_ONLY, log_features=LONG_TAILED_FEATURES), DEFAULT_SPLITS
    ) as holdout:
        return panel.widen(holdout.prepared().drop("split", "y"))


def top_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most skewed training features before and after a signed log transform."""
    panel = read_panel(spark, data_dir).labelled().through(DEFAULT_SPLITS, "train")
    with Holdout(panel, IMPUTE_ONLY, DEFAULT_SPLITS) as holdout:
        skewness_df = checkpoint(
            preprocessing.compare_log_skewness(holdout.rows, panel.features)
        )
    unpivoted_df = skewness_df.unpivot(
        ["pos", "feature"], ["before", "after"], "stage", "abs_skew"
    )
    ranked_df = tuning.top_k(
        unpivoted_df, ["stage"], [F.desc(F.round("abs_skew", 10)), "pos"], 10
    )
    return ranked_df.select("stage", "rank_no", "feature", "abs_skew")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label ``y`` and raw feature vector ``x`` for model fitting, with size replaced by log size."""
    panel = features.with_log_size(read_panel(spark, data_dir).labelled()).split_by(
        DEFAULT_SPLITS
    )
    return (
        replace(panel, rows=panel.cleaned())
        .vectors("split")
        .select("id", "eom", "split", "y", "x")
    )


def country_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the countries seen in training and write the column names to ``indicator_names``."""
    countries_df = (
        read_panel(spark, data_dir).labelled().rows.select("id", "eom", "excntry")
    )
    encoder = OneHotEncoding.fit(
        countries_df.where(DEFAULT_SPLITS.covers("train")), "excntry"
    )
    indicator_names_df = create_literal_table(
        spark, enumerate(encoder.names), "hot_index int, name string"
    )
    sinks.write_report(
        indicator_names_df,
        f"{resolve_output_dir(spark, 'one-hot', output_dir)}/indicator_names",
        "hot_index",
    )
    return encoder.transform(countries_df)


def pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise interaction terms (products) for six core features."""
    return features.pair_products(read_panel(spark, data_dir), INTERACTING_FEATURES)


def weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features using the analysts' weights, so that a regularised model shrinks low-weight features more."""
    weights_df = read_table(spark, data_dir, "feature_catalog").select(
        "feature", F.col("hand_weight").alias("weight")
    )
    return features.weighted(read_panel(spark, data_dir), weights_df)


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stocks on every feature within each month."""
    panel = read_panel(spark, data_dir)
    return panel.widen(
        rank_vectors(panel.vectors().drop("y"), ["eom"], len(panel.features)).drop(
            "group_rows"
        )
    )


def _fit_and_save_parameters(
    panel: Panel, recipe: Recipe, output_path: str
) -> DataFrame:
    with Holdout(panel.through(STUDY_SPLITS, "train"), recipe) as holdout:
        return (
            FeatureChain(holdout.preprocessor)
            .save(panel.rows.sparkSession, output_path)
            .drop("pos")
        )
