"""Dimensionality reduction queries: feature clusters, principal components and non-linear factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint, resolve_output_dir
from factorloom.functions.names import unpack_columns
from factorloom.operators import factors, linear
from factorloom.operators.moments import grouped_moments
from factorloom.operators.recipes import IMPUTE_FIRST
from factorloom.plans import compression
from factorloom.plans.holdout import Holdout
from factorloom.plans.rolling_backtest import save_cocluster_matrix
from factorloom.plans.walk_forward import WINDOW_KEYS, WalkForward
from factorloom.sources import sinks
from factorloom.sources.panel import read_panel


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of every feature pair over each window's training rows."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        correlations_df = factors.matrix_to_cells(
            dataset.spearman, dataset.features, "spearman"
        )
        return correlations_df.select("window_no", "feature_a", "feature_b", "spearman")


def feature_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 10
) -> DataFrame:
    """Cluster the features in each window by rank correlation."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        return factors.explode_cluster_members(
            dataset.clusters(n_clusters), dataset.features
        ).drop("place")


def cluster_factors(
    spark: SparkSession, data_dir: str, n_clusters: int = 10
) -> DataFrame:
    """Reduce each window's rows to the mean and first principal component of every feature cluster."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        projected_df = linear.apply_linear_forms(
            dataset.prepared().drop("y"),
            dataset.cluster_factors(n_clusters),
            WINDOW_KEYS,
            ["factor_no"],
        )
        return unpack_columns(
            projected_df,
            factors.factor_names(
                factors.clamp_cluster_count(n_clusters, len(dataset.features))
            ),
        )


def cocluster_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute how often each feature pair shares a cluster across windows, and also write it as a square CSV matrix."""
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        frequency_df = checkpoint(
            factors.cocluster_frequency(dataset.clusters(), dataset.features)
        )
    save_cocluster_matrix(
        frequency_df,
        dataset.features,
        resolve_output_dir(spark, "clusters", output_dir),
    )
    return frequency_df


def consensus_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive ten consensus clusters from the saved co-cluster matrix; ``place`` is each feature's heatmap position."""
    report_dir = resolve_output_dir(spark, "clusters", output_dir)
    features = read_panel(spark, data_dir).features
    cocluster_frequency(spark, data_dir, report_dir)
    frequency_df = sinks.read_wide_report(
        spark,
        f"{report_dir}/same_cluster_frequency",
        "feature_a",
        "feature_b",
        "frequency",
    )
    clusters_df = factors.cluster_features(
        factors.cells_to_matrix(frequency_df, features, "frequency"), (), 10
    )
    return factors.explode_cluster_members(clusters_df, features)


def pca_project(
    spark: SparkSession, data_dir: str, n_components: int = 10
) -> DataFrame:
    """Project every row onto the leading principal components of the training split."""
    with Holdout(read_panel(spark, data_dir), IMPUTE_FIRST) as dataset:
        components_df = factors.fit_principal_components(
            grouped_moments(dataset.all_training()), (), n_components
        )
        projected_df = linear.apply_linear_forms(
            dataset.prepared().drop("y"), components_df, order=["factor_no"]
        )
        return unpack_columns(
            projected_df, [f"pc{i + 1:02d}" for i in range(n_components)]
        )


def autoencoder_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an autoencoder on the training split, and return each row's ten latent factors and reconstructed features."""
    return compression.compress(
        read_panel(spark, data_dir),
        resolve_output_dir(spark, "autoencoder", output_dir),
    )


def rolling_pca_scores(
    spark: SparkSession, data_dir: str, variance_share: float = 0.95
) -> DataFrame:
    """Project each window's test rows onto the training components needed to explain ``variance_share`` of the variance."""
    factors.validate_variance_ratio(variance_share)
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        moments_df = grouped_moments(dataset.training(), WINDOW_KEYS)
        components_df = factors.fit_principal_components(
            moments_df, WINDOW_KEYS, variance_share=variance_share
        )
        scores_df = linear.apply_linear_forms(
            dataset.prepared("test").drop("role", "y"),
            components_df,
            WINDOW_KEYS,
            ["factor_no"],
        )
        return scores_df.withColumnRenamed("x", "scores")


def pca_variance_dimension(
    spark: SparkSession, data_dir: str, variance_share: float = 0.95
) -> DataFrame:
    """Count the principal components each window needs to explain ``variance_share`` of the variance."""
    factors.validate_variance_ratio(variance_share)
    with WalkForward(read_panel(spark, data_dir)) as dataset:
        moments_df = checkpoint(grouped_moments(dataset.training(), WINDOW_KEYS))
    component_stats_df = (
        factors.fit_principal_components(
            moments_df, WINDOW_KEYS, variance_share=variance_share
        )
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count("*").cast("int").alias("n_components"),
            F.sum("share").alias("explained_share"),
            F.max("share").alias("first_share"),
        )
    )
    train_counts_df = moments_df.select(
        *WINDOW_KEYS, F.get("n", 0).cast("long").alias("n_train")
    )
    return train_counts_df.join(component_stats_df, WINDOW_KEYS, "left").fillna(
        0, ["n_components"]
    )
