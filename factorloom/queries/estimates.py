"""Fast approximate queries for panels where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import CacheScope, checkpoint, create_literal_table, spread
from factorloom.functions.names import unpack_columns
from factorloom.operators import factors, sketches, windows
from factorloom.plans.expanding import ExpandingSettings
from factorloom.plans.walk_forward import Layout
from factorloom.sources.panel import read_panel


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the winsorisation bounds and median of each raw feature for every yearly refit."""
    panel = read_panel(spark, data_dir).labelled()
    test_years = (
        ExpandingSettings().refits(windows.get_observed_months(panel.rows)).numbers
    )
    quantiles_df = sketches.expanding_quantiles(
        spread(panel.vectors()), len(panel.features), test_years, (0.01, 0.5, 0.99)
    )
    year_feature_rows = [
        (year, pos, name)
        for year in test_years
        for pos, name in enumerate(panel.features)
    ]
    year_feature_df = create_literal_table(
        spark, year_feature_rows, "test_year int, pos int, feature string"
    )
    bounds_df = (
        year_feature_df.join(quantiles_df, ["test_year", "pos"], "left")
        .drop("pos")
        .fillna(0, ["n_values"])
    )
    return unpack_columns(bounds_df, ["q01", "q50", "q99"], "quantiles")


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman correlation of every feature pair over the whole panel."""
    panel = read_panel(spark, data_dir).labelled()
    with CacheScope(panel.vectors().select("x")) as cache:
        matrix_df = checkpoint(
            sketches.approximate_spearman(cache.rows, panel.features)
        )
    correlations_df = factors.matrix_to_cells(matrix_df, panel.features, "spearman")
    return correlations_df.where(F.col("pos_a") < F.col("pos_b")).select(
        "feature_a", "feature_b", "n_rows", "spearman"
    )


def approx_window_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks in each walk-forward window's training and test sets."""
    labelled_df = read_panel(spark, data_dir).labelled().rows.select("id", "eom")
    return sketches.count_window_entities(
        Layout().schedule(windows.get_observed_months(labelled_df)).assign(labelled_df)
    )
