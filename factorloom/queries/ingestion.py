"""Queries for loading, validating and updating the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import resolve_output_dir
from factorloom.functions.numeric import is_finite
from factorloom.functions.splits import DEFAULT_SPLITS, STUDY_SPLITS
from factorloom.operators import profiling
from factorloom.plans import panel_store
from factorloom.sources import feed, sinks
from factorloom.sources.panel import read_panel
from factorloom.sources.tables import read_table


def panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows, with non-finite feature values replaced by null."""
    panel = read_panel(spark, data_dir)
    return panel.roles.restore(panel.labelled().cleaned())


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, stock and month counts and the date range, per time split and overall."""
    return profiling.profile_splits(read_panel(spark, data_dir), DEFAULT_SPLITS)


def panel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (stock, month) keys, distinguishing exact duplicates from conflicting versions."""
    return profiling.find_duplicate_keys(read_panel(spark, data_dir))


def finite_rows_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows with no missing values, partitioned by split, and report the dropped row count per split."""
    panel = read_panel(spark, data_dir).split_by(STUDY_SPLITS)
    complete_df = panel.roles.restore(panel.complete().columns("split"))
    sinks.write_parquet(
        complete_df,
        f"{resolve_output_dir(spark, 'finite-rows', output_dir)}/finite_rows",
        ["split"],
    )
    return profiling.count_complete_rows(panel)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-finite values per feature and year, to detect empty or constant periods."""
    themes_df = read_table(spark, data_dir, "feature_catalog").select(
        "feature", "grp_idx"
    )
    coverage_df = profiling.compute_feature_coverage(read_panel(spark, data_dir))
    return coverage_df.join(themes_df, "feature", "left").select(
        "feature", "eom_year", "grp_idx", *coverage_df.columns[2:]
    )


def feed_numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed deliveries and parse their string columns, setting unparseable values to null."""
    return feed.parse_unique_deliveries(read_table(spark, data_dir, "panel_feed")).drop(
        "stated_at"
    )


def panel_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the deliveries to the panel, keeping all versions, and return the resulting counts per month."""
    panel = read_panel(spark, data_dir)
    deliveries_df = read_table(spark, data_dir, "panel_feed")
    combined_df, appended_df = panel_store.append_feed(
        panel, deliveries_df, resolve_output_dir(spark, "panel-append", output_dir)
    )
    return (
        profiling.profile_months(
            combined_df, n_with_target=is_finite(panel.roles.target)
        )
        .join(
            appended_df.groupBy("eom").agg(F.count("*").alias("n_appended")),
            "eom",
            "left",
        )
        .fillna(0, ["n_appended"])
        .select("eom", "month_no", "n_rows", "n_appended", "n_with_target", "n_stocks")
    )


def panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery for each stock and month, and return the stored panel."""
    panel = read_panel(spark, data_dir)
    deliveries_df = read_table(spark, data_dir, "panel_feed")
    merged_df = panel_store.merge_feed(
        panel, deliveries_df, resolve_output_dir(spark, "panel-upsert", output_dir)
    )
    leading_columns = ["id", "eom", "delivery_id"]
    return merged_df.select(
        *leading_columns, *merged_df.drop(*leading_columns, "stated_at").columns
    )
