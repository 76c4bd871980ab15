"""Data profiling and quality checks to run on a panel before modelling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import broadcast_if_small, spread
from factorloom.functions import statistics
from factorloom.functions.names import name_at, pack_columns, quoted
from factorloom.functions.numeric import finite, is_finite
from factorloom.functions.splits import DAY, SPLITS, SplitDates, in_split
from factorloom.sources.panel import Panel


def profile_splits(panel: Panel, dates: SplitDates) -> DataFrame:
    """Return row, stock and month counts and the date range for each split, plus an ``all`` total."""
    rows = panel.through(dates).rows.select(dates.label(), "id", "eom", "y")
    months = rows.groupBy("split", "eom").agg(
        F.count("*").alias("n"), F.count_if(is_finite("y")).alias("labelled")
    )
    stock_splits = F.array_compact(
        F.array(*(F.when(F.bool_or(in_split(name)), name) for name in SPLITS))
    )
    stocks = rows.groupBy("id").agg(stock_splits.alias("splits")).select("splits")
    # Each row represents either one month or one stock, so a single aggregation counts both.
    combined = months.withColumn("splits", F.array("split")).unionByName(
        stocks, allowMissingColumns=True
    )
    aggregates = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("labelled"), F.lit(0)).alias("n_with_target"),
        F.count_if(F.col("eom").isNull()).alias("n_stocks"),
        F.count("eom").alias("n_months"),
        F.min("eom").alias("first_eom"),
        F.max("eom").alias("last_eom"),
    ]
    per_split = (
        combined.withColumn("split", F.explode("splits"))
        .groupBy("split")
        .agg(*aggregates)
    )
    return per_split.unionByName(combined.agg(F.lit("all").alias("split"), *aggregates))


def profile_months(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return a zero-based ``month_no``, ``n_rows``, a count per condition and ``n_stocks`` for each observed month."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    months = rows.groupBy("eom").agg(
        F.count("*").alias("n_rows"), *counts, F.count_distinct("id").alias("n_stocks")
    )
    month_no = F.row_number().over(Window.orderBy("eom")) - 1
    return months.select(
        "eom", month_no.alias("month_no"), "n_rows", *conditions, "n_stocks"
    )


def count_complete_rows(panel: Panel) -> DataFrame:
    """Count the rows per ``split`` before and after dropping those with a missing target or feature."""
    n_before = F.count("*")
    n_after = F.count_if(panel.is_complete())
    return panel.rows.groupBy("split").agg(
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (n_before - n_after).alias("n_dropped"),
    )


def find_duplicate_keys(panel: Panel) -> DataFrame:
    """Return each duplicate (stock, month) key with ``n_rows``, ``n_versions`` and whether its targets conflict.

    Duplicate keys are identified first, so only their rows need a full comparison.
    """
    duplicate_keys = (
        panel.rows.groupBy("id", "eom").count().where(F.col("count") > 1).drop("count")
    )
    duplicate_rows = panel.rows.join(
        broadcast_if_small(duplicate_keys), ["id", "eom"], "left_semi"
    )
    metadata_cols = [
        quoted(name) for name in duplicate_rows.drop("y", DAY, *panel.features).columns
    ]
    values = F.transform(pack_columns(panel.features), finite).alias("x")
    versions = (
        duplicate_rows.select(*metadata_cols, finite("y").alias("y"), values)
        .groupBy(*metadata_cols, "y", "x")
        .count()
    )
    return versions.groupBy("id", "eom").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.coalesce(~statistics.is_constant("y"), F.lit(False)).alias("target_conflict"),
    )


def compute_feature_coverage(panel: Panel) -> DataFrame:
    """Return null, NaN, infinite and finite counts and the finite min and max per ``feature`` and ``eom_year``."""
    vectors = spread(panel.vectors().select(F.year("eom").alias("eom_year"), "x"))
    value = F.col("value")
    return (
        vectors.select("eom_year", F.posexplode("x").alias("pos", "value"))
        .groupBy("pos", "eom_year")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(F.abs(value) == math.inf).alias("n_infinite"),
            F.count(finite(value)).alias("n_finite"),
            F.min(finite(value)).alias("min_value"),
            F.max(finite(value)).alias("max_value"),
        )
        .select(name_at(panel.features).alias("feature"), "*")
        .withColumn(
            "is_constant",
            F.coalesce(F.col("min_value") == F.col("max_value"), F.lit(False)),
        )
        .drop("pos")
    )
