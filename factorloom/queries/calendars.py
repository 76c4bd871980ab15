"""Queries describing the model training and test windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.splits import STUDY_SPLITS
from factorloom.operators import windows
from factorloom.operators.sampling import sample_per_group
from factorloom.operators.stability import MIN_WINDOW_ROWS
from factorloom.plans.expanding import ExpandingSettings
from factorloom.plans.stability_study import StabilitySettings
from factorloom.plans.walk_forward import Layout
from factorloom.sources.panel import Panel, read_panel

SELECTOR_SAMPLE_ROWS = 80_000


def rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the walk-forward windows with their phase, row counts and training-mean baseline forecast."""
    labelled_df = read_panel(spark, data_dir).labelled().rows
    layout = Layout()
    schedule = layout.schedule(windows.get_observed_months(labelled_df))
    tuning_schedule, _ = schedule.split_at(layout.eval_start)
    phase = F.when(tuning_schedule.contains(), "tune").otherwise("eval").alias("phase")
    return schedule.describe(labelled_df).select(
        "window_no",
        "train_start",
        "train_end",
        "test_start",
        "test_end",
        phase,
        "n_train",
        "n_test",
        "y_null",
    )


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row once per walk-forward window that uses it for training or testing."""
    panel = read_panel(spark, data_dir).labelled()
    schedule = Layout().schedule(windows.get_observed_months(panel.rows))
    return panel.roles.restore(schedule.assign(panel.rows.select("id", "eom", "y")))


def expanding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding backtest's yearly refit windows with their sizes and training-mean baseline forecast."""
    labelled_df = read_panel(spark, data_dir).labelled().rows
    windows_df = (
        ExpandingSettings()
        .refits(windows.get_observed_months(labelled_df))
        .describe(labelled_df)
    )
    return windows_df.withColumnRenamed("window_no", "test_year").drop(
        "test_start", "test_end"
    )


def strict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete twelve-month selection windows before the test period, flagging those with too few rows."""
    return (
        _get_selection_rows(read_panel(spark, data_dir))
        .groupBy("window_no")
        .agg(
            F.min("eom").alias("train_start"),
            F.max("eom").alias("train_end"),
            F.count("*").alias("n_train"),
            F.count_distinct("id").alias("n_stocks"),
        )
        .withColumn("too_few_rows", F.col("n_train") < MIN_WINDOW_ROWS)
    )


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample from each selection window, to limit the cost of feature selection."""
    panel = read_panel(spark, data_dir)
    sampled_df = sample_per_group(
        _get_selection_rows(panel), ["window_no"], SELECTOR_SAMPLE_ROWS
    )
    return panel.roles.restore(
        sampled_df.select("window_no", "draw_no", "id", "eom", "y")
    )


def _get_selection_rows(panel: Panel) -> DataFrame:
    labelled_df = (
        panel.labelled().through(STUDY_SPLITS, "valid").rows.select("id", "eom", "y")
    )
    return (
        StabilitySettings()
        .schedule(labelled_df)
        .assign(labelled_df, "train")
        .drop("role")
    )
