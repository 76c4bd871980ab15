"""Run feature selection on consecutive windows of the saved training split, and report selection stability."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import (
    CacheScope,
    checkpoint,
    collect_bounded,
    run_concurrently,
    create_literal_table,
)
from factorloom.operators import feature_ic, selection, stability, windows
from factorloom.operators.moments import regression_moments
from factorloom.operators.sampling import sample_per_group
from factorloom.operators.selection import Selector
from factorloom.operators.stability import Robustness, SpanStatistics
from factorloom.plans import prepared_splits
from factorloom.sources import sinks
from factorloom.sources.panel import Roles

log = logging.getLogger(__name__)

WINDOW_KEYS = ["window_no"]
RECOMMENDED_MIN_WINDOWS = 5
WINDOW_SCHEMA = "run_id bigint, window_no int, train_start date, train_end date, picks array<string>, error_text string"

# Takes a DataFrame with ``window_no``, ``y`` and ``x``; returns ``window_no``, ``pos`` and ``is_selected``. It may
# report per-window failures in ``error_text``, as :func:`selection.select_by_moments` does.
SelectorFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StabilitySettings:
    """Settings for a stability study.

    Only complete windows are used. Each must be followed by ``held_out_months`` months, which are excluded from it.
    """

    train_months: int = 12
    held_out_months: int = 0
    step: int = 12
    include_valid: bool = False
    min_rows: int = stability.MIN_WINDOW_ROWS
    ic_min_rows: int = feature_ic.MIN_MONTH_ROWS
    selector: Selector = Selector()
    selector_sample: int | None = None
    robustness: Robustness = Robustness()

    def schedule(self, rows: DataFrame) -> windows.Schedule:
        months = windows.get_observed_months(rows)
        return windows.build_rolling_schedule(
            months, self.train_months, self.held_out_months, self.step, cover_tail=False
        )


def run_stability_study(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str,
    settings: StabilitySettings = StabilitySettings(),
    roles: Roles = Roles(),
    select: SelectorFn | None = None,
) -> DataFrame:
    """Return one row per feature with its selection frequency, sign stability and ``is_robust`` flag.

    A window that has too few rows, or in which selection fails, is recorded and treated as selecting no features.
    A Spark job failure is not attributed to any window and aborts the study.
    Writes ``feature_stability`` and ``robust_features`` as CSV, and ``windows`` and ``summary`` as JSON.
    """
    splits = ("train", "valid") if settings.include_valid else ("train",)
    panel = prepared_splits.load_splits(spark, splits_dir, splits, roles)
    with CacheScope(panel.complete().vectors()) as cache:
        schedule = settings.schedule(cache.rows)
        if len(schedule.folds) < RECOMMENDED_MIN_WINDOWS:
            log.warning(
                "Only %d windows fit; frequencies will be coarse.", len(schedule.folds)
            )
        eligible_windows_df = schedule.describe(cache.rows).where(
            F.col("n_train") >= settings.min_rows
        )
        eligible_schedule = schedule.only(
            row["window_no"] for row in sinks.collect_records(eligible_windows_df)
        )

        monthly_ic_df = feature_ic.compute_monthly_ic(
            cache.rows, len(panel.features), min_rows=settings.ic_min_rows
        )
        select = select or partial(_run_default_selector, settings=settings)
        train_df = eligible_schedule.assign(cache.rows, "train")
        (selected_positions, errors), monthly_ic_df = run_concurrently(
            spark,
            [
                lambda: _select_by_window(train_df, eligible_schedule.numbers, select),
                lambda: checkpoint(monthly_ic_df),
            ],
        )

    def build_window_row(fold: windows.Fold) -> tuple:
        selected_features = [
            panel.features[pos] for pos in selected_positions.get(fold.window_no, [])
        ]
        return (
            0,
            fold.window_no,
            fold.train[0],
            fold.train[-1],
            selected_features,
            errors.get(fold.window_no),
        )

    selections_df = create_literal_table(
        spark, map(build_window_row, schedule.folds), WINDOW_SCHEMA
    )
    span_stats = SpanStatistics.of(selections_df, monthly_ic_df, panel.features)
    sign_stability_df = checkpoint(stability.sign_stability(selections_df, span_stats))
    window_counts = {
        "n_windows": len(schedule.folds),
        "n_skipped": len(schedule.folds) - len(eligible_schedule.folds),
    }
    _save_reports(
        selections_df,
        span_stats,
        sign_stability_df,
        window_counts | {"n_failed": len(errors)},
        settings,
        output_dir,
    )

    feature_rows = [(name, *window_counts.values()) for name in panel.features]
    return (
        create_literal_table(
            spark, feature_rows, "feature string, n_windows bigint, n_skipped bigint"
        )
        .join(
            sign_stability_df.drop(
                "run_id", "n_windows", "n_zero", "dominant_sign_label"
            ),
            "feature",
            "left",
        )
        .fillna(0, ["n_selected", "selection_frequency", "n_pos", "n_neg"])
        .withColumn("is_robust", settings.robustness.holds())
    )


def _run_default_selector(rows: DataFrame, settings: StabilitySettings) -> DataFrame:
    if settings.selector_sample:
        rows = checkpoint(sample_per_group(rows, WINDOW_KEYS, settings.selector_sample))
    summaries = regression_moments(rows, WINDOW_KEYS), selection.mutual_information(
        rows, WINDOW_KEYS
    )
    return selection.select_features(
        [selection.Shortlist.of(rows, *summaries, WINDOW_KEYS, settings.selector)]
    )[0]


def _select_by_window(
    rows: DataFrame, window_numbers: list[int], select: SelectorFn
) -> tuple[dict[int, list[int]], dict[int, str]]:
    """Run the selector once over all windows, and return the selected positions and error messages keyed by window."""
    if not window_numbers:
        return {}, {}
    selection_df = select(rows)
    error_col = (
        F.min("error_text")
        if "error_text" in selection_df.columns
        else F.lit(None).cast("string")
    )
    positions_col = F.sort_array(
        F.collect_list(F.when(F.col("is_selected"), F.col("pos")))
    )
    results = list(
        zip(
            *collect_bounded(
                selection_df.groupBy(*WINDOW_KEYS).agg(positions_col, error_col),
                "windows",
            )
            .to_pydict()
            .values()
        )
    )
    errors = {
        window_no: message for window_no, _, message in results if message is not None
    }
    for window_no, message in errors.items():
        log.warning("Selection failed in window %d: %s", window_no, message)
    return {
        window_no: positions
        for window_no, positions, _ in results
        if window_no not in errors
    }, errors


def _save_reports(
    selections_df: DataFrame,
    span_stats: SpanStatistics,
    sign_stability_df: DataFrame,
    window_counts: dict,
    settings: StabilitySettings,
    output_dir: str,
) -> None:
    spark = selections_df.sparkSession
    robust_df = stability.robust_features(sign_stability_df, settings.robustness).drop(
        "run_id"
    )
    audit_df = stability.audit_windows(
        selections_df, span_stats, settings.min_rows
    ).drop("run_id")
    sort_cols = F.desc("selection_frequency"), "feature"

    def build_summary() -> dict:
        stable_records = sinks.collect_records(
            stability.find_stable_features(selections_df).orderBy("threshold_pct")
        )
        features_by_threshold = {
            str(row["threshold_pct"] / 100): row["features"] for row in stable_records
        }
        return window_counts | {
            "features_above_frequency": features_by_threshold,
            "settings": asdict(settings),
        }

    run_concurrently(
        spark,
        [
            lambda: sinks.write_report(
                sign_stability_df.drop("run_id"),
                f"{output_dir}/feature_stability",
                *sort_cols,
            ),
            lambda: sinks.write_report(
                robust_df, f"{output_dir}/robust_features", "rank_no"
            ),
            lambda: sinks.write_json(
                audit_df.repartition(1).sortWithinPartitions(*WINDOW_KEYS),
                f"{output_dir}/windows",
            ),
            lambda: sinks.write_record(spark, build_summary(), f"{output_dir}/summary"),
        ],
    )
