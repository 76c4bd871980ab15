"""Feature stability metrics: selection frequency and sign stability of the rank correlation (IC).

The input is a table of *windows*: ``run_id``, ``window_no``, ``train_start``, ``train_end``, the
distinct selected feature names ``picks`` and ``error_text``. ``run_id`` is a grouping key, so a single
query plan handles any number of runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint, fan_out, broadcast_if_small
from factorloom.functions.names import nested_literal, name_at, position_of
from factorloom.functions.statistics import (
    CORRELATION_TOLERANCE,
    sign_stability_summary,
)
from factorloom.operators.feature_ic import newey_west_t_stat
from factorloom.operators.ranks import (
    MAX_SORTED_ROWS,
    find_large_groups,
    get_max_group_size,
)
from factorloom.operators.tuning import top_k
from factorloom.operators.windows import get_observed_months

SPAN_KEYS = ["train_start", "train_end"]
MIN_WINDOW_ROWS = 1000
FREQUENCY_THRESHOLDS_PCT = (50, 70, 90)
REPORT_SCHEMA = (
    "run_id bigint, feature string, sel_freq double, t_stat double, ic_mean double, ic_std double, n_pos bigint, "
    "n_neg bigint, n_zero bigint, sign_stability double, dominant_sign_label string, feat_w double"
)


@dataclass(frozen=True)
class Robustness:
    """Inclusive lower bounds for a feature to count as robust."""

    min_frequency: float = 0.7
    min_sign_stability: float = 0.85
    min_selected: int = 5

    def holds(self) -> Column:
        is_robust = (
            (F.col("selection_frequency") >= self.min_frequency)
            & (F.col("sign_stability") >= self.min_sign_stability)
            & (F.col("n_selected") >= self.min_selected)
        )
        return F.coalesce(is_robust, F.lit(False))


@dataclass(frozen=True)
class FeatureWeighting:
    """Settings for feature weights, which blend selection frequency with the significance of the IC."""

    frequency_share: float = 0.5
    min_weight: float = 0.01
    sign_tolerance: float = CORRELATION_TOLERANCE


@dataclass(frozen=True)
class SpanStatistics:
    """Row count (``n_train``) and each ``feature``'s mean monthly ``ic`` per distinct training span."""

    sizes: DataFrame
    ics: DataFrame

    @classmethod
    def of(
        cls, windows: DataFrame, monthly_ic: DataFrame, features: Sequence[str]
    ) -> SpanStatistics:
        """Aggregate monthly ICs per span. Many windows share a span, so spans are deduplicated first.

        ICs are summed as fixed-point integers so that spans with the same non-null months get exactly
        the same mean, which the constant-series checks rely on.
        """
        monthly = checkpoint(monthly_ic)
        months = nested_literal(
            [str(month) for month in get_observed_months(monthly)], "array<date>"
        )
        span_months = F.filter(
            months,
            lambda month: month.between(F.col("train_start"), F.col("train_end")),
        )
        scale = 2.0**49
        fixed_point = monthly.withColumn("ic", F.rint(F.col("ic") * scale).cast("long"))
        spans = broadcast_if_small(
            fan_out(windows.select(*SPAN_KEYS).distinct())
            .withColumn("eom", F.explode(span_months))
            .join(F.broadcast(fixed_point), "eom")
            .groupBy(*SPAN_KEYS, "pos")
            .agg(
                F.sum("n_rows").alias("n_train"),
                (F.try_divide(F.sum("ic"), F.count("ic")) / scale).alias("ic"),
            )
        )
        return cls(
            spans.where(F.col("pos") == 0).select(*SPAN_KEYS, "n_train"),
            spans.select(*SPAN_KEYS, name_at(features).alias("feature"), "ic"),
        )


def parse_selection_log(log: DataFrame) -> DataFrame:
    """Convert a selector's raw log to a deduplicated windows table. Failed windows get empty ``picks``."""
    feature_names = F.when(
        F.col("error_text").isNull(), F.array_distinct(F.array_compact("picked"))
    )
    picks = F.coalesce(feature_names, F.array().cast("array<string>")).alias("picks")
    return log.select(
        "run_id", "window_no", *SPAN_KEYS, picks, "error_text"
    ).dropDuplicates(["run_id", "window_no"])


def selection_frequency(windows: DataFrame) -> DataFrame:
    """Compute ``n_selected``, ``n_windows`` and their ratio per run and ``feature`` selected at least once."""
    return _with_frequency(_explode_selected_features(windows), windows)


def find_stable_features(
    windows: DataFrame, thresholds_pct: Sequence[int] = FREQUENCY_THRESHOLDS_PCT
) -> DataFrame:
    """Return, per run and threshold, the sorted ``features`` whose selection frequency strictly exceeds it."""
    thresholds = F.explode(F.lit(list(thresholds_pct)))
    stable_features = (
        selection_frequency(windows)
        .withColumn("threshold_pct", thresholds)
        .where(100 * F.col("n_selected") > F.col("threshold_pct") * F.col("n_windows"))
        .groupBy("run_id", "threshold_pct")
        .agg(F.sort_array(F.collect_list("feature")).alias("features"))
    )
    features = F.coalesce("features", F.array().cast("array<string>"))
    return (
        windows.select("run_id")
        .distinct()
        .withColumn("threshold_pct", thresholds)
        .join(stable_features, ["run_id", "threshold_pct"], "left")
        .select(
            "run_id",
            "threshold_pct",
            F.size(features).alias("n_features"),
            features.alias("features"),
        )
    )


def sign_stability(windows: DataFrame, spans: SpanStatistics) -> DataFrame:
    """Extend :func:`selection_frequency` with IC sign statistics over the windows that selected each feature."""
    picks = _explode_selected_features(windows).join(
        spans.ics, [*SPAN_KEYS, "feature"], "left"
    )
    label = F.when(F.col("ic_mean").isNull(), "").otherwise(
        F.col("dominant_sign_label")
    )
    return _with_frequency(picks, windows, *sign_stability_summary()).withColumn(
        "dominant_sign_label", label
    )


def robust_features(
    stability: DataFrame, thresholds: Robustness = Robustness()
) -> DataFrame:
    """Filter the output of :func:`sign_stability` by ``thresholds`` and add ``rank_no`` within each run."""
    order = (
        F.desc("sign_stability"),
        F.desc("selection_frequency"),
        F.desc(F.round("ic_mean", 14)),
        "feature",
    )
    rank_no = (
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy(*order))
        .alias("rank_no")
    )
    robust = stability.where(thresholds.holds())
    return robust.select(
        "run_id",
        "feature",
        rank_no,
        "n_selected",
        "selection_frequency",
        "sign_stability",
        "ic_mean",
    )


def build_selection_history(
    windows: DataFrame, spans: SpanStatistics, features: Sequence[str]
) -> DataFrame:
    """Return one row per window and panel feature, with ``is_selected`` and the window's ``ic``."""
    return (
        windows.withColumn(
            "feature", F.explode(nested_literal(list(features), "array<string>"))
        )
        .join(spans.ics, [*SPAN_KEYS, "feature"], "left")
        .selectExpr(
            "run_id",
            "window_no",
            "feature",
            "array_contains(picks, feature) AS is_selected",
            "ic",
        )
    )


def build_selection_report(
    history: DataFrame,
    by: Sequence[str] = ("run_id",),
    weighting: FeatureWeighting = FeatureWeighting(),
    most_windows: int | None = None,
    materialise: bool = True,
) -> DataFrame:
    """Compute selection frequency, IC statistics and the weight ``feat_w`` per key and feature over all windows.

    With ``materialise=False``, a history already partitioned by its key is neither checkpointed nor shuffled.
    """
    keys = [*by, "feature"]
    sign_aggs = sign_stability_summary(tolerance=weighting.sign_tolerance)
    if materialise:
        history = checkpoint(history.select(*keys, "window_no", "is_selected", "ic"))
    summary = history.groupBy(*keys).agg(
        (F.count_if("is_selected") / F.count("*")).alias("sel_freq"), *sign_aggs
    )
    t_stats = newey_west_t_stat(
        history, keys, "window_no", "ic", longest=most_windows
    ).select(*keys, "t_stat")
    share = weighting.frequency_share
    significance = F.tanh(F.abs("t_stat") / 2)
    weight = F.greatest(
        share * F.col("sel_freq") + (1 - share) * significance,
        F.lit(weighting.min_weight),
    )
    return (
        summary.join(t_stats, keys, "left")
        .fillna(0.0, ["t_stat"])
        .select(
            *keys,
            "sel_freq",
            "t_stat",
            *summary.columns[-len(sign_aggs) :],
            weight.alias("feat_w"),
        )
    )


def build_run_reports(
    windows: DataFrame, spans: SpanStatistics, features: Sequence[str]
) -> DataFrame:
    """Apply :func:`build_selection_report` to each run's :func:`build_selection_history`.

    Windows are repartitioned by run before being exploded per feature, so the history is never shuffled.
    Runs with too many windows for a single task are distributed by feature instead.
    """
    largest_run_size = get_max_group_size(windows, ["run_id"])
    max_windows = math.ceil(MAX_SORTED_ROWS / len(features))
    n_partitions = max(
        math.ceil(windows.count() / max_windows),
        windows.sparkSession.sparkContext.defaultParallelism,
    )

    def report_small_runs(small_run_windows: DataFrame) -> DataFrame:
        history = build_selection_history(
            small_run_windows.repartition(n_partitions, "run_id"), spans, features
        )
        return build_selection_report(
            history, most_windows=max_windows, materialise=False
        )

    if largest_run_size <= max_windows:
        return report_small_runs(windows)
    large_runs = find_large_groups(windows, ["run_id"], max_windows)
    large_run_history = build_selection_history(
        fan_out(windows.join(large_runs, "run_id", "left_semi")), spans, features
    )
    large_run_reports = build_selection_report(
        large_run_history, most_windows=largest_run_size
    )
    return report_small_runs(
        windows.join(large_runs, "run_id", "left_anti")
    ).unionByName(large_run_reports)


def get_top_features(
    report: DataFrame, features: Sequence[str], k: int = 30
) -> DataFrame:
    """Return each run's top ``k`` features by ``sel_freq``, ``ic_mean`` and ``t_stat``.

    Near-ties are broken by feature order.
    """
    metrics = report.unpivot(
        ["run_id", "feature", "dominant_sign_label"],
        ["sel_freq", "ic_mean", "t_stat"],
        "metric",
        "metric_value",
    ).where(F.col("metric_value").isNotNull())
    order = F.desc(F.round("metric_value", 9)), position_of(features, "feature")
    ranked = top_k(metrics, ["run_id", "metric"], order, k)
    return ranked.select(
        "run_id", "metric", "rank_no", "feature", "metric_value", "dominant_sign_label"
    )


def audit_windows(
    windows: DataFrame, spans: SpanStatistics, min_rows: int = MIN_WINDOW_ROWS
) -> DataFrame:
    """Return each window's training row count, ``status``, and selected features (``picks``) with their ICs."""
    keys = ["run_id", "window_no"]
    selection_stats = (
        _explode_selected_features(windows)
        .join(spans.ics, [*SPAN_KEYS, "feature"], "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_selected"),
            F.count("ic").alias("n_with_ic"),
            F.avg(F.abs("ic")).alias("mean_abs_ic"),
            F.sort_array(F.collect_list(F.struct("feature", "ic"))).alias("picks"),
        )
    )
    status = F.when(F.col("n_train") < min_rows, "too_few_rows").when(
        F.col("error_text").isNotNull(), "error"
    )
    return (
        windows.drop("picks")
        .join(spans.sizes, SPAN_KEYS, "left")
        .join(selection_stats, keys, "left")
        .fillna(0, ["n_train", "n_selected", "n_with_ic"])
        .withColumns(
            {"status": status.otherwise("ok"), "picks": F.coalesce("picks", F.array())}
        )
        .select(
            *keys,
            *SPAN_KEYS,
            "n_train",
            "status",
            "n_selected",
            "n_with_ic",
            "mean_abs_ic",
            "picks",
            "error_text",
        )
    )


def _explode_selected_features(windows: DataFrame) -> DataFrame:
    return windows.select(
        "run_id", "window_no", *SPAN_KEYS, F.explode("picks").alias("feature")
    )


def _with_frequency(
    picks: DataFrame, windows: DataFrame, *extra_aggs: Column
) -> DataFrame:
    summary = picks.groupBy("run_id", "feature").agg(
        F.count("*").alias("n_selected"), *extra_aggs
    )
    window_counts = windows.groupBy("run_id").agg(F.count("*").alias("n_windows"))
    frequency = (F.col("n_selected") / F.col("n_windows")).alias("selection_frequency")
    return summary.join(window_counts, "run_id").select(
        *summary.columns[:3], "n_windows", frequency, *summary.columns[3:]
    )
