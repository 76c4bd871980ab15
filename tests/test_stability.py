import gc
import json
import re
import weakref

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint
from factorloom.operators import feature_ic, ranks, selection, stability
from factorloom.operators.boosting import Boosting
from factorloom.operators.recipes import LOG_FIRST
from factorloom.operators.windows import TooFewMonths
from factorloom.plans.prepared_splits import prepare_splits
from factorloom.plans.stability_study import StabilitySettings, run_stability_study
from factorloom.sources.panel import read_panel
from tests.helpers import assert_same_rows, to_pandas, to_spark, write_tables
from tests.synthetic import month_ends, make_synthetic_panel


def read_saved_windows(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for line in next((output_dir / "windows").glob("part-*"))
        .read_text()
        .splitlines()
    ]


def test_newey_west_known_values(spark):
    series = {"trend": [1.0, None, 2.0, 3.0, 4.0], "flat": [0.1] * 7, "single": [0.3]}
    rows = [
        (name, step, value)
        for name, values in series.items()
        for step, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, step int, ic double")
    results = feature_ic.newey_west_t_stat(df, ["name"], "step", "ic").collect()
    actual = {row.name: (row.n_lags, row.t_stat) for row in results}
    assert actual == {
        "trend": (1, pytest.approx(4)),
        "flat": (2, 0.0),
        "single": (0, 0.0),
    }


def test_newey_west_on_series_exceeding_single_task_limit(spark):
    n = ranks.MAX_SORTED_ROWS + 1000
    values = 0.01 + np.convolve(
        np.random.default_rng(4).normal(size=n), [1, 0.5], "same"
    )
    df = to_spark(
        spark, {"name": np.zeros(n, int), "step": 3 * np.arange(n), "ic": values}
    )
    d, lags = values - values.mean(), 3
    long_run_var = (
        d @ d
        + 2
        * sum(
            (1 - lag / (lags + 1)) * (d[lag:] @ d[:-lag]) for lag in range(1, lags + 1)
        )
    ) / n
    actual = feature_ic.newey_west_t_stat(df, ["name"], "step", "ic", lags).first()
    assert actual.t_stat == pytest.approx(values.mean() / np.sqrt(long_run_var / n))


def test_newey_west_avoids_join_for_known_short_series(spark):
    rows = [
        *(("trend", value) for value in (1.0, None, 2.0, 3.0, 4.0)),
        *[("flat", 0.1)] * 7,
        ("empty", None),
    ]
    rows += [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(
        [(step, *row) for step, row in enumerate(rows)],
        "step int, name string, ic double",
    )
    result_df = feature_ic.newey_west_t_stat(
        df, ["name"], "step", "ic", longest=len(rows)
    )
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        result_df, to_pandas(feature_ic.newey_west_t_stat(df, ["name"], "step", "ic"))
    )


@pytest.fixture(scope="module")
def untidy_log(spark):
    """Return windows, spans and features for a log with a long run, a null run ID, duplicates, nulls and failures."""
    months = month_ends("2010-01-01", 12)
    selections = [["a", "a"], None, ["b", None, "unknown"], []]
    rows = [
        (
            run_id,
            window_no,
            months[window_no],
            None if window_no == 1 else months[-1],
            selections[window_no % 4],
            error,
        )
        for run_id, n_windows, error in (
            (1, 12, None),
            (2, 4, None),
            (3, 1, "failed"),
            (None, 6, None),
        )
        for window_no in range(n_windows)
    ]
    schema = "run_id long, window_no int, train_start date, train_end date, picked array<string>, error_text string"
    windows_df = stability.parse_selection_log(
        spark.createDataFrame([*rows, *rows, (2, None, *rows[5][2:])], schema)
    )
    ic_rows = [
        (month, pos, 50, 0.1 if pos else month.month / 20)
        for month in months
        for pos in (0, 1)
    ]
    monthly_ic_df = spark.createDataFrame(
        ic_rows, "eom date, pos int, n_rows long, ic double"
    )
    features = ["a", "b", "c"]
    return (
        checkpoint(windows_df),
        stability.SpanStatistics.of(windows_df, monthly_ic_df, features),
        features,
    )


@pytest.mark.parametrize("max_rows", [ranks.MAX_SORTED_ROWS, 15, 1])
def test_run_reports_match_selection_history_report_for_any_run_length(
    untidy_log, max_rows, monkeypatch
):
    expected = to_pandas(
        stability.build_selection_report(stability.build_selection_history(*untidy_log))
    )
    monkeypatch.setattr(stability, "MAX_SORTED_ROWS", max_rows)
    assert_same_rows(stability.build_run_reports(*untidy_log), expected)


def test_empty_log_produces_empty_report(untidy_log):
    windows_df, spans, features = untidy_log
    assert stability.build_run_reports(windows_df.limit(0), spans, features).isEmpty()


def test_only_final_aggregates_are_shuffled_by_feature(untidy_log):
    plan = (
        stability.build_run_reports(*untidy_log)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*feature.*\n(?:.*- Project .*\n)*(.*)", plan
    )
    assert shuffle_inputs and all(
        "Aggregate" in node and "partial_" not in node for node in shuffle_inputs
    )


def test_selection_frequency_of_exactly_70_percent_is_robust_but_not_stable(spark):
    months = month_ends("2010-01-01", 20)
    selections = [["a", "a", None]] * 14 + [["a"], None, [], ["A"], ["a "], [None]]
    errors = [None] * 14 + ["failed"] + [None] * 5
    log = {
        "run_id": [1] * 20,
        "window_no": range(20),
        "train_start": months,
        "train_end": months,
    }
    log = to_spark(spark, log | {"picked": selections, "error_text": errors})
    windows_df = stability.parse_selection_log(log.union(log))
    ic_df = to_spark(
        spark,
        {
            "eom": months,
            "pos": np.zeros(20, np.int32),
            "n_rows": [50] * 20,
            "ic": [0.1] * 20,
        },
    )

    stable_features = {
        row.threshold_pct: row.features
        for row in stability.find_stable_features(windows_df).collect()
    }
    signs_df = stability.sign_stability(
        windows_df, stability.SpanStatistics.of(windows_df, ic_df, ["a"])
    )

    assert stable_features == {50: ["a"], 70: [], 90: []}
    assert {
        row.feature: (row.n_selected, row.ic_std, row.dominant_sign_label)
        for row in signs_df.collect()
    } == {
        "a": (14, 0.0, "+"),
        "A": (1, None, ""),
        "a ": (1, None, ""),
    }
    assert [
        (row.feature, row.rank_no)
        for row in stability.robust_features(signs_df).collect()
    ] == [("a", 1)]


@pytest.fixture(scope="module")
def splits_dir(spark, planted_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("splits"))
    prepare_splits(read_panel(spark, planted_dir), output_dir, LOG_FIRST)
    return output_dir


def test_signal_features_are_robust(spark, splits_dir, tmp_path):
    settings = StabilitySettings(include_valid=True, selector_sample=1100)
    result = to_pandas(
        run_stability_study(spark, splits_dir, str(tmp_path), settings)
    ).set_index("feature")
    assert tuple(
        result.loc["trend", ["n_windows", "n_selected", "n_neg", "is_robust"]]
    ) == (5, 5, 5, True)
    assert not result.loc[["noise_a", "noise_b", "flat"], "is_robust"].any()


def test_overflow_fails_only_the_affected_window(spark, tmp_path):
    panel = make_synthetic_panel(30, n_months=24)
    panel.loc[20, "noise_a"] = 1e200
    write_tables(tmp_path / "train", part=panel)
    settings = StabilitySettings(
        min_rows=100, selector=selection.Selector(trees=Boosting(3, 0.3, (2,), (5.0,)))
    )
    run_stability_study(spark, str(tmp_path), str(tmp_path), settings)
    first, second = read_saved_windows(tmp_path)
    assert first["picks"] and not second["picks"] and "overflow" in second["error_text"]


def test_failed_job_is_not_recorded_as_empty_selection(spark, splits_dir, tmp_path):
    def failing_selector(df):
        pos = (
            F.when(F.col("window_no") == 1, F.raise_error("made-up full disk"))
            .otherwise(3)
            .alias("pos")
        )
        return (
            df.select("window_no")
            .distinct()
            .select("window_no", pos, F.lit(True).alias("is_selected"))
        )

    with pytest.raises(Exception, match="made-up full disk"):
        run_stability_study(spark, splits_dir, str(tmp_path), select=failing_selector)
    assert not (tmp_path / "windows").exists()


def test_cancelled_job_aborts_study(spark, splits_dir, tmp_path):
    def cancelling_selector(df):
        spark.sparkContext.setJobGroup("withdrawn", "cancelled by a test")
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("withdrawn")
        return spark.range(1).selectExpr(
            "int(id) AS window_no", "0 AS pos", "true AS is_selected"
        )

    with pytest.raises(Exception, match="cancelled"):
        run_stability_study(
            spark, splits_dir, str(tmp_path), select=cancelling_selector
        )


def test_study_requires_at_least_one_window(spark, splits_dir, tmp_path):
    with pytest.raises(TooFewMonths):
        run_stability_study(
            spark,
            splits_dir,
            str(tmp_path),
            StabilitySettings(train_months=20, held_out_months=5),
        )
