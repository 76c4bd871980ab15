from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom.functions.splits import DEFAULT_SPLITS, STUDY_SPLITS, SplitDates
from factorloom.operators import sampling, windows
from factorloom.queries import calendars
from tests import brute_force
from tests.helpers import assert_same_rows, to_pandas, to_spark
from tests.synthetic import TARGET, month_ends

MONTHS = month_ends("2005-01-01", 239)


@pytest.mark.parametrize(("train", "count"), [(6, 78), (12, 76), (24, 72), (48, 64)])
def test_rolling_windows_cover_the_last_month(train, count):
    folds = windows.build_rolling_schedule(MONTHS, train, 3, 3).folds
    assert len(folds) == count and folds[-1].test[-1] == MONTHS[-1]
    assert all(
        len(fold.train) == train and fold.train[-1] < fold.test[0] for fold in folds
    )


def test_window_spanning_evaluation_start_is_assigned_to_evaluation():
    tuning, evaluation = windows.build_rolling_schedule(MONTHS, 12, 3, 3).split_at(
        date(2019, 2, 1)
    )
    assert (len(tuning.folds), len(evaluation.folds)) == (52, 24)
    assert [fold.test[0] for fold in evaluation.folds[-2:]] == [
        date(2024, 7, 31),
        date(2024, 9, 30),
    ]


def test_complete_windows_skip_missing_months_and_drop_partial_tail():
    folds = windows.build_rolling_schedule(
        MONTHS[:5] + MONTHS[7:32], 12, 0, 12, cover_tail=False
    ).folds
    assert [fold.train[-1] for fold in folds] == [date(2006, 2, 28), date(2007, 2, 28)]


def test_raises_on_insufficient_months():
    with pytest.raises(
        windows.TooFewMonths, match="needs 36 months, but the data has 35"
    ):
        windows.build_rolling_schedule(MONTHS[:35], 24, 12, 12)


def test_expanding_window_allows_empty_training_set(spark):
    df = to_spark(
        spark, {"eom": [date(2019, 3, 31), date(2021, 1, 31)], "y": [0.5, 0.1]}
    )
    summary_df = windows.build_expanding_schedule(
        windows.get_observed_months(df), 2019, 2024
    ).describe(df)
    assert sorted(
        map(
            tuple,
            summary_df.select("window_no", "n_train", "n_test", "y_null").collect(),
        )
    ) == [
        (2019, 0, 1, None),
        (2021, 1, 1, 0.5),
    ]


def test_split_bounds_are_inclusive(spark):
    boundary_dates = "2004-12-31 2005-01-01 2015-12-31 2016-01-01 2018-12-31 2019-01-01 2024-12-31 2025-01-01".split()
    df = to_spark(spark, {"eom": [*map(date.fromisoformat, boundary_dates), None]})

    def get_labels(splits):
        return [
            row.split
            for row in df.where(splits.covers())
            .orderBy("eom")
            .select(splits.label())
            .collect()
        ]

    assert get_labels(STUDY_SPLITS) == [
        "train",
        "train",
        "valid",
        "valid",
        "test",
        "test",
    ]
    assert get_labels(DEFAULT_SPLITS) == ["train", *get_labels(STUDY_SPLITS), "test"]
    with pytest.raises(ValueError, match="time order"):
        SplitDates(train_end=date(2020, 1, 1))


def test_sample_has_exact_size_and_is_deterministic_and_unbiased_for_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 300)
    pdf = pd.DataFrame(
        {
            "key": [0] * 6000 + [1] * 40,
            "value": [-1] * 2000 + list(range(4000)) + [7] * 40,
        }
    )
    sample = to_pandas(sampling.sample_per_group(to_spark(spark, pdf), ["key"], 900))
    assert sorted(sample.query("key == 0")["draw_no"]) == list(range(1, 901))
    assert sorted(sample.query("key == 1")["draw_no"]) == list(range(1, 41))
    assert sample.query("key == 0 and value >= 0")["value"].is_unique
    assert (sample["value"] == -1).sum() == pytest.approx(300, abs=50)
    assert_same_rows(
        sampling.sample_per_group(to_spark(spark, pdf[::-1], 5), ["key"], 900), sample
    )


def test_sample_training_rows(spark, data_dir):
    sample = to_pandas(calendars.sample_training_rows(spark, data_dir))
    panel = brute_force.load(data_dir)[0].dropna(subset=TARGET)
    for window in calendars.strict_windows(spark, data_dir).collect():
        window_sample = sample[sample["window_no"] == window.window_no].sort_values(
            "draw_no"
        )
        expected = panel.loc[
            panel["eom"].between(window.train_start, window.train_end),
            ["id", "eom", TARGET],
        ]
        assert_same_rows(window_sample[expected.columns], expected)
        head_frequencies = window_sample["eom"].head(400).value_counts(normalize=True)
        frequency_diff = head_frequencies.sub(
            expected["eom"].value_counts(normalize=True), fill_value=0
        )
        assert frequency_diff.abs().max() < 3 / np.sqrt(400)
