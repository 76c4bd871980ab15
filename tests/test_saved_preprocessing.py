"""Test saved preprocessing on new rows, untransformed predictors, and panels with trading-day dates."""

from datetime import timedelta

import pandas as pd
import pytest

from factorloom import cli
from factorloom.plans.prepared_splits import resolve_raw_predictors
from factorloom.plans.walk_forward import WalkForward
from factorloom.queries import preparation
from factorloom.sources.panel import Panel, read_panel
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    read_csv_folder,
    to_pandas,
    to_spark,
    write_tables,
)
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel


def test_deliveries_are_preprocessed_like_identical_panel_rows(
    spark, data_dir, tmp_path
):
    panel, features = plain.load(data_dir)
    sample = panel[panel["year"].between(2005, 2024)].iloc[::40]
    feed = (
        sample[["id", "eom", "excntry", TARGET, *features[::-1]]]
        .astype(str)
        .assign(id=sample["id"])
    )
    feed = feed.assign(stated_at=pd.Timestamp("2025-01-01").as_unit("us"))
    feed.insert(0, "delivery_id", sample.index)
    raw_panel = pd.read_parquet(f"{data_dir}/stock_panel.parquet")
    input_dir = write_tables(
        tmp_path, stock_panel=raw_panel, panel_feed=pd.concat([feed, feed.head(3)])
    )

    expected = pd.concat(
        plain.prepared(data_dir, recipe)[0]
        .loc[sample.index]
        .assign(recipe=recipe, delivery_id=sample.index)
        for recipe in ("impute_first", "log_first")
    )
    columns = ["recipe", "delivery_id", "id", "eom", TARGET, *features]
    assert_same_rows(
        preparation.apply_saved_preprocessing(spark, input_dir), expected[columns]
    )


def test_selective_preprocessing(spark, data_dir):
    panel, features = plain.load(data_dir)
    pdf = panel.dropna(subset=TARGET)
    transformed_cols = [
        name for name in features if name not in preparation.SCORE_FEATURES
    ]
    expected = pdf.assign(
        **plain.preprocess(
            pdf[transformed_cols], pdf["split"] == "train", "impute_first"
        )
    )
    columns = ["split", "id", "eom", "excntry", TARGET, *features]
    assert_same_rows(
        preparation.selective_preprocessing(spark, data_dir), expected[columns]
    )


def test_include_list_overrides_exclude_list(spark, planted_dir):
    panel = read_panel(spark, planted_dir)
    assert resolve_raw_predictors(panel, exclude=["flat", "value"]) == ["value", "flat"]
    assert resolve_raw_predictors(
        panel, include=SYNTHETIC_FEATURES[1:], exclude=["flat"]
    ) == ["value"]


def test_apply_command_reproduces_prepare_output(spark, planted_dir, tmp_path, capsys):
    panel_path = f"{planted_dir}/stock_panel.parquet"
    cli.main(
        f"prepare --panel {panel_path} --output {tmp_path}/splits --leave-raw step --carry excntry".split()
    )
    cli.main(
        f"apply --saved {tmp_path}/splits --panel {panel_path} --output {tmp_path}".split()
    )
    saved = pd.concat(
        pd.read_parquet(tmp_path / "splits" / split)
        for split in ("train", "valid", "test")
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "rows")[saved.columns], saved, rtol=0, atol=0
    )

    input_dir = write_tables(
        tmp_path, short=make_synthetic_panel(1).drop(columns="trend")
    )
    with pytest.raises(SystemExit):
        cli.main(
            f"apply --saved {tmp_path}/splits --panel {input_dir}/short.parquet --output {tmp_path}".split()
        )
    assert "lack the saved predictors ['trend']" in capsys.readouterr().err


def test_apply_command_reproduces_one_hot_columns(spark, tmp_path):
    pdf = make_synthetic_panel(5)
    pdf["excntry"] = [
        "new" if row.eom.year > 2019 else ["A", "b", "B", None, ""][row.id]
        for row in pdf.itertuples()
    ]
    panel_path = (
        write_tables(tmp_path, panel=pdf.assign(size_class=pdf["id"] % 2))
        + "/panel.parquet"
    )
    cli.main(
        f"prepare --panel {panel_path} --output {tmp_path}/splits --one-hot excntry size_class".split()
    )
    cli.main(
        f"apply --saved {tmp_path}/splits --panel {panel_path} --output {tmp_path}".split()
    )
    saved = pd.concat(
        pd.read_parquet(tmp_path / "splits" / split)
        for split in ("train", "valid", "test")
    )
    expected_counts = {
        "excntry_A": 72,
        "excntry_B#1": 72,
        "excntry_b#2": 72,
        "excntry_null": 72,
        "size_class_1": 168,
    }
    assert dict(saved.iloc[:, -5:].sum()) == expected_counts
    assert_same_rows(pd.read_parquet(tmp_path / "rows"), saved, rtol=0, atol=0)


def test_trading_day_and_month_end_panels_produce_same_windows(spark, tmp_path):
    month_end_pdf = make_synthetic_panel(6)
    trading_day_pdf = month_end_pdf.assign(
        eom=[row.eom - timedelta(row.id % 3) for row in month_end_pdf.itertuples()]
    )

    def build_windows(pdf):
        with WalkForward(Panel.of(to_spark(spark, pdf))) as walk_forward:
            return walk_forward.schedule, to_pandas(walk_forward.test)

    (schedule, rows), (expected_schedule, expected_rows) = build_windows(
        trading_day_pdf
    ), build_windows(month_end_pdf)
    assert schedule == expected_schedule
    assert_same_rows(rows, expected_rows)

    cli.main(
        f"calendar --panel {write_tables(tmp_path, panel=trading_day_pdf)}/panel.parquet --output {tmp_path}".split()
    )
    months = read_csv_folder(tmp_path / "calendar")
    assert len(months) == 36 * len(schedule.folds)
    assert list(months.iloc[24]) == [
        0,
        "2016-01-31",
        24,
        "test",
        6,
        3,
        "2016-01-29",
        "2016-01-31",
    ]
