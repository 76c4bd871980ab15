"""Test the tree-based studies, the parameter sweep and the CLI on a synthetic panel with a known signal."""

import numpy as np
import pandas as pd
import pytest

from factorloom import cli
from factorloom.operators.selection import Selector
from tests import brute_force as plain
from tests.helpers import read_csv_folder, read_saved_record, to_pandas, write_tables
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel

MODELS = [
    f"{family}_{feature_set}"
    for family in ("ridge", "trees")
    for feature_set in ("all", "pca", "sel")
]
CONFIG = {
    "run_name": "only",
    "tr_size": 24,
    "te_size": 12,
    "w_step": 12,
    "n_clusters": 3,
    "factor_method": "mean",
}
CONFIG |= {
    "corr_limit": 0.9,
    "n_trees": 5,
    "max_depths": [2],
    "min_child_weights": [1.0],
}


def test_commands_accept_custom_column_names_and_settings(spark, tmp_path, capsys):
    renamed_pdf = make_synthetic_panel(20).rename(
        columns={"id": "stock", "eom": "month", TARGET: "next"}
    )
    panel_path = write_tables(tmp_path, panel=renamed_pdf) + "/panel.parquet"
    column_args = "--id-column stock --date-column month --target-column next"

    def run_cli(command: str) -> None:
        cli.main(
            command.format(panel=panel_path, roles=column_args, out=tmp_path).split()
        )

    for threshold in (100, 0):
        run_cli(
            f"prepare --panel {{panel}} {{roles}} --output {{out}}/splits --skew-threshold {threshold} --exclude flat"
        )
    summary = read_saved_record(tmp_path / "splits" / "summary")
    assert summary["n_rows"] == {"train": 480, "valid": 720, "test": 480}
    assert (
        summary["logged_predictors"] == summary["predictors"] == SYNTHETIC_FEATURES[:-1]
    )
    saved = pd.read_parquet(tmp_path / "splits" / "train")
    assert list(saved.columns) == ["stock", "month", "next", *SYNTHETIC_FEATURES[:-1]]

    run_cli("baseline --splits {out}/splits {roles} --output {out}/baseline --alphas 3")
    assert read_saved_record(tmp_path / "baseline" / "summary")["chosen_alpha"] == 3
    assert "historical_average" in capsys.readouterr().out

    run_cli("compound --folder {out}/baseline/monthly_returns --output {out}")
    cum_ret = (
        pd.read_parquet(tmp_path / "cumulative_returns")
        .query("strategy == 'ols'")
        .sort_values("eom")["cum_ret"]
    )
    returns = read_csv_folder(tmp_path / "baseline" / "monthly_returns")
    np.testing.assert_allclose(cum_ret, (1 + returns["ols"]).cumprod() - 1)

    no_tuning_args = "--study ridge --tag short --test-months 6 --eval-start 2010-01-01"
    run_cli("rolling --panel {panel} {roles} --output {out} " + no_tuning_args)
    record = read_saved_record(tmp_path / "ridge-short" / "record")
    assert (record["n_tuning_windows"], record["frozen"]["ridge_all"]["alpha"]) == (
        0,
        0.01,
    )

    run_cli("check --panel {panel} {roles} --output {out}")
    run_cli("associate --table {panel} --exclude stock --output {out}")
    assert read_csv_folder(tmp_path / "association_matrix").shape == (12, 13)

    with pytest.raises(SystemExit):
        run_cli("rolling --panel {panel} {roles} --output {out} --train-months 80")
    assert "needs 92 months, but the data has 84" in capsys.readouterr().err


def test_merge_train_and_score_commands_end_to_end(spark, tiny_dir, tmp_path):
    panel_path = f"{tiny_dir}/stock_panel.parquet"
    feed_path = f"{tiny_dir}/panel_feed.parquet"
    for command in (
        f"merge-feed --panel {panel_path} --feed {feed_path} --output {tmp_path}/store",
        f"train --panel {tmp_path}/store/panel --output {tmp_path}/model",
        f"stream scores --source {feed_path} --model {tmp_path}/model --output {tmp_path}/live",
    ):
        cli.main(command.split())
    assert (
        read_saved_record(tmp_path / "model" / "model")["features"]
        == plain.load(tiny_dir)[1]
    )
    scored_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("live/scores", "store/rejected")
    )
    assert (
        scored_df.where("pred IS NOT NULL").count() + rejected_df.count()
        == pd.read_parquet(feed_path)["delivery_id"].nunique()
    )
