"""Compare the saved node table with reference trees built by exhaustive search over candidate thresholds."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from factorloom import cli
from factorloom.operators.boosting import Boosting
from tests import brute_force as plain
from tests.helpers import assert_same_rows, write_tables
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel

COLUMNS = ["tree_no", "node_no", "n_rows", "feature", "threshold", "gain", "leaf_value"]


def candidate_thresholds(values: pd.Series, n_bins: int) -> np.ndarray:
    sorted_values = np.sort(values)
    quantiles = {
        sorted_values[math.ceil(j * len(sorted_values) / n_bins) - 1]
        for j in range(1, n_bins)
    } - {sorted_values[-1]}
    return np.array(
        [
            (value + sorted_values[sorted_values > value][0]) / 2
            for value in sorted(quantiles)
        ]
    )


def fit_reference_trees(
    pdf: pd.DataFrame, features: list[str], n_trees: int, penalty: float, n_bins: int
) -> tuple:
    """Fit boosted trees on the training split and return the node table and predictions for every row of ``pdf``."""
    is_train = (pdf["split"] == "train").to_numpy()
    y = pdf[TARGET].to_numpy()
    splits = [
        (name, threshold)
        for name in features
        for threshold in candidate_thresholds(pdf[name][is_train], n_bins)
    ]
    goes_left = np.array(
        [pdf[name].to_numpy() < threshold for name, threshold in splits]
    )
    pred = np.full(len(y), y[is_train].mean())
    nodes = []

    def grow_node(tree_no, node_no, node_mask):
        residual = (y - pred)[node_mask & is_train]
        left_masks = goes_left[:, node_mask & is_train]
        n = len(residual)
        total = residual.sum()
        n_left = left_masks.sum(axis=1)
        left_sum = left_masks @ residual
        gains = (
            left_sum**2 / (n_left + penalty)
            + (total - left_sum) ** 2 / (n - n_left + penalty)
            - total**2 / (n + penalty)
        )
        gains[np.minimum(n_left, n - n_left) < 3] = 0
        if node_no < 16 and gains.max() > 1e-6:
            best_idx = np.argmax(gains >= gains.max() * (1 - 1e-9))
            nodes.append(
                (tree_no, node_no, n, *splits[best_idx], gains[best_idx], None)
            )
            grow_node(tree_no, 2 * node_no, node_mask & goes_left[best_idx])
            grow_node(tree_no, 2 * node_no + 1, node_mask & ~goes_left[best_idx])
        else:
            nodes.append(
                (tree_no, node_no, n, None, None, None, 0.05 * total / (n + penalty))
            )
            pred[node_mask] += nodes[-1][-1]

    for tree_no in range(n_trees):
        grow_node(tree_no, 1, np.ones(len(y), bool))
    return pd.DataFrame(nodes, columns=COLUMNS), pred


@pytest.mark.parametrize(
    "options, penalty, n_bins", [("", 1, 256), ("--leaf-penalty 40 --bins 5", 40, 5)]
)
def test_nodes_and_predictions_match_reference_trees(
    spark, tmp_path, options, penalty, n_bins
):
    panel = make_synthetic_panel(25)
    trend_with_nulls = panel["trend"].round(1).where(panel["noise_a"] < 1)
    input_dir = write_tables(
        tmp_path,
        stock_panel=panel.assign(value_twin=panel["value"], trend=trend_with_nulls),
    )
    cli.main(
        f"trees --panel {input_dir}/stock_panel.parquet --output {input_dir}/out --trees 5 {options}".split()
    )

    prepared_pdf = plain.prepared(input_dir, "impute_first")[0]
    expected_nodes, pred = fit_reference_trees(
        prepared_pdf, SYNTHETIC_FEATURES, 5, penalty, n_bins
    )
    assert_same_rows(pd.read_parquet(tmp_path / "out" / "nodes"), expected_nodes)
    expected_preds = prepared_pdf.assign(pred=pred).query("split != 'train'")[
        ["split", "id", "eom", TARGET, "pred"]
    ]
    assert_same_rows(pd.read_parquet(tmp_path / "out" / "predictions"), expected_preds)


@pytest.mark.parametrize(
    "setting", [{"n_bins": 257}, {"n_bins": 1}, {"leaf_penalty": -1.0}]
)
def test_rejects_invalid_hyperparameters(setting):
    with pytest.raises(ValueError):
        Boosting(**setting)
