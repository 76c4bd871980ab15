import re

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import binning, boosting, histograms, selection
from factorloom.operators.boosting import Boosting
from factorloom.plans.walk_forward import WalkForward
from factorloom.sources.panel import Panel
from tests import brute_force as plain
from tests.helpers import assert_same_rows, to_arrow, to_pandas, to_spark
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel


def fit_exhaustive_tree(
    x: np.ndarray, residual: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    """Fit a greedy regression tree by exhaustive split search and return its fitted values."""
    left_masks = [column <= value for column in x.T for value in np.unique(column)]
    left_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_leaf
    ]
    fitted = np.full(len(x), residual.mean())
    if depth and left_masks:
        left = min(
            left_masks,
            key=lambda left: sum(
                mask.sum() * residual[mask].var() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_exhaustive_tree(
                x[mask], residual[mask], depth - 1, min_leaf
            )
    return fitted


def fitted_values(df, models) -> np.ndarray:
    """Return predictions as an array with one row per hyperparameter setting and columns ordered by ``row``."""
    return np.stack(to_pandas(boosting.predict(df, models)).sort_values("row")["x"]).T


def test_histogram_boosting_matches_exhaustive_boosting(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(0, 9, (150, 3)), np.ones(150)]).astype(float)
    y = x[:, 0] * (x[:, 1] > 4) + rng.normal(size=150)
    df = to_spark(spark, {"row": range(150), "y": y, "x": x})
    params = Boosting(8, 0.3, (1, 3, 4, 12), (1, 12))
    models = boosting.fit(df, [], params)
    gains = to_pandas(models).sort_values("slot")["gain"]

    for (depth, min_leaf), fitted, gain in zip(
        params.shapes, fitted_values(df, models), gains, strict=True
    ):
        expected = np.full(150, y.mean())
        for _ in range(8):
            expected += 0.3 * fit_exhaustive_tree(x, y - expected, depth, min_leaf)
        np.testing.assert_allclose(fitted, expected, atol=1e-10)
        assert gain.sum() * (2 * 0.3 - 0.3**2) == pytest.approx(
            150 * y.var() - ((y - expected) ** 2).sum()
        )
        assert gain[3] == 0


def test_constant_target_produces_no_splits(spark):
    df = to_spark(
        spark,
        {"row": range(20), "y": np.full(20, 0.1), "x": np.arange(40.0).reshape(20, 2)},
    )
    models = boosting.fit(df, [], Boosting(5, 0.1, (2,), (1.0,)))
    assert not any(models.first().gain) and np.allclose(fitted_values(df, models), 0.1)


def test_models_are_independent_of_partitioning_and_other_windows(
    spark, monkeypatch, count_jobs
):
    panel = make_synthetic_panel(150)
    group_cols = ["window_no"]
    data = {
        "window_no": np.where(panel["id"] < 130, 0, panel["id"]),
        "y": panel[TARGET],
    }
    data["x"] = panel[SYNTHETIC_FEATURES].to_numpy()

    def fit_model(df, max_depths):
        models = boosting.fit(df, group_cols, Boosting(4, 0.3, max_depths, (5.0,)))
        return (
            models.where(f"window_no = 0 AND slot = {len(max_depths) - 1}")
            .drop("slot")
            .collect()
        )

    single_model, n_single_jobs = count_jobs(
        lambda: fit_model(to_spark(spark, data, 3).where("window_no = 0"), (3,))
    )
    batched_model, n_batched_jobs = count_jobs(
        lambda: fit_model(to_spark(spark, data, 5), (1, 2, 3))
    )
    assert single_model == batched_model and n_batched_jobs <= n_single_jobs + 12

    monkeypatch.setattr(histograms, "ROWS_PER_TASK", 1500)
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 2)
    assert fit_model(to_spark(spark, data, 7), (3,)) == single_model


def test_bin_edges_are_observed_values_within_half_a_bin_of_target_ranks(spark):
    noise = np.random.default_rng(1).normal(size=6200)
    x = np.column_stack([noise, 1e6 + noise, np.exp(20 * noise)])
    for column, edges in zip(
        np.sort(x, axis=0).T, binning.bin_edges(to_spark(spark, {"x": x}), [])[()]
    ):
        ranks = np.searchsorted(column, edges[:-1])
        assert list(column[ranks]) == list(edges[:-1])
        assert set(200 * np.arange(31) - ranks) <= set(range(100))


def test_split_weights_bias_feature_choice(spark):
    panel = make_synthetic_panel(10)
    params = Boosting(3, 0.3, (2,), (5.0,))
    df = to_spark(
        spark, {"y": panel[TARGET], "x": panel[["value", "value"]].to_numpy()}
    )

    def compute_gains(*weights):
        weights_df = (
            spark.createDataFrame(enumerate(weights), "pos int, weight double")
            if weights
            else None
        )
        return boosting.fit(df, [], params, split_weights=weights_df).first().gain

    unweighted_gains = compute_gains()
    assert unweighted_gains[0] > unweighted_gains[1] == 0
    assert compute_gains(1.0, 1.0) == unweighted_gains == compute_gains(0.9, 1.0)[::-1]


def test_large_and_small_windows_learn_the_same_signal(spark):
    panel = make_synthetic_panel()
    window_no = np.where(panel["id"] < 60, 0, 1)
    data = {"window_no": window_no, "held_out": panel["id"] % 4 == 0}
    data |= {"y": panel[TARGET], "x": panel[SYNTHETIC_FEATURES].to_numpy()}
    df = to_spark(spark, data)
    group_cols = ["window_no"]
    models = boosting.fit(
        df.where("NOT held_out"), group_cols, Boosting(15, 0.3, (3,), (5.0,))
    )

    predictions = to_pandas(boosting.predict(df.where("held_out"), models, group_cols))
    for _, group in predictions.groupby("window_no"):
        assert (
            plain.r_squared(
                group["y"], np.concatenate(list(group["x"])), group["y"].mean()
            )
            > 0.42
        )
    for _, group in to_pandas(
        boosting.compute_feature_importances(models, group_cols)
    ).groupby("window_no"):
        importances = dict(
            zip(SYNTHETIC_FEATURES, group.sort_values("pos")["importance"])
        )
        assert (
            sum(importances.values()) == pytest.approx(1) and importances["flat"] == 0
        )
        assert (
            min(importances["step"], importances["trend"])
            > 0.15
            > 0.03
            > importances["noise_a"]
        )


def test_decile_crosstab_matches_exact_ranks_without_shuffling_feature_vectors(
    spark, capsys
):
    rng = np.random.default_rng(2)
    group_sizes = [1, 2, 7, 10, 11, 20, 101, 3000]
    key = np.repeat(range(len(group_sizes)), group_sizes)
    noise = rng.normal(size=(3, sum(group_sizes)))
    x = np.column_stack(
        [
            noise[0],
            noise[0].round(),
            noise[1].clip(0, 1),
            np.sign(noise[1]) * 0.0,
            1e9 + noise[2],
        ]
    )
    y = (noise[0] + noise[2]).round(1)
    crosstab_df = selection.build_decile_crosstab(
        spark.createDataFrame(to_arrow({"key": key, "y": y, "x": x})), ["key"]
    )

    groups = pd.DataFrame(x).assign(b=y).groupby(key)
    deciles = (
        (10 * (groups.rank() - 1) // groups.transform("count"))
        .astype(int)
        .assign(key=key)
    )
    expected = deciles.melt(["key", "b"], var_name="pos", value_name="a").value_counts(
        ["key", "pos", "a", "b"]
    )
    crosstab_df.explain("formatted")
    assert not re.search(r"Exchange\nInput .*\bx#", capsys.readouterr().out)
    assert_same_rows(crosstab_df, expected.rename("n").reset_index())


def test_selector_finds_informative_features_regardless_of_row_order(spark):
    panel = make_synthetic_panel()

    def run_selection(pdf, n_partitions):
        with WalkForward(Panel.of(to_spark(spark, pdf, n_partitions))) as walk_forward:
            return to_pandas(walk_forward.select()), to_pandas(walk_forward.clusters(6))

    selection_pdf, clusters = run_selection(panel, 3)
    for _, group in selection_pdf.groupby("window_no"):
        selected_features = set(group.query("is_selected")["feature"])
        assert {"trend", "step"} <= selected_features and len(
            selected_features & {"value", "value_twin"}
        ) == 1
        assert not selected_features & {"flat", "noise_a", "noise_b"}
    assert {tuple(labels) for labels in clusters["labels"]} == {
        (0, 0, 0, 1, 1, 2, 3, 4, 5)
    }
    assert_same_rows(run_selection(panel[::-1], 5)[0], selection_pdf)
