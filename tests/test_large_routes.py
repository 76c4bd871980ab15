"""Compare end-to-end queries with pandas, lowering size limits so an oversized month uses the large-data code paths."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom import cluster
from factorloom.operators import matrices, pooled_ranks, ranks, vector_ranks
from factorloom.plans.walk_forward import Layout, WalkForward
from factorloom.queries import dimensions, portfolios
from factorloom.sources.panel import read_panel
from tests import brute_force as plain
from tests.helpers import assert_same_rows, to_pandas, write_tables
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    monkeypatch.setattr(ranks, "MAX_SORTED_ROWS", 60)
    monkeypatch.setattr(vector_ranks, "MAX_MATRIX_CELLS", 100 * len(SYNTHETIC_FEATURES))
    monkeypatch.setattr(vector_ranks, "MAX_RANGE_VALUES", 300)


@pytest.fixture(scope="module")
def panel():
    """Build a skewed panel with a third of its rows in one month, a third of targets tied, and nulls in two features."""
    rows = pd.concat(
        [
            make_synthetic_panel(35, n_months=36),
            make_synthetic_panel(600, "2015-03-01", 1, seed=2),
        ],
        ignore_index=True,
    )
    features_with_nulls = {
        name: rows[name].round(1).where(rows["noise_a"] > threshold)
        for name, threshold in (("value", -1), ("step", 0.5))
    }
    return rows.assign(
        **features_with_nulls, **{TARGET: rows[TARGET].where(rows["id"] % 3 > 0, 0.01)}
    )


@pytest.fixture
def overlapping(spark, panel, tmp_path):
    """Yield a walk-forward plan whose overlapping windows use each month up to four times.

    One feature is log-transformed and also contains infinite values.
    """
    skewed_trend = np.exp(4 * panel["trend"]).where(panel["id"] % 7 > 0, -np.inf)
    data_dir = write_tables(tmp_path, stock_panel=panel.assign(trend=skewed_trend))
    with WalkForward(read_panel(spark, data_dir), Layout(12, 3, 3)) as walk_forward:
        yield walk_forward


def test_spearman_matrix(spark, panel, tmp_path):
    data_dir = write_tables(tmp_path, stock_panel=panel)
    (window,) = plain.rolling_windows(data_dir)
    expected = window.train[SYNTHETIC_FEATURES].rank().corr().fillna(0.0)
    actual = to_pandas(dimensions.spearman_matrix(spark, data_dir)).query(
        "feature_a != feature_b"
    )
    assert len(actual) >= 36
    for _, a, b, value in actual.itertuples(index=False):
        assert value == pytest.approx(expected.loc[a, b], abs=1e-10)


def test_overlapping_windows_are_ranked_exactly_without_duplicating_rows(
    overlapping, monkeypatch
):
    prepared = to_pandas(overlapping.prepared("train"))
    for name, limit in {
        "BLOCK_ROWS": 300,
        "MAX_WAITING_BYTES": 50_000,
        "VALUES_PER_RANGE": 200,
    }.items():
        monkeypatch.setattr(pooled_ranks, name, limit)
    monkeypatch.setattr(overlapping, "prepared", None)
    actual_rows = list(matrices.records(overlapping.spearman.toArrow()))
    assert sorted(row.window_no for row in actual_rows) == overlapping.schedule.numbers
    for row in actual_rows:
        window_features = pd.DataFrame(
            np.stack(prepared["x"][prepared["window_no"] == row.window_no])
        )
        assert row.n_rows == len(window_features)
        expected = np.triu(window_features.rank().corr().fillna(0.0), 1)
        np.testing.assert_allclose(
            np.triu(matrices.to_square_matrix(row.matrix), 1), expected, atol=1e-12
        )


def test_monthly_ics_for_overlapping_windows_do_not_duplicate_input_rows(
    overlapping, monkeypatch
):
    expected = []
    for window_no, window_df in to_pandas(overlapping.prepared("train")).groupby(
        "window_no"
    ):
        ranked = (
            pd.DataFrame(np.stack(window_df["x"]), window_df.index)
            .assign(y=window_df["y"])
            .groupby(window_df["eom"])
            .rank()
        )
        ics = pd.DataFrame(
            [
                month_df.corr()["y"].drop("y")
                for _, month_df in ranked.groupby(window_df["eom"])
            ]
        )
        expected += [(window_no, pos, ics[pos].count(), ics[pos].mean()) for pos in ics]
    monkeypatch.setattr(overlapping, "prepared", None)
    actual = overlapping.feature_ics().drop("feature")
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_window_metrics(spark, panel, tmp_path):
    pred = panel["trend"].round()
    forecasts = panel[["id", "eom", TARGET]].assign(
        window_no=np.int32(0), y_null=0.0, pred_coarse=pred
    )
    ann_ret, _, sharpe = plain.annualise_returns(plain.rank_returns(panel, pred))
    ics = plain.monthly_ics(panel, pred.to_frame())["trend"]
    metrics = (
        plain.r_squared(panel[TARGET], pred, 0.0),
        ann_ret,
        sharpe,
        ics.mean(),
        ics.std(),
        ics.mean() / ics.sem(),
    )
    actual = portfolios.window_metrics(
        spark, write_tables(tmp_path, forecasts=forecasts)
    )
    assert_same_rows(
        actual,
        pd.DataFrame(
            [(0, "coarse", date(2014, 1, 31), *metrics)], columns=actual.columns
        ),
    )
