"""Test queries on small datasets against hand-computed results."""

from datetime import date, datetime
from math import e, inf, nan, sqrt

import numpy as np
import pandas as pd
import pytest

from factorloom.queries import ingestion, monitors, portfolios, preparation
from tests.helpers import assert_same_rows, write_tables
from tests.synthetic import TARGET, month_ends

NOV_15 = date(2015, 11, 30)
DEC_15 = date(2015, 12, 31)
JAN_16 = date(2016, 1, 31)
NOV_18 = date(2018, 11, 30)
DEC_18 = date(2018, 12, 31)
JAN_19 = date(2019, 1, 31)


def table(columns: str, *rows: tuple) -> dict:
    return dict(zip(columns.split(), map(list, zip(*rows)), strict=True))


def assert_rows(df, *expected_rows: tuple) -> None:
    assert_same_rows(
        df, pd.DataFrame(expected_rows, columns=df.columns), rtol=1e-6, atol=1e-7
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the shared input tables and return their directory.

    With three stocks, both rank and demeaned weights are -1/2, 0 and 1/2. The ``up`` model therefore
    has monthly returns of 0.1, 0.3 and -0.1, with rank correlations of 1, 1/2 and -1.
    """
    forecasts = table(
        f"id eom {TARGET} pred_up",
        *[(1, NOV_18, -0.1, -0.1), (2, NOV_18, 0.0, 0.0), (3, NOV_18, 0.1, 0.1)],
        *[
            (1, DEC_18, -0.4, -0.1),
            (2, DEC_18, 0.3, 0.0),
            (3, DEC_18, 0.2, 0.1),
            (4, DEC_18, nan, 9.0),
        ],
        *[(1, JAN_19, 0.1, -0.1), (2, JAN_19, 0.0, 0.0), (3, JAN_19, -0.1, 0.1)],
    )
    forecasts |= {
        "window_no": np.int32([0] * 7 + [1] * 3),
        "y_null": [0.0] * 10,
        "pred_flat": [0.0] * 7 + [inf] * 3,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        forecasts=forecasts,
        stock_panel=table(
            f"id eom excntry {TARGET} me age",
            (1, NOV_15, "A", 0.1, 0.0, 1.0),
            (1, DEC_15, "A", 0.2, nan, 1.0),
            (1, DEC_15, "A", 0.3, 0.0, None),
            (2, DEC_15, "B", 0.4, e - 1, inf),
            (2, JAN_16, "B", nan, 5.0, nan),
            (3, JAN_19, "C", 0.5, -2.0, 7.0),
        ),
        feature_catalog={"feature": ["me"], "grp_idx": np.int32([4])},
        panel_feed=table(
            f"delivery_id stated_at id eom excntry {TARGET} me age",
            *[(7, datetime(2020, 1, 2), 1, "2015-12-30", "new", "0.9", "n/a", " 2 ")]
            * 2,
            (6, datetime(2020, 1, 2), 1, "2015-12-31", "tied", "0.8", "1", "1"),
            (9, datetime(2020, 1, 1), 1, "2015-12-31", "late", "0.7", "1", "1"),
            (8, datetime(2020, 1, 3), None, "2015-12-31", "lost", "0.6", "1", "1"),
        ),
        return_files=table(
            "file_id csv_text",
            (
                1,
                ",a,b\n2015-11-30,0.01,x\n2015-12-31,0.02,0.5\n2015-12-31,0.04,\nmean,1,1\n",
            ),
        ),
    )


@pytest.fixture(scope="module")
def ranked_folder(tmp_path_factory):
    """Write a two-month panel with 30 stocks per month, plus selector results, and return the directory.

    ``gappy`` has three non-missing values per month, ranked 1, 3, 2 in the first and 1, 2, 3 in the second.
    """
    y = np.arange(30.0)
    sparse_feature = np.full(60, nan)
    sparse_feature[[0, 5, 29, 30, 31, 32]] = 1, 30, 20, 1, 2, 3
    panel = {
        "id": range(60),
        "eom": [NOV_15] * 30 + [DEC_15] * 30,
        TARGET: np.tile(y, 2),
    }
    panel |= {
        "falling": np.tile(-(y**3), 2),
        "gappy": sparse_feature,
        "flat": np.ones(60),
    }
    selections = table(
        "run_id train_start train_end picked error_text",
        (1, NOV_15, NOV_15, ["flat"], None),
        (1, DEC_15, DEC_15, ["gappy"], "made-up failure"),
    )
    return write_tables(
        tmp_path_factory.mktemp("ranked"),
        stock_panel=panel,
        selector_picks=selections | {"window_no": np.int32([0, 1])},
    )


def test_panel_profile(spark, folder):
    assert_rows(
        ingestion.panel_profile(spark, folder),
        ("train", 4, 4, 2, 2, NOV_15, DEC_15),
        ("valid", 1, 0, 1, 1, JAN_16, JAN_16),
        ("test", 1, 1, 1, 1, JAN_19, JAN_19),
        ("all", 6, 5, 3, 4, NOV_15, JAN_19),
    )


def test_feature_coverage(spark, folder):
    assert_rows(
        ingestion.feature_coverage(spark, folder).where("eom_year < 2019"),
        ("me", 2015, 4, 0, 1, 0, 3, 0.0, e - 1, False),
        ("me", 2016, 4, 0, 0, 0, 1, 5.0, 5.0, True),
        ("age", 2015, None, 1, 0, 1, 2, 1.0, 1.0, True),
        ("age", 2016, None, 0, 1, 0, 0, None, None, False),
    )


def test_design_matrix(spark, folder):
    assert_rows(
        preparation.design_matrix(spark, folder),
        (1, NOV_15, "train", 0.1, [1.0, 0.0]),
        (1, DEC_15, "train", 0.2, [1.0, None]),
        (1, DEC_15, "train", 0.3, [None, 0.0]),
        (2, DEC_15, "train", 0.4, [None, 1.0]),
        (3, JAN_19, "test", 0.5, [7.0, 0.0]),
    )


def test_top_skewed(spark, folder):
    """Three equal values and one outlier have an absolute sample skewness of 2, regardless of the outlier's size."""
    expected_rows = [
        (stage, *ranked)
        for stage in ("before", "after")
        for ranked in [(1, "me", 2.0), (2, "age", 0.0)]
    ]
    assert_rows(preparation.top_skewed(spark, folder), *expected_rows)


def test_panel_upsert(spark, folder):
    assert_rows(
        ingestion.panel_upsert(spark, folder),
        (1, NOV_15, None, "A", 0.1, 0.0, 1.0),
        (1, DEC_15, 7, "new", 0.9, None, 2.0),
        (2, DEC_15, None, "B", 0.4, e - 1, None),
        (2, JAN_16, None, "B", None, 5.0, None),
        (3, JAN_19, None, "C", 0.5, -2.0, 7.0),
    )


def test_stream_feed_latest(spark, folder):
    assert_rows(
        monitors.stream_feed_latest(spark, folder),
        (1, DEC_15, 7, 3, "new", 0.9, None, 2.0),
    )


def test_model_scorecard(spark, folder):
    """Monthly sums of squared errors are 0, 0.19 and 0.08 for ``up``, and 0.02, 0.29 and 0.02 for the benchmark."""
    assert_rows(
        portfolios.model_scorecard(spark, folder),
        ("up", 9, 0.03, 1 - 0.27 / 0.33, 1.2, 0.2 * sqrt(12), sqrt(3)),
        ("flat", 6, 0.31 / 6, 0.0, 0.0, 0.0, 0.0),
    )


def test_window_metrics(spark, folder):
    assert_rows(
        portfolios.window_metrics(spark, folder),
        (0, "up", NOV_18, 1 - 0.19 / 0.31, 2.4, sqrt(24), 0.75, sqrt(1 / 8), 3.0),
        (0, "flat", NOV_18, 0.0, 0.0, 0.0, None, None, None),
        (1, "up", JAN_19, -3.0, -1.2, 0.0, -1.0, None, None),
    )


def test_best_model_by_window_sharpe(spark, folder):
    assert_rows(
        portfolios.best_model_by_window_sharpe(spark, folder),
        ("up", 1, sqrt(24), 1, 0.0, True),
        ("flat", 1, 0.0, 0, None, False),
    )


def test_stream_forecast_accuracy(spark, folder):
    assert_rows(
        monitors.stream_forecast_accuracy(spark, folder).where("model = 'up'"),
        ("up", NOV_18, 3, 0.0, 1.0, 1.0),
        ("up", DEC_18, 3, 0.19 / 3, 1 - 0.19 / 0.29, 1 - 0.19 / 0.31),
        ("up", JAN_19, 3, 0.08 / 3, -3.0, 1 - 0.27 / 0.33),
    )


def test_stream_portfolio_returns(spark, folder):
    assert_rows(
        monitors.stream_portfolio_returns(spark, folder),
        ("up", 0, NOV_18, 3, 0.1, 0.0),
        ("up", 0, DEC_18, 3, 0.3, 0.1 / 3),
        ("up", 1, JAN_19, 3, -0.1, 0.0),
        ("flat", 0, NOV_18, 3, 0.0, 0.0),
        ("flat", 0, DEC_18, 3, 0.0, 0.1 / 3),
    )


def test_saved_returns_performance(spark, folder):
    assert_rows(
        portfolios.saved_returns_performance(spark, folder),
        (1, "a", 2, 0, NOV_15, DEC_15, 0.24, sqrt(0.0024), sqrt(24)),
        (1, "b", 1, 1, NOV_15, DEC_15, 6.0, None, None),
    )


def test_market_return(spark, folder):
    returns_df = portfolios.market_return(spark, folder)
    assert_rows(
        returns_df,
        (NOV_15, 1, 0.1, 0.1),
        (DEC_15, 3, 0.3, 0.43),
        (JAN_19, 1, 0.5, 1.145),
    )


def test_prediction_ic(spark, folder):
    assert_rows(
        portfolios.prediction_ic(spark, folder),
        *[("up", NOV_18, 3, 1.0), ("up", DEC_18, 3, 0.5), ("up", JAN_19, 3, -1.0)],
        *[("flat", NOV_18, 3, None), ("flat", DEC_18, 3, None)],
    )


def test_summary_metrics(spark, folder, tmp_path):
    """Shift dates forward one year so all three months are evaluated. Market returns are 0, 1/30 and 0."""
    pdf = pd.read_parquet(f"{folder}/forecasts.parquet")
    shifted_dir = write_tables(
        tmp_path,
        forecasts=pdf.assign(
            eom=[eom.replace(year=eom.year + 1) for eom in pdf["eom"]]
        ),
    )
    assert_rows(
        portfolios.summary_metrics(spark, shifted_dir),
        ("up", 3, 1.2, 0.2 * sqrt(12), sqrt(3), 1 / 6, sqrt(13 / 12), 1 / sqrt(13)),
        ("flat", 2, 0.0, 0.0, None, None, None, None),
        ("market", 3, 2 / 15, 1 / 15, 2.0, None, None, None),
    )


def test_listed_log_features(spark, tmp_path):
    panel = table(
        f"id eom {TARGET} me dolvol ami_126d ni_me sale_gr1",
        (1, NOV_15, 0.1, 0.0, 1 - e, nan, 0.0, inf),
        (2, DEC_15, 0.1, e - 1, nan, nan, 0.0, e**2 - 1),
        (3, DEC_15, 0.1, e**3 - 1, nan, nan, 0.0, nan),
        (4, DEC_15, nan, 99.0, 99.0, 99.0, 99.0, 99.0),
        (5, JAN_16, 0.1, nan, 0.0, 7.0, 1 - e**9, nan),
    )
    assert_rows(
        preparation.listed_log_features(
            spark, write_tables(tmp_path, stock_panel=panel)
        ),
        (1, NOV_15, 0.0, -1.0, 0.0, 0.0, 2.0),
        (2, DEC_15, 1.0, -1.0, 0.0, 0.0, 2.0),
        (3, DEC_15, 3.0, -1.0, 0.0, 0.0, 2.0),
        (5, JAN_16, 1.0, 0.0, 0.0, -9.0, 2.0),
    )


@pytest.fixture(scope="module")
def three_years():
    """Return a 36-month panel with 50 stocks per month, except for the seventh month, which has 29.

    The rank correlation between ``me`` and the target is -1 for the first six months and 1 afterwards.
    """
    keys = [
        (stock_id, month_idx)
        for month_idx in range(36)
        for stock_id in range(29 if month_idx == 6 else 50)
    ]
    months = month_ends("2010-01-01", 36)
    rows = [
        (
            stock_id,
            months[i],
            stock_id / 100,
            float(49 - stock_id if i < 6 else stock_id),
            1.0,
        )
        for stock_id, i in keys
    ]
    return table(f"id eom {TARGET} me age", *rows)
