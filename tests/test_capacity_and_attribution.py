"""Test liquidity-constrained portfolios and factor attribution against hand-computed values and pandas references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import attribution, liquidity
from factorloom.queries import portfolios
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_csv_folder, to_pandas, to_spark
from tests.synthetic import TARGET


def load_model_positions(data_dir: str):
    """Yield each model's name with its target weight, mean return and return contribution per month and stock."""
    forecasts = pd.read_parquet(f"{data_dir}/forecasts.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    for column in forecasts.filter(regex="^pred_"):
        rows = forecasts.dropna(subset=[column, TARGET])
        weights = pd.concat(
            plain.rank_weights(group, group[column])
            for _, group in rows.groupby("window_no")
        )
        target_weights = weights / rows.groupby("eom")["window_no"].transform("nunique")
        grouped = rows.assign(
            goal=target_weights, gain=target_weights * rows[TARGET]
        ).groupby(["eom", "id"])
        yield column[5:], grouped.agg(
            goal=("goal", "sum"), y=(TARGET, "mean"), gain=("gain", "sum")
        )


def test_holdings_respect_volume_limits_and_reset_after_gap(spark):
    targets = {
        "month_no": [1, 2, 3, 4, 5, 7],
        "goal": [0.5, 0.5, 0.5, -0.5, -0.5, 0.5],
        "volume": [2, 2, 2, 0, 1, 1.0],
    }
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = spark.newSession()
    session.conf.set(batch_size_key, 4)
    df = to_spark(
        session,
        pd.concat(
            pd.DataFrame(targets).assign(model="m", id=stock) for stock in range(3)
        ),
    )
    holdings = to_pandas(
        liquidity.compute_constrained_holdings(df, [1, 5], 0.5)
    ).sort_values("month_no")
    expected = {1: [0.5, 0.5, 0.5, 0.5, 0.0, 0.5], 5: [0.2, 0.4, 0.5, 0.5, 0.4, 0.1]}
    assert len(holdings) == 36
    for (_, fund_size), group in holdings.groupby(["id", "fund_size"]):
        assert list(group["holding"]) == pytest.approx(expected[fund_size])


def test_liquidity_backtest(spark, data_dir, tmp_path):
    volumes = (
        plain.load(data_dir)[0]
        .query("dolvol >= 0")
        .groupby(["eom", "id"])["dolvol"]
        .mean()
    )
    expected = []
    for model, positions in load_model_positions(data_dir):
        months = list(
            positions.assign(volume=volumes).fillna(0.0).reset_index().groupby("eom")
        )
        for fund_size in (10**8, 10**9, 10**10):
            holdings, growth = {}, 1.0
            for eom, month in months:
                previous = np.array([holdings.get(stock, 0.0) for stock in month["id"]])
                limit = 0.05 * month["volume"].values
                current = previous + np.clip(
                    month["goal"].values - previous,
                    -limit / fund_size,
                    limit / fund_size,
                )
                holdings, ret = (
                    dict(zip(month["id"], current)),
                    current @ month["y"].values,
                )
                growth *= 1 + ret
                exposures = (
                    np.abs(current).sum(),
                    current.sum(),
                    np.abs(month["goal"].values - current).sum(),
                )
                expected.append(
                    (model, fund_size, eom, len(month), *exposures, ret, growth - 1)
                )
    actual = portfolios.liquidity_backtest(spark, data_dir, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert len(read_csv_folder(tmp_path / "monthly")) == len(expected)
    assert list(read_csv_folder(tmp_path / "summary")) == [
        "model",
        "fund_size",
        "ann_ret",
        "ann_vol",
        "sharpe",
    ]


def test_regress_series_matches_known_values_and_returns_null_when_undefined(spark):
    cases = {
        "plain": ([0, 1, 2, 3], [0, 2, 1, 3]),
        "perfect": ([0, 1, 2], [1, 3, 5]),
        "short": ([0, 1, None], [1, 2, 3]),
        "collinear": ([2, 2, 2], [1, 2, 4]),
        "constant": ([0, 1, 2], [1, 1, 1]),
        "unmatched": ([None], [1]),
    }
    rows = [
        (name, None if x is None else [float(x)], float(y))
        for name, data in cases.items()
        for x, y in zip(*data)
    ]
    series_df = spark.createDataFrame(rows, "name string, x array<double>, y double")
    slopes = (
        attribution.regress_series(series_df, ["name"], ["slope"])
        .where("term = 'slope'")
        .drop("term")
        .collect()
    )
    assert {name: values for name, *values in slopes} == {
        "plain": pytest.approx([4, 0.8, 0.8 / np.sqrt(0.9 / 5), 0.64]),
        "perfect": pytest.approx([3, 2, None, 1]),
        "short": [2, None, None, None],
        "collinear": [3, None, None, None],
        "constant": [3, None, None, None],
        "unmatched": [0, None, None, None],
    }


def test_factor_attribution(spark, data_dir, tmp_path):
    panel, features = plain.load(data_dir)
    panel = panel.dropna(subset=TARGET)
    market = panel.groupby("eom")[TARGET].mean()
    valid_rows = {name: panel[["eom", TARGET, name]].dropna() for name in features}
    factors = pd.DataFrame(
        {name: plain.rank_returns(pdf, pdf[name]) for name, pdf in valid_rows.items()},
        market.index,
    )
    factors = factors.fillna(0.0) * np.where(
        factors.loc[: date(2015, 12, 31)].sum() < -1e-12, -1, 1
    )
    themes = pd.read_parquet(f"{data_dir}/feature_catalog.parquet").set_index(
        "feature"
    )["grp_idx"]
    design = (
        factors.T.groupby(themes)
        .mean()
        .T.add_prefix("theme_")
        .assign(intercept=1.0, market=market)
    )

    expected = []
    for model, positions in load_model_positions(data_dir):
        x, y = design.align(positions.groupby("eom")["gain"].sum(), "inner", axis=0)
        coef, (rss,), *_ = np.linalg.lstsq(x, y)
        t_stat = coef / np.sqrt(
            np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - x.shape[1])
        )
        fit = {
            "coef": coef,
            "t_stat": t_stat,
            "r2": 1 - rss / ((y - y.mean()) ** 2).sum(),
        }
        expected.append(
            pd.DataFrame({"model": model, "term": x.columns, "n_months": len(y)} | fit)
        )
    assert_same_rows(
        portfolios.factor_attribution(spark, data_dir, str(tmp_path)),
        pd.concat(expected),
    )
    np.testing.assert_allclose(
        read_csv_folder(tmp_path / "factor_returns")[features], factors, atol=1e-12
    )
    assert list(read_csv_folder(tmp_path / "theme_returns")) == [
        "eom",
        *design.columns[:-2],
    ]
