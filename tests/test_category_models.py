"""Test walk-forward and live ridge models with one-hot categories against a per-window pandas reference."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from factorloom import cli, cluster
from factorloom.operators import matrices, pooled_ranks
from factorloom.plans.category_models import (
    COUNTRY_AND_SECTOR,
    CategoryWindows,
    forecast_with_categories,
)
from factorloom.plans.walk_forward import Layout
from factorloom.queries import regressions
from factorloom.sources.panel import read_panel
from factorloom.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_saved_record, to_pandas, write_tables
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel

SECURITIES = pd.DataFrame(
    {"id": range(10), "sector": ["tech", "Tech", "", None, "bank"] * 2}
)


@pytest.fixture(scope="module")
def panel():
    """Build a panel with new countries in 2018 and 2020, and two stocks missing from the securities table."""
    rows = make_synthetic_panel(12)
    country = np.array(["USA", "usa", None, " JPN"], object)[rows["id"] % 4]
    country[(rows["id"] == 1) & (rows["eom"] > date(2018, 1, 1))] = "ÄÖ"
    country[(rows["id"] == 2) & (rows["eom"] > date(2020, 1, 1))] = "NEW"
    country[(rows["id"] == 3) & (rows["eom"] < date(2018, 1, 1))] = "OLD"
    return rows.assign(
        excntry=country, **{TARGET: rows[TARGET] + 0.03 * (country == "USA")}
    )


def inputs(rows: pd.DataFrame, is_train: pd.Series) -> pd.DataFrame:
    x = plain.preprocess(rows[SYNTHETIC_FEATURES], is_train, "impute_first")
    sectors = dict(zip(SECURITIES["id"], SECURITIES["sector"]))
    for column, values in {
        "excntry": list(rows["excntry"]),
        "sector": list(map(sectors.get, rows["id"])),
    }.items():
        train_categories = {
            value for value, is_train_row in zip(values, is_train) if is_train_row
        }
        for category in [
            *sorted(train_categories - {None}),
            *train_categories & {None},
        ][1:]:
            x[f"{column}_{'null' if category is None else category}"] = [
                float(v == category) for v in values
            ]
    return x


def forecast(
    train: pd.DataFrame, test: pd.DataFrame, alphas: list[float]
) -> tuple[pd.DataFrame, list[pd.Series]]:
    rows = pd.concat([train, test], ignore_index=True)
    x = inputs(rows, pd.Series(rows.index < len(train)))
    x_train = x[: len(train)]
    x_test = x[len(train) :].set_axis(test.index)
    return x_test, [
        plain.Ridge.fit(x_train, rows[TARGET][: len(train)], alpha).predict(x_test)
        for alpha in alphas
    ]


def filter_years(panel: pd.DataFrame, start_year: int, end_year: int) -> pd.DataFrame:
    return panel[pd.to_datetime(panel["eom"]).dt.year.between(start_year, end_year)]


@pytest.fixture(scope="module")
def alpha(panel):
    def compute_sharpe_ratios(year):
        test = filter_years(panel, year, year)
        _, preds = forecast(
            filter_years(panel, year - 2, year - 1), test, plain.RIDGE_ALPHAS
        )
        return [
            plain.annualise_returns(plain.rank_returns(test, pred))[2] for pred in preds
        ]

    mean_sharpes = np.mean(
        [compute_sharpe_ratios(year) for year in (2016, 2017, 2018)], axis=0
    )
    return plain.RIDGE_ALPHAS[np.argmax(mean_sharpes >= mean_sharpes.max() - 1e-9)]


def test_category_encoding_is_fitted_and_saved_per_window(
    spark, panel, alpha, tmp_path
):
    shifted_panel = panel.assign(
        eom=[row.eom - timedelta(row.id % 3) for row in panel.itertuples()]
    )
    input_dir = write_tables(tmp_path, stock_panel=shifted_panel, securities=SECURITIES)
    out_dir = tmp_path / "out"
    actual = regressions.rolling_category_forecast(spark, input_dir, str(out_dir))
    expected = []
    names = []
    for window_no, year in ((3, 2019), (4, 2020)):
        test = filter_years(panel, year, year)
        x, (pred,) = forecast(filter_years(panel, year - 2, year - 1), test, [alpha])
        indicators = x.drop(columns=SYNTHETIC_FEATURES)
        active_indices = indicators.where(indicators > 0) * np.arange(
            indicators.shape[1]
        )
        country, sector = (
            active_indices.filter(like=column).max(axis=1)
            for column in ("excntry", "sector")
        )
        encoding_columns = {
            "n_indicators": indicators.shape[1],
            "country_index": country,
            "sector_index": sector,
        }
        expected.append(test.assign(window_no=window_no, **encoding_columns, pred=pred))
        names.append(list(indicators))
    assert_same_rows(
        actual,
        pd.concat(expected)[
            ["window_no", "id", "eom", TARGET, *encoding_columns, "pred"]
        ],
    )
    assert [
        sum(fit["names"], []) for fit in read_saved_record(out_dir / "encoding")["fits"]
    ] == names and names[0] != names[1]
    assert read_saved_record(out_dir / "model")["alpha"] == pytest.approx(alpha)

    raw = test.merge(SECURITIES, how="left").replace({"sector": {np.nan: None}})
    cli.main(
        f"apply --saved {out_dir} --window 4 --panel {write_tables(out_dir, raw=raw)}/raw.parquet --output {out_dir}".split()
    )
    transformed = (
        pd.read_parquet(out_dir / "rows")
        .sort_values(["id", "eom"])
        .drop(columns=["id", "eom", TARGET])
    )
    np.testing.assert_allclose(transformed, x, atol=1e-10)


@pytest.fixture(scope="module")
def untidy(spark, panel, tmp_path_factory):
    """Build panel and securities tables with duplicates and null ids, dates, targets, features and categories."""
    rows = pd.concat([panel, panel[::7]], ignore_index=True)
    for step, name in ((11, "id"), (13, "eom"), (17, TARGET), (19, "trend")):
        rows[name] = rows[name].astype(object).where(rows.index % step > 0, None)
    securities = pd.concat([SECURITIES, SECURITIES[:3].assign(sector="twice")])
    input_dir = write_tables(
        tmp_path_factory.mktemp("untidy"), stock_panel=rows, securities=securities
    )
    return read_panel(spark, input_dir), read_table(spark, input_dir, "securities")


def test_large_panel_is_not_rescanned_for_training_or_tuning(untidy, monkeypatch):
    """Windows are spaced so that no training period overlaps another window's test period."""
    stock_panel, securities_df = untidy
    monkeypatch.setattr(cluster, "MAX_HELD_BYTES_PER_CORE", 0)
    monkeypatch.setattr(pooled_ranks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(matrices, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(matrices, "OUTPUT_BATCH_ROWS", 7)
    with CategoryWindows(
        stock_panel, Layout(12, 6, 20), COUNTRY_AND_SECTOR, securities_df
    ) as data:
        stored_df = data.rows_of(data.tuning, "test")
        scanned_df = data.tuning.pick(data.prepared("test"), "test")
        assert (
            scanned_df.inputFiles()
            and not stored_df.inputFiles()
            and not data.training().frame.inputFiles()
        )
        exprs = "window_no", "eom", "y", "posexplode(x)"
        assert_same_rows(
            stored_df.selectExpr(*exprs),
            to_pandas(scanned_df.selectExpr(*exprs)),
            rtol=0,
            atol=0,
        )


@pytest.mark.parametrize(
    "eval_year, registered",
    [(2019, "id >= 3"), (2019, "true"), (2000, "false")],
    ids=["registered_once", "registered_twice", "unregistered_and_untuned"],
)
def test_forecasts_from_stored_categories_match_cached_forecasts(
    untidy, eval_year, registered, tmp_path, monkeypatch
):
    stock_panel, securities_df = untidy
    kwargs = {
        "register": securities_df.where(registered),
        "layout": Layout(eval_start=date(eval_year, 1, 1)),
    }
    expected = to_pandas(
        forecast_with_categories(stock_panel, f"{tmp_path}/cached", **kwargs)
    )
    monkeypatch.setattr(cluster, "MAX_HELD_BYTES_PER_CORE", 0)
    monkeypatch.setattr(CategoryWindows, "_prepare", None)
    assert len(expected) > 0
    assert_same_rows(
        forecast_with_categories(stock_panel, f"{tmp_path}/stored", **kwargs), expected
    )


def test_live_portfolio_uses_latest_record_versions_for_new_months(
    spark, panel, alpha, tmp_path, capsys
):
    new_rows = make_synthetic_panel(14, "2020-12-01", 3, seed=5).assign(
        excntry=["USA", "NEW", "unseen"] * 14
    )
    new_rows.loc[::5, "trend"] = np.nan
    versions = pd.concat([new_rows, new_rows.assign(value=9.0)], ignore_index=True)
    feed = versions.astype(str).assign(id=versions["id"], delivery_id=versions.index)
    feed["stated_at"] = pd.to_datetime(
        np.where(feed.index < len(new_rows), "2021-03-02", "2021-03-01")
    ).as_unit("us")
    base_dir = write_tables(
        tmp_path,
        stock_panel=panel,
        securities=SECURITIES,
        panel_feed=pd.concat([feed, feed[:9]]),
    )
    actual = to_pandas(regressions.live_portfolio(spark, base_dir, f"{base_dir}/live"))

    new_rows = filter_years(new_rows, 2021, 2021)
    _, (pred,) = forecast(filter_years(panel, 2019, 2020), new_rows, [alpha])
    expected = new_rows[["id", "eom"]].assign(
        delivery_id=new_rows.index, train_end=date(2020, 12, 31), pred=pred
    )
    assert_same_rows(actual, expected.assign(weight=plain.rank_weights(new_rows, pred)))

    write_tables(
        tmp_path, new=new_rows.drop(columns=TARGET), short=new_rows.drop(columns="step")
    )
    command = f"portfolio --model {base_dir}/live --register {base_dir}/securities.parquet --output {base_dir} --panel"
    cli.main(f"{command} {base_dir}/new.parquet".split())
    columns = ["id", "eom", "pred", "weight"]
    assert_same_rows(
        spark.read.parquet(f"{base_dir}/portfolio").select(columns), actual[columns]
    )
    with pytest.raises(SystemExit):
        cli.main(f"{command} {base_dir}/short.parquet".split())
    assert "lack the saved predictors ['step']" in capsys.readouterr().err
