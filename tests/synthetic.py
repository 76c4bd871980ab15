"""Small synthetic test tables with known structure."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa

from factorloom.queries.shared_sql import FEATURES, TARGET

SYNTHETIC_FEATURES = "value value_twin value_flipped trend trend_cousin step noise_a noise_b flat".split()


def month_ends(start: str, count: int) -> list:
    return list(pd.date_range(start, periods=count, freq="ME").date)


def make_synthetic_panel(
    n_stocks: int = 100, start: str = "2014-01-01", n_months: int = 84, seed: int = 1
) -> pd.DataFrame:
    """Build a panel whose target is linear in ``value`` and ``trend`` and a step function of ``step``.

    The other features are correlated copies of ``value`` or ``trend``, pure noise, or constant.
    """
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        product(range(n_stocks), month_ends(start, n_months)), columns=["id", "eom"]
    )
    value, trend, step, *noise = rng.normal(size=(9, len(df)))
    value_copy = value + 0.02 * noise[0]
    value_negated = -value + 0.6 * noise[1]
    trend_proxy = trend + 0.7 * noise[2]
    columns = [
        value,
        value_copy,
        value_negated,
        trend,
        trend_proxy,
        step,
        noise[3],
        noise[4],
        1.0,
    ]
    target = 0.02 * value - 0.015 * trend + 0.04 * (np.abs(step) > 1) + 0.03 * noise[5]
    return df.assign(
        excntry="USA", **{TARGET: target}, **dict(zip(SYNTHETIC_FEATURES, columns))
    )


def make_edge_case_tables() -> dict:
    """Build every input table from edge-case rows, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "stock_panel": _make_edge_case_panel(rng),
        "forecasts": _make_edge_case_forecasts(rng),
        "securities": {
            "id": [0, 1, 2, 3, 999],
            "sec_name": ["a", "a", None, "", "ü"],
            "sector": ["x", "X", "", None, "x "],
            "venue": pa.array([None] * 5, pa.string()),
            "currency": ["EUR", "EUR", "USD", "USD", None],
            "size_grp": [None, None, None, "small", "large"],
            "share_type": ["common"] * 5,
            "is_primary": [True, False, True, False, None],
            "listed_at": [
                datetime(1950, 3, 1, 2, 30),
                None,
                datetime(2021, 3, 14, 2, 30),
                None,
                None,
            ],
            "employees": [None, 1, 2**62, 0, -1],
            "free_float": [np.nan, np.inf, 0.5, None, 1.0],
        },
        "panel_feed": {
            "delivery_id": [1, 1, 2, 3, 4, 5, 6],
            "stated_at": [datetime(2025, 1, day) for day in (2, 2, 2, 1, 1, 1, 1)],
            "id": [0, 0, 0, 0, None, 77, 78],
            "eom": [
                " 2015-06-30",
                " 2015-06-30",
                "2015-06-01",
                "2015-06-30",
                "2015-06-30",
                "2024-02-10",
                None,
            ],
            "excntry": ["a", "a", None, "b", "c", "d", "e"],
            **dict.fromkeys(
                [TARGET, *FEATURES], ["1", "1", "n/a", "2", "3", " -.5e1 ", None]
            ),
        },
        "selector_picks": {
            "run_id": [1, 1, 1, 2, 3, 3, 4],
            "window_no": np.array([5, -1, 9, 0, 0, 1, 0], np.int32),
            "train_start": [date(2015, 6, day) for day in (1, 30, 15, 30, 30, 30)]
            + [date(1, 1, 1)],
            "train_end": [date(2015, 7, day) for day in (1, 30, 15, 31)]
            + [date(2000, 1, 31)] * 2
            + [date.max],
            "picked": [
                ["me", "me"],
                ["me", "ME", None],
                ["me", ""],
                ["me"],
                [],
                None,
                ["qmj", "age"],
            ],
            "error_text": [None, None, None, "", None, None, None],
        },
        "return_files": {
            "file_id": [1, 2, 3],
            "file_name": ["a.csv"] * 3,
            "csv_text": [
                "",
                "\n2020-01-31",
                "d,a,a,\n2020-01-31,-1,-1,1e400\n2020-02-29,.5,x,2\n2020-02-30,1,1,1\n",
            ],
        },
        "feature_catalog": {
            "feature": ["me", "ME"],
            "grp_idx": np.array([0, 1], np.int32),
            "hand_weight": [np.nan, 4],
        },
    }


def _make_edge_case_panel(rng: np.random.Generator) -> pd.DataFrame:
    """Build a skewed panel in which a third of the rows are duplicates of one hot-key row.

    Before duplication, each month has 1, 29, 30 or 35 rows. Some features are degenerate.
    """
    months = month_ends("2014-01-01", 80)[::2] + [
        date(2015, 6, 30),
        date(2004, 1, 31),
        date(2026, 1, 31),
    ]
    keys = [
        (stock, month)
        for i, month in enumerate(months)
        for stock in range((35, 30, 29, 35, 1)[i % 5])
    ]
    df = pd.DataFrame(keys, columns=["id", "eom"]).assign(
        excntry=rng.choice(["USA", "usa", "", None], len(keys))
    )
    values = rng.standard_t(2, (len(df), 1 + len(FEATURES))).round(2)
    values[:, 0] /= 100
    non_finite_mask = rng.random(values.shape) < 0.05
    values[non_finite_mask] = rng.choice(
        [np.nan, np.inf, -np.inf], non_finite_mask.sum()
    )
    panel = df.join(pd.DataFrame(values, columns=[TARGET, *FEATURES]))
    panel = panel.assign(
        age=0.1,
        qmj=np.nan,
        dolvol=panel["dolvol"].where(panel["eom"] > date(2016, 1, 1)),
    )
    hot_key_row = panel[(panel["id"] == 0) & (panel["eom"] == date(2015, 6, 30))]
    return pd.concat([panel, *[hot_key_row] * (len(panel) // 2)], ignore_index=True)


def _make_edge_case_forecasts(rng: np.random.Generator) -> pd.DataFrame:
    """Build forecasts that include an all-NaN model, a constant model and a perfect model.

    One window has a non-finite benchmark, and another has a benchmark equal to the target.
    """
    windows = [
        month_ends("2018-01-01", 3),
        month_ends("2018-12-01", 3),
        month_ends("2019-02-01", 1),
    ]
    keys = [
        (stock, eom, window_no)
        for window_no, months in enumerate(windows)
        for eom in months
        for stock in range(eom.month)
    ]
    df = pd.DataFrame(keys, columns=["id", "eom", "window_no"]).astype(
        {"window_no": np.int32}
    )
    y, noise = rng.normal(size=(2, len(df))) / 10
    benchmark = np.select(
        [df["window_no"] == 0, df["window_no"] == 2], [np.inf, y], 0.0
    )
    forecasts = {
        "value": noise,
        "trend": np.nan,
        "blend": y,
        "rating": np.sign(noise),
        "sparse": 0.1,
    }
    return df.assign(
        **{TARGET: y},
        y_null=benchmark,
        **{f"pred_{name}": pred for name, pred in forecasts.items()},
    )
