"""Test that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd

from factorloom.operators import matrices, sketches
from factorloom.operators.quantiles import order_statistics
from factorloom.queries import estimates
from tests import brute_force as plain
from tests.helpers import to_pandas, to_spark
from tests.synthetic import TARGET


def exact_spearman(values: pd.DataFrame) -> pd.DataFrame:
    return values.fillna(values.quantile(0.5)).rank().corr().fillna(0.0)


def test_winsor_bounds(spark, data_dir):
    panel, features = plain.load(data_dir)
    panel = panel.dropna(subset=TARGET)
    bounds = estimates.approx_winsor_bounds(spark, data_dir).collect()
    assert len(bounds) == 6 * len(features)
    for row in bounds:
        values = panel[row.feature][panel["year"] < row.test_year].dropna()
        assert row.n_values == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_spearman_matrix(spark, data_dir):
    panel, features = plain.load(data_dir)
    panel = panel.dropna(subset=TARGET)
    exact = exact_spearman(panel[features])
    pairs = estimates.approx_spearman_matrix(spark, data_dir).collect()
    assert len(pairs) == 1275 and {row.n_rows for row in pairs} == {len(panel)}
    assert (
        max(abs(row.spearman - exact[row.feature_a][row.feature_b]) for row in pairs)
        < 0.005
    )


def test_spearman_with_sparse_values_and_median_between_tie_groups(spark):
    signal = np.random.default_rng(6).normal(size=30_000)
    binary = np.where(np.arange(30_000) < 20_000, np.arange(30_000) % 2, np.nan)
    columns = [
        signal,
        signal * (signal > 3.6),
        binary,
        np.isnan(binary),
        np.full(30_000, 2.0),
        np.full(30_000, np.nan),
    ]
    x = np.column_stack(columns)
    estimate = matrices.to_square_matrix(
        sketches.approximate_spearman(to_spark(spark, {"x": x}), list("abcdef"))
        .first()
        .matrix
    )
    np.testing.assert_allclose(
        np.triu(estimate, 1), np.triu(exact_spearman(pd.DataFrame(x)), 1), atol=0.01
    )
    assert not estimate[:4, 4:].any()


def test_only_medians_adjacent_to_ties_trigger_rescan(spark, monkeypatch):
    continuous = np.random.default_rng(7).normal(size=30_000)
    x = np.column_stack([continuous, continuous.round(), np.arange(30_000) % 2 + 70])
    rescanned_values = []

    def order_statistics_spy(df, *args, **kwargs):
        rescanned_values.extend(row.x for row in df.distinct().collect())
        return order_statistics(df, *args, **kwargs)

    monkeypatch.setattr(sketches, "order_statistics", order_statistics_spy)
    sketches.approximate_spearman(to_spark(spark, {"x": x}), list("abc"))
    assert sorted(rescanned_values) == [[70.0], [71.0]]


def test_window_entities(spark, data_dir):
    counts = to_pandas(estimates.approx_window_entities(spark, data_dir)).set_index(
        ["window_no", "role"]
    )
    for window in plain.rolling_windows(data_dir):
        for role, rows in {
            "train": window.train,
            "test": window.test,
            "both": window.rows,
        }.items():
            n_rows, estimate = counts.loc[window.number, role]
            assert n_rows == len(rows) and abs(estimate - rows["id"].nunique()) <= max(
                0.05 * rows["id"].nunique(), 2
            )


def test_approximate_ranks_are_computed_and_aggregated_in_same_worker(
    spark, monkeypatch
):
    df_class = type(spark.range(0))
    map_in_arrow, outputs = df_class.mapInArrow, []
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )
    sketches.approximate_spearman(
        to_spark(spark, {"x": np.random.default_rng(8).normal(size=(3000, 2))}),
        list("ab"),
    )
    assert outputs and not [df for df in outputs if "x" in df.columns]
