"""Test that a panel too large to cache is fitted in one scan, without repartitioning, and gives the same results."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from factorloom import cluster
from factorloom.operators import logistic, pooled_ranks, preprocessing, vector_ranks
from factorloom.operators.matrices import LazyVectors
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import RECIPES
from factorloom.plans import holdout, scoring
from factorloom.plans.holdout import Holdout
from factorloom.queries import dimensions, preparation, regressions
from factorloom.sources.panel import read_panel
from tests.helpers import assert_same_rows, to_pandas, write_tables
from tests.synthetic import TARGET, make_synthetic_panel


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a panel with some null targets and four edge-case features.

    One feature is skewed and partly infinite, one has ties, one is partly null and one is entirely null.
    """
    panel = make_synthetic_panel(40, n_months=66)
    size, score, quality = np.random.default_rng(3).normal(size=(3, len(panel)))
    overrides = {
        TARGET: panel[TARGET].where(panel["id"] % 9 > 0),
        "excntry": np.where(panel["id"] % 2, "USA", "JPN"),
        "me": np.where(panel["id"] % 7, np.exp(4 * size), np.inf),
        "f_score": score.round(),
        "qmj": np.where(size > -1, quality, np.nan),
        "mispricing_mgmt": np.nan,
    }
    return write_tables(
        tmp_path_factory.mktemp("holdouts"), stock_panel=panel.assign(**overrides)
    )


@pytest.fixture
def same_when_large(spark, folder, monkeypatch):
    """Provide a function that asserts a query returns the same rows on the default and large-panel code paths.

    The function returns the splits that the large-panel path prepared from a new scan.
    """
    original_prepared = Holdout.prepared
    scanned_splits = []

    def spy_prepared(self, *splits):
        scanned_splits.append(splits)
        return original_prepared(self, *splits)

    def compare(query, data_dir=folder):
        expected = to_pandas(query(spark, data_dir))
        monkeypatch.setattr(cluster, "MAX_HELD_BYTES_PER_CORE", 0)
        monkeypatch.setattr(cluster, "fan_out", None)
        monkeypatch.setattr(pooled_ranks, "BLOCK_ROWS", 300)
        monkeypatch.setattr(Preprocessor, "fit", None)
        monkeypatch.setattr(Holdout, "prepared", spy_prepared)
        assert len(expected) > 0
        assert_same_rows(query(spark, data_dir), expected)
        return scanned_splits

    return compare


@pytest.fixture
def same_without_cache(spark, folder, monkeypatch):
    """Provide a function that asserts a query returns the same rows with and without caching.

    The uncached run treats the panel as evenly partitioned, and the panel is still small enough to cache.
    """

    def compare(query):
        expected = to_pandas(query(spark, folder))
        monkeypatch.setattr(holdout, "MAX_CACHED_FOR_FIT", 0)
        monkeypatch.setattr(
            cluster, "MAX_SHARES_PER_SPLIT", spark.sparkContext.defaultParallelism
        )
        monkeypatch.setattr(cluster, "fan_out", None)
        monkeypatch.setattr(cluster, "cached", None)
        assert len(expected) > 0
        assert_same_rows(query(spark, folder), expected)

    return compare


def test_winsorized_features(same_when_large):
    same_when_large(preparation.winsor_first_features)


def test_winsorized_features_without_training_rows(same_when_large, tmp_path):
    no_train_dir = write_tables(
        tmp_path, stock_panel=make_synthetic_panel(5, "2020-01-01", 2).assign(me=2.0)
    )
    same_when_large(preparation.winsor_first_features, no_train_dir)


def test_splits_with_raw_scores(same_when_large):
    same_when_large(preparation.selective_preprocessing)


def test_ols_is_fitted_on_stored_rows(same_when_large):
    assert same_when_large(regressions.ols_forecast) == [("valid", "test")]


def test_logistic_regression_is_fitted_on_stored_rows(same_when_large, monkeypatch):
    original_fit = logistic.fit_logistic
    used_lazy_vectors = []

    def spy_fit(rows, *args, **kwargs):
        used_lazy_vectors.append(isinstance(rows, LazyVectors))
        return original_fit(rows, *args, **kwargs)

    monkeypatch.setattr(logistic, "fit_logistic", spy_fit)
    same_when_large(regressions.outperformance_classifier)
    assert used_lazy_vectors == [False, True]


def test_pca_is_fitted_on_stored_rows(same_when_large):
    assert ("train",) not in same_when_large(dimensions.pca_project)


def test_impute_first_splits(same_when_large):
    same_when_large(preparation.prepare_splits_impute_first)


def test_log_first_splits(same_when_large):
    same_when_large(preparation.prepare_splits_log_first)


def test_log_first_splits_without_training_rows(same_when_large, tmp_path):
    no_train_dir = write_tables(
        tmp_path, stock_panel=make_synthetic_panel(5, "2020-01-01", 2)
    )
    same_when_large(preparation.prepare_splits_log_first, no_train_dir)


def test_saved_model_is_fitted_on_stored_rows(same_when_large):
    def train_and_score(spark, data_dir):
        panel = read_panel(spark, data_dir)
        model_dir = cluster.resolve_output_dir(spark, "model")
        scoring.train_model(panel, model_dir)
        return scoring.Scorer.load(spark, model_dir).score(panel.rows, ["id", "eom"])

    assert same_when_large(train_and_score) == [("valid",)]


@pytest.mark.parametrize("max_cells", [vector_ranks.MAX_MATRIX_CELLS, 400])
def test_feature_count_curve_ranks_raw_rows_for_any_month_size(
    same_when_large, max_cells, monkeypatch
):
    monkeypatch.setattr(vector_ranks, "MAX_MATRIX_CELLS", max_cells)
    assert same_when_large(regressions.feature_count_curve) == [("valid", "test")]


def test_country_transfer(same_when_large):
    same_when_large(regressions.country_transfer)


def test_preprocessing_comparison_uses_stored_rows(same_when_large, folder, tmp_path):
    """The input includes duplicates, null ids and dates, and rows before and after the evaluated date range."""
    out_of_range = [
        make_synthetic_panel(10, start, 3).assign(me=2.0)
        for start in ("2004-01-01", "2025-01-01")
    ]
    panel = pd.read_parquet(f"{folder}/stock_panel.parquet").drop(columns="excntry")
    rows = pd.concat([panel, panel[::7], *out_of_range], ignore_index=True)[
        panel.columns
    ]
    for step, column in ((11, "id"), (13, "eom")):
        rows[column] = rows[column].astype(object).where(rows.index % step > 0, None)
    assert (
        same_when_large(
            regressions.preprocessing_comparison,
            write_tables(tmp_path, stock_panel=rows),
        )
        == []
    )


def test_fit_each_computes_order_statistics_once(spark, folder, monkeypatch):
    panel = read_panel(spark, folder)
    recipes = list(RECIPES.values())
    individual_fits = [
        Preprocessor.fit(panel.vectors(), panel.features, recipe) for recipe in recipes
    ]
    monkeypatch.setattr(
        preprocessing, "order_statistics", Mock(wraps=preprocessing.order_statistics)
    )
    batched_fits = Preprocessor.fit_each(panel.vectors(), panel.features, recipes)
    assert preprocessing.order_statistics.call_count == 1
    for actual, expected in zip(batched_fits, individual_fits, strict=True):
        pd.testing.assert_frame_equal(
            actual.fitted, expected.fitted, rtol=1e-12, atol=1e-14
        )


def test_splits_are_saved_without_caching_panel(same_without_cache):
    same_without_cache(preparation.selective_preprocessing)


def test_fit_for_saved_splits_reads_only_values_and_counts(
    same_when_large, monkeypatch
):
    original_fit_stored = Preprocessor.fit_stored
    columns_read = set()

    def spy_fit_stored(rows, *args):
        columns_read.update(rows.blocks.columns)
        return original_fit_stored(rows, *args)

    monkeypatch.setattr(Preprocessor, "fit_stored", spy_fit_stored)
    same_when_large(preparation.prepare_splits_log_first)
    assert columns_read & {"values", "counts", "places", "targets"} == {
        "values",
        "counts",
    }


def test_country_transfer_runs_without_caching_panel(same_without_cache):
    same_without_cache(regressions.country_transfer)
