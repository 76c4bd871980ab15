"""Test that large studies fitted on one stored copy of the training rows match fits on rows replicated per window."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.operators import boosting, matrices, pooled_ranks, selection
from factorloom.operators.boosting import Boosting
from factorloom.operators.moments import regression_moments
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.quantiles import MEDIAN_RANKS, order_statistics
from factorloom.operators.recipes import IMPUTE_FIRST
from factorloom.plans.expanding import ExpandingStudy
from factorloom.plans.holdout import Holdout, fit_trees
from factorloom.plans.walk_forward import WINDOW_KEYS, Layout, WalkForward
from factorloom.queries import dimensions
from factorloom.sources.panel import read_panel
from tests.helpers import assert_same_rows, to_pandas, write_tables
from tests.synthetic import TARGET, make_synthetic_panel


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Yield overlapping walk-forward windows stored in small blocks.

    One feature is log-transformed and partly infinite, one has ties, and one is missing in the early months.
    """
    panel = make_synthetic_panel(30, n_months=24)
    edge_case_cols = {
        "trend": np.exp(4 * panel["trend"]).where(panel["id"] % 7 > 0, -np.inf),
        "value": panel["value"].round(1).where(panel["noise_a"] > -1),
        "step": panel["step"].where(panel["eom"] > sorted(set(panel["eom"]))[12]),
    }
    input_dir = write_tables(
        tmp_path_factory.mktemp("stored"), stock_panel=panel.assign(**edge_case_cols)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
        patch.setattr(pooled_ranks, "BLOCK_ROWS", 70)
        patch.setattr(pooled_ranks, "MAX_WAITING_BYTES", 20_000)
        walk_forward = WalkForward(read_panel(spark, input_dir), Layout(12, 4, 4))
        assert walk_forward.stored.blocks.count() >= 10
    with walk_forward:
        yield walk_forward


@pytest.fixture(scope="module")
def repeated(data):
    return cluster.checkpoint(data.prepared("train"))


@pytest.fixture
def unrepeated(data, repeated, monkeypatch):
    monkeypatch.setattr(data, "_prepare", None)
    return data


@pytest.fixture
def only_lists(data):
    """Return the stored distinct values and their counts, with the row-level columns dropped."""
    return replace(data.stored, blocks=data.stored.blocks.drop("places", "targets"))


def test_preprocessor_fit_on_stored_rows_matches_replicated_rows(data):
    expected = Preprocessor.fit(
        data.schedule.assign(data.rows, "train"),
        data.features,
        IMPUTE_FIRST,
        WINDOW_KEYS,
    ).fitted
    assert expected["is_logged"].any() and (expected["n_values"] == 0).any()
    pd.testing.assert_frame_equal(
        data.preprocessor.fitted, expected, rtol=1e-10, atol=1e-13
    )


def test_moments_and_mutual_information_do_not_replicate_rows(unrepeated, repeated):
    moments_dfs = unrepeated.moments, regression_moments(repeated, WINDOW_KEYS)
    actual, expected = (df.sort(*WINDOW_KEYS).collect() for df in moments_dfs)
    np.testing.assert_allclose(
        list(map(np.hstack, actual)), list(map(np.hstack, expected)), atol=1e-9
    )
    assert_same_rows(
        unrepeated.information,
        to_pandas(selection.mutual_information(repeated, WINDOW_KEYS)),
    )


def test_expanding_refits_do_not_replicate_training_rows(
    spark, planted_dir, monkeypatch
):
    panel = read_panel(spark, planted_dir)
    original_prepared = ExpandingStudy._prepared
    with ExpandingStudy(panel) as study:
        expected = to_pandas(study.predictions())

    def prepare_test_rows_only(self, schedule, role):
        assert role == "test"
        return original_prepared(self, schedule, role)

    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    monkeypatch.setattr(ExpandingStudy, "_prepared", prepare_test_rows_only)
    with ExpandingStudy(panel) as study:
        assert_same_rows(study.predictions(), expected)


def test_rank_correlations_reuse_stored_rows(unrepeated, repeated, monkeypatch):
    monkeypatch.setattr(unrepeated, "rows", None)
    actual = unrepeated.spearman.where("window_no = 1").first()
    expected = (
        pd.DataFrame(np.stack(to_pandas(repeated.where("window_no = 1"))["x"]))
        .rank()
        .corr()
        .fillna(0.0)
    )
    np.testing.assert_allclose(
        np.triu(matrices.to_square_matrix(actual.matrix), 1),
        np.triu(expected, 1),
        atol=1e-12,
    )


def test_holdout_trees_are_fitted_on_labelled_stored_rows(spark, tmp_path, monkeypatch):
    panel = make_synthetic_panel(10)
    settings = Boosting(2, 0.3, (2,), (5.0,), n_bins=64, exact_bins=True)
    input_dir = write_tables(
        tmp_path,
        stock_panel=panel.assign(**{TARGET: panel[TARGET].where(panel["id"] % 4 > 0)}),
    )
    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    with Holdout(read_panel(spark, input_dir), IMPUTE_FIRST) as holdout:
        (expected,) = boosting.fit_all(
            [
                boosting.FitSpec(
                    holdout.labelled("train"), [], settings, with_node_statistics=True
                )
            ]
        )
        monkeypatch.setattr(holdout, "prepared", None)
        assert fit_trees(holdout, settings).collect() == expected.collect()


def test_pca_does_not_replicate_rows(spark, unrepeated, monkeypatch):
    monkeypatch.setattr(dimensions, "read_panel", lambda *_: None)
    monkeypatch.setattr(dimensions, "WalkForward", lambda _: unrepeated)
    actual = dimensions.pca_variance_dimension(spark, "").collect()
    assert {row.window_no: row.n_train for row in actual} == unrepeated.train_sizes


def test_medians_from_stored_counts_scale_to_billions_of_rows(data, only_lists):
    scale_factor = 2**24 + 1
    scaled_counts = F.expr(
        f"transform(counts, own -> transform(own, n -> n * {scale_factor}))"
    )
    scaled = replace(
        only_lists, blocks=only_lists.blocks.withColumn("counts", scaled_counts)
    )
    actual = order_statistics(
        scaled.tallies_by_part(), WINDOW_KEYS, MEDIAN_RANKS, parts=scaled.parts
    )
    expected = order_statistics(
        data.schedule.assign(data.rows, "train"), WINDOW_KEYS, MEDIAN_RANKS
    )
    expected[["n_rows", "n_values"]] *= scale_factor
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


def test_in_task_preprocessing_of_rank_inputs_is_bit_exact(data, only_lists, repeated):
    value_counts = data.preprocessor.tally_stored(only_lists)
    blocks = [
        block
        for key, _, block in value_counts.read(
            value_counts.frame.toArrow().to_batches()
        )
        if key == (1,)
    ]
    actual = np.hstack(
        [[values.repeat(counts) for values, counts in block] for block in blocks]
    )
    expected = np.stack(to_pandas(repeated.where("window_no = 1"))["x"]).T
    np.testing.assert_array_equal(np.sort(actual), np.sort(expected))


def test_feature_clusters_on_stored_rows_match_full_windows(
    spark, planted_dir, monkeypatch
):
    expected = to_pandas(dimensions.feature_clusters(spark, planted_dir, 4))
    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    monkeypatch.setattr(pooled_ranks, "VALUES_PER_RANGE", 500)
    monkeypatch.setattr(Preprocessor, "transform", None)
    assert_same_rows(dimensions.feature_clusters(spark, planted_dir, 4), expected)


def test_preprocessor_fits_without_reconstructing_rows(data, only_lists):
    fitted = Preprocessor.fit_stored(only_lists, data.features, IMPUTE_FIRST).fitted
    pd.testing.assert_frame_equal(
        fitted, data.preprocessor.fitted, rtol=1e-10, atol=1e-13
    )
    assert set(
        fitted.query("feature == 'flat'")[["scale_mean", "scale_std"]]
        .to_numpy()
        .ravel()
    ) == {1.0}


def test_factorize_normalizes_only_distinct_values(monkeypatch):
    column = np.tile([2.5, -0.0, np.nan, -1.0, 0.0, -np.inf, -np.nan, np.inf], 1000)
    is_finite, checked_sizes = np.isfinite, []
    monkeypatch.setattr(
        np,
        "isfinite",
        lambda values: checked_sizes.append(len(values)) or is_finite(values),
    )
    codes, uniques = pooled_ranks._factorize(column)
    assert checked_sizes == [8] and codes.tolist() == [2, 1, 3, 0, 1, 3, 3, 3] * 1000
    assert uniques.tobytes() == np.array([-1.0, 0.0, 2.5, np.inf]).tobytes()


def test_factorize_round_trips_full_block_of_distinct_values():
    column = np.random.default_rng(0).normal(size=pooled_ranks.BLOCK_ROWS)
    codes, uniques = pooled_ranks._factorize(column)
    assert (uniques[codes] == column).all() and (np.diff(uniques) > 0).all()
