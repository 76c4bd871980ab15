"""Test that boosting histogram sums are exact and that residuals are rewritten only at checkpoints."""

import numpy as np
import pytest

from factorloom.operators import boosting, histograms
from factorloom.operators.boosting import Boosting
from factorloom.operators.histograms import BinnedRows
from tests.helpers import to_spark
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel


@pytest.mark.parametrize(
    "n_rows, n_bins, bits",
    [(9000, 32, 20), (9000, 32, 48), (9000, 256, 48), (3, 32, 44)],
)
def test_sums_are_exact_for_feature_pairs_and_large_residuals(n_rows, n_bins, bits):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (5, n_rows), np.uint8)
    base_residuals = rng.integers(-(2**19), 2**bits, (2, n_rows))
    left_node = ((1, 20, False),)
    empty_node = ((0, n_bins - 1, True),)
    requests = [(0, left_node), (1, left_node), (1, ()), (None, empty_node)]
    lineages = {0: (1, ()), 1: (0, (7, (4, 9, -3, 5)))}
    sums, counts = histograms._compute_block_histograms(
        bins, n_bins, requests, lineages, dict(enumerate(base_residuals))
    )

    residuals = {
        0: base_residuals[1],
        1: base_residuals[0] - 7 - np.where(bins[4] > 9, 5, -3),
    }
    node_masks = {left_node: bins[1] <= 20, (): True, empty_node: False}
    bin_masks = [
        (bins[:, None] == np.arange(n_bins)[:, None]) & node_masks[path]
        for _, path in requests
    ]
    assert counts.tolist() == [mask.sum(axis=2).tolist() for mask in bin_masks]
    assert sums.tolist() == [
        (mask @ residuals[lineage]).tolist()
        for mask, (lineage, _) in zip(bin_masks, requests[:3])
    ]


def test_residuals_are_rewritten_only_at_checkpoints(spark, monkeypatch):
    panel = make_synthetic_panel(10)
    config = Boosting(5, 0.3, (2,), (1.0,))
    original_histograms = BinnedRows.histograms
    rdd_ids = set()
    df = to_spark(
        spark, {"y": panel[TARGET], "x": panel[SYNTHETIC_FEATURES].to_numpy()}
    )

    def histograms_spy(self, requests):
        result = original_histograms(self, requests)
        rdd_ids.add(self._residuals.id())
        return result

    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 1)
    expected = boosting.fit(df, [], config).collect()
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 100)
    monkeypatch.setattr(BinnedRows, "histograms", histograms_spy)
    assert boosting.fit(df, [], config).collect() == expected and len(rdd_ids) == 2


def test_shard_count_rounds_up_to_multiple_of_parallelism():
    assert histograms.compute_shard_count(9 * histograms.ROWS_PER_TASK, 8) == 16
