"""Tests for boosting checkpoints, aggregation, work sharing, and recovery from interruption or executor loss."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

from factorloom import cluster
from factorloom.operators import boosting, histograms, merging
from factorloom.operators.boosting import Boosting, FitSpec
from factorloom.operators.histograms import BinnedRows
from tests.helpers import to_spark
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel

SETTINGS = Boosting(6, 0.3, (1, 2), (1.0, 150.0))


@pytest.fixture(scope="module")
def rows(spark):
    panel = make_synthetic_panel(10)
    return cluster.checkpoint(
        to_spark(spark, {"y": panel[TARGET], "x": panel[SYNTHETIC_FEATURES].to_numpy()})
    )


@pytest.fixture(scope="module")
def undisturbed(rows):
    return boosting.fit(rows, [], SETTINGS).collect()


@pytest.fixture
def after_each_pass(monkeypatch):
    """Register a callback that receives the BinnedRows instance and its requests after each histogram pass."""
    original_histograms = BinnedRows.histograms

    def register_callback(callback):
        def histograms_spy(self, requests):
            result = original_histograms(self, requests)
            callback(self, requests)
            return result

        monkeypatch.setattr(BinnedRows, "histograms", histograms_spy)

    return register_callback


def test_tree_reduce_respects_fan_in_limit(spark, monkeypatch):
    def add(left, right):
        task = TaskContext.get()
        return left[0] + right[0], left[1] + right[1] + Counter(
            [(task.stageId(), task.partitionId())] if task else []
        )

    monkeypatch.setattr(merging, "FAN_IN", 4)
    partials_rdd = spark.sparkContext.parallelize(
        [((0, shard), (shard, Counter())) for shard in range(100)], 4
    )
    total, merge_counts = merging.tree_reduce_by_key(partials_rdd, {0: 100}, add)[0]
    reducer_merge_counts = [
        count
        for (stage, _), count in merge_counts.items()
        if stage > min(merge_counts)[0]
    ]
    assert total == sum(range(100)) and max(reducer_merge_counts) == 3


def test_sharding_and_cache_loss_do_not_change_models(
    spark, rows, undisturbed, monkeypatch, after_each_pass
):
    def evict_cached_rdds(*_):
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                rdd_id, True
            )

    monkeypatch.setattr(merging, "FAN_IN", 2)
    monkeypatch.setattr(histograms, "ROWS_PER_TASK", 170)
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 2)
    after_each_pass(evict_cached_rdds)
    assert boosting.fit(rows, [], SETTINGS).collect() == undisturbed


def test_bins_are_checkpointed_once_and_disk_usage_is_bounded(
    spark, rows, monkeypatch, after_each_pass
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_paths = set(checkpoint_dir.iterdir())
    snapshots = []
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 2)
    after_each_pass(
        lambda *_: snapshots.append(set(checkpoint_dir.iterdir()) - initial_paths)
    )
    boosting.fit(rows, [], SETTINGS)
    assert {len(checkpoints) for checkpoints in snapshots} == {2}
    assert (
        len(set.intersection(*snapshots)) == 1
        and len(set.union(*snapshots)) == 1 + SETTINGS.n_trees // 2
    )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_resumed_fit_matches_uninterrupted_fit(
    rows, undisturbed, tmp_path, monkeypatch, after_each_pass
):
    passes, trees_dir = [], str(tmp_path / "trees")

    def interrupt_during_fifth_tree(_, requests):
        passes.append(requests)
        if len(passes) == 10:
            raise InterruptedError("made-up stop")

    monkeypatch.setattr(boosting, "TREES_PER_SAVE", 2)
    after_each_pass(interrupt_during_fifth_tree)
    with pytest.raises(InterruptedError):
        boosting.fit(rows, [], SETTINGS, trees_dir=trees_dir)
    assert (
        boosting.fit(rows.repartition(5), [], SETTINGS, trees_dir=trees_dir).collect()
        == undisturbed
    )
    assert len(passes) == 10 + 1 + 2 * 2

    reversed_df = rows.selectExpr("y", "reverse(x) AS x")
    boosting.fit(reversed_df, [], replace(SETTINGS, n_trees=1), trees_dir=trees_dir)
    assert len(passes) == 15 + 1 + 2


def test_configs_share_histograms_until_splits_diverge(rows, after_each_pass):
    request_counts = []
    after_each_pass(lambda _, requests: request_counts.append(len(requests[0])))
    models = (
        boosting.fit(rows, [], Boosting(2, 0.3, (1, 2), (1.0, 2.0, 3.0)))
        .drop("slot")
        .collect()
    )
    assert models[0] == models[2] != models[3] == models[5]
    # All six configs share the first tree's root and top split. The second tree has one root per depth setting.
    assert request_counts == [1, 1, 2, 2, 2]


def test_fit_all_shares_passes_and_deduplicates_binned_inputs(
    rows, undisturbed, after_each_pass
):
    key_counts = []
    after_each_pass(lambda _, requests: key_counts.append(len(requests)))
    scaled_df, sliced_df = (
        rows.selectExpr("y", f"{x} AS x")
        for x in ("transform(x, v -> 4 * v)", "slice(x, 4, 3)")
    )
    specs = [
        FitSpec(rows, [], SETTINGS),
        FitSpec(scaled_df, [], replace(SETTINGS, n_trees=3)),
        FitSpec(sliced_df, [], SETTINGS),
    ]
    full_models, short_models, _ = (
        models.collect() for models in boosting.fit_all(specs)
    )
    assert full_models == undisturbed and key_counts == [2] * (1 + 6 * 2)
    for full_model, short_model in zip(full_models, short_models, strict=True):
        assert short_model.value == full_model.value[: full_model.roots[4]]
        assert short_model.threshold == list(
            4 * np.array(full_model.threshold[: full_model.roots[4]])
        )
