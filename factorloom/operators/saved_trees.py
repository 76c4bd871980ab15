"""Checkpoints for the trees of partial and completed fits, so an interrupted job can resume without retraining."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from factorloom.cluster import collect_bounded, create_literal_table
from factorloom.operators.trees import NODE_DTYPE, Ensemble
from factorloom.sources import sinks

CHECKPOINT_SCHEMA = "ensemble string, first_tree int, trees array<binary>"


class TreeCheckpointStore:
    """Append-only Parquet table in ``folder`` for the trees of ``ensembles``. Disabled if no folder is given.

    Each ensemble's name must be a hash of its training data and hyperparameters. This ensures that
    checkpoints from other data or settings never match, and that duplicate trees are identical.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, ensembles: Mapping[str, Ensemble]
    ):
        self._spark = spark
        self._folder = folder
        self._ensembles = ensembles
        self._n_saved = dict.fromkeys(ensembles, 0)

    def restore(self) -> None:
        """Extend each ensemble with the checkpointed trees that directly follow its current ones, up to ``n_trees``."""
        if not (self._folder and sinks.exists(self._spark, self._folder)):
            return
        names = create_literal_table(
            self._spark, zip(self._ensembles), "ensemble string"
        )
        saved = (
            self._spark.read.schema(CHECKPOINT_SCHEMA)
            .parquet(self._folder)
            .join(names, "ensemble", "left_semi")
        )
        for row in (
            collect_bounded(saved, "saved trees").sort_by("first_tree").to_pylist()
        ):
            ensemble = self._ensembles[row["ensemble"]]
            for tree_index, tree in enumerate(row["trees"], row["first_tree"]):
                if tree_index == len(ensemble.trees) < ensemble.n_trees:
                    ensemble.trees.append(np.frombuffer(tree, NODE_DTYPE))
        self._mark_saved()

    def save(self) -> None:
        """Atomically append the trees trained since the last call as a single file."""
        if not self._folder:
            return
        unsaved = (
            (name, start, self._ensembles[name].trees[start:])
            for name, start in self._n_saved.items()
        )
        rows = [
            (name, start, [tree.tobytes() for tree in trees])
            for name, start, trees in unsaved
            if trees
        ]
        if rows:
            sinks.append_parquet(
                create_literal_table(self._spark, rows, CHECKPOINT_SCHEMA).coalesce(1),
                self._folder,
            )
        self._mark_saved()

    def _mark_saved(self) -> None:
        self._n_saved = {
            name: len(ensemble.trees) for name, ensemble in self._ensembles.items()
        }
