"""Histogram-based, level-wise training of the gradient-boosted trees of one group key.

This module only uses merged histograms; :mod:`histograms` runs the passes over the rows. Residuals are
quantised to integer multiples of a small unit. Parameter sets whose trees are identical so far share one
residual vector, indexed by ``line``. A node is identified by its residual vector and its path, so parameter
sets also share node histograms for as long as they choose the same splits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# The splits from the root to a node, each as (feature, last bin of the left child, whether the path goes right).
Path = tuple[tuple[int, int, bool], ...]
# The amount a tree subtracts from the residuals: a leaf value, or (feature, last left bin, left update, right update).
TreeUpdate = int | tuple
# A new residual vector, as (index of the source residual vector, tree updates to subtract).
ResidualUpdate = tuple[int, tuple[TreeUpdate, ...]]
# A node to build histograms for. Count-only requests have no residual index and are ordered last.
HistogramRequest = tuple[int | None, Path]
# Residual sums and row counts per request and (feature, bin) cell, cumulative over the bins of each feature.
Histograms = tuple[np.ndarray, np.ndarray]

# Trees store their nodes in level order. The right child is at ``left + 1``, and a leaf's ``left`` is its own index.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("last_bin", "<i4"),
        ("left", "<i8"),
        ("gain", "<f8"),
        ("n_rows", "<i8"),
        ("total", "<i8"),
    ]
)


class TreeParams(NamedTuple):
    """Hyperparameters that determine the next tree, given the binned rows. ``min_gain`` is in squared residual units."""

    max_depth: int
    min_leaf: float
    learning_rate: float
    leaf_penalty: float
    min_gain: float
    tie_tolerance: float
    feature_weights: tuple[float, ...]

    def leaf_value(
        self, total: int | np.ndarray, n_rows: int | np.ndarray
    ) -> float | np.ndarray:
        return self.learning_rate * (total / (n_rows + float(self.leaf_penalty)))


@dataclass(slots=True, eq=False)
class Node:
    line: int
    path: Path
    n_rows: int
    total: int = 0
    sums: np.ndarray | None = None
    counts: np.ndarray | None = None


@dataclass(slots=True, eq=False)
class Split:
    """A node split. Histograms are built for the smaller child only; the sibling's are derived by subtraction."""

    parent: Node
    children: tuple[Node, Node]
    goes_deeper: bool = False

    def by_size(self) -> tuple[Node, Node]:
        left, right = self.children
        return (left, right) if left.n_rows <= right.n_rows else (right, left)


@dataclass(eq=False)
class Ensemble:
    """The completed ``trees`` of one parameter set, plus the ``nodes`` and split ``decisions`` of the tree in progress."""

    setting: TreeParams
    n_trees: int = 0
    trees: list[np.ndarray] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)
    decisions: list[tuple] = field(default_factory=list)

    def steps(self, tree: np.ndarray, node_idx: int = 0) -> TreeUpdate:
        """Return the residual update of the subtree rooted at ``node_idx`` in a completed tree."""
        feature, last_bin, left, _, n_rows, total = tree.item(node_idx)
        if left == node_idx:
            return round(self.setting.leaf_value(total, n_rows))
        return feature, last_bin, self.steps(tree, left), self.steps(tree, left + 1)


class EnsembleTrainer:
    """Trains the ensembles of one group key together. Their current and target tree counts may differ."""

    def __init__(self, ensembles: Sequence[Ensemble], n_bins: int):
        self.growing = [
            ensemble for ensemble in ensembles if len(ensemble.trees) < ensemble.n_trees
        ]
        self._n_bins = n_bins
        self._roots: list[Node] = []
        self._splits: list[Split] = []

    def start(self, n_rows: int, mean: float) -> list[ResidualUpdate]:
        """Initialise the roots and return the updates that subtract ``mean`` and the existing trees from the targets."""
        roots: dict[ResidualUpdate, Node] = {}
        for ensemble in self.growing:
            update = 0, (round(mean), *map(ensemble.steps, ensemble.trees))
            ensemble.nodes = [roots.setdefault(update, Node(len(roots), (), n_rows))]
        self._roots = list(roots.values())
        return list(roots)

    def next_level(self) -> list[HistogramRequest]:
        """Apply the best split to each pending node and return the histogram requests for :meth:`receive`, if any."""
        if self._roots:
            return [(root.line, ()) for root in self._roots]
        pending = [
            (ensemble, node)
            for ensemble in self.growing
            for node in ensemble.nodes[len(ensemble.decisions) :]
        ]
        candidates = [
            (ensemble, node)
            for ensemble, node in pending
            if len(node.path) < ensemble.setting.max_depth
        ]
        splits: dict[tuple[Node, int], Split] = {}
        for (ensemble, node), (cell, gain) in zip(
            candidates, self._best_splits(candidates) if candidates else ()
        ):
            if gain > ensemble.setting.min_gain:
                split = splits.get((node, cell)) or splits.setdefault(
                    (node, cell), self._split(node, cell)
                )
                split.goes_deeper |= len(node.path) + 1 < ensemble.setting.max_depth
                ensemble.decisions.append(
                    (*divmod(cell, self._n_bins), len(ensemble.nodes), gain)
                )
                ensemble.nodes += split.children
            else:
                ensemble.decisions.append(self._leaf(len(ensemble.decisions)))
        self._splits = sorted(splits.values(), key=lambda split: not split.goes_deeper)
        return [
            (split.parent.line if split.goes_deeper else None, split.by_size()[0].path)
            for split in self._splits
        ]

    def receive(self, histograms: Histograms) -> None:
        sums = histograms[0]
        counts = histograms[1].astype(np.int64)
        for i, root in enumerate(self._roots):
            root.sums, root.counts, root.total = sums[i], counts[i], int(sums[i, -1])
        for i, split in enumerate(self._splits):
            smaller, larger = split.by_size()
            smaller.counts, larger.counts = counts[i], split.parent.counts - counts[i]
            if split.goes_deeper:
                smaller.sums, larger.sums = sums[i], split.parent.sums - sums[i]
        self._roots, self._splits = [], []

    def finish_trees(self) -> list[ResidualUpdate]:
        """Finalise each ensemble's current tree and return the residual updates for the next boosting round.

        A leaf subtracts the same value from all its rows, so the next root's histograms need no extra pass.
        """
        roots: dict[ResidualUpdate, Node] = {}
        for ensemble in self.growing:
            ensemble.decisions += map(
                self._leaf, range(len(ensemble.decisions), len(ensemble.nodes))
            )
            nodes = list(zip(ensemble.decisions, ensemble.nodes))
            ensemble.trees.append(
                np.array(
                    [(*decision, node.n_rows, node.total) for decision, node in nodes],
                    NODE_DTYPE,
                )
            )
            leaves = [
                node
                for node_idx, ((_, _, left, _), node) in enumerate(nodes)
                if left == node_idx
            ]
            leaf_values = [
                round(ensemble.setting.leaf_value(leaf.total, leaf.n_rows))
                for leaf in leaves
            ]
            if not any(leaf_values):
                ensemble.trees += ensemble.trees[-1:] * (
                    ensemble.n_trees - len(ensemble.trees)
                )
            if len(ensemble.trees) < ensemble.n_trees:
                root = ensemble.nodes[0]
                update = root.line, (ensemble.steps(ensemble.trees[-1]),)
                if update not in roots:
                    sums = root.sums - sum(
                        value * leaf.counts for leaf, value in zip(leaves, leaf_values)
                    )
                    roots[update] = Node(
                        len(roots), (), root.n_rows, int(sums[-1]), sums, root.counts
                    )
                ensemble.nodes, ensemble.decisions = [roots[update]], []
        self.growing = [
            ensemble
            for ensemble in self.growing
            if len(ensemble.trees) < ensemble.n_trees
        ]
        return list(roots)

    def _leaf(self, node_idx: int) -> tuple:
        return 0, self._n_bins - 1, node_idx, 0.0

    def _split(self, node: Node, cell: int) -> Split:
        feature, last_bin = divmod(cell, self._n_bins)
        n_left = node.counts.item(cell)
        left_total = node.sums.item(cell)
        left = Node(
            node.line, (*node.path, (feature, last_bin, False)), n_left, left_total
        )
        right = Node(
            node.line,
            (*node.path, (feature, last_bin, True)),
            node.n_rows - n_left,
            node.total - left_total,
        )
        return Split(node, (left, right))

    def _best_splits(
        self, candidates: Sequence[tuple[Ensemble, Node]]
    ) -> Iterator[tuple[int, float]]:
        """Return, per node, the first cell whose weighted gain ties with the maximum, and its unweighted gain.

        A node's score is ``sum**2 / (n_rows + penalty)``, and the gain is the children's scores minus the
        parent's. It is computed from the deviation of the left sum to avoid catastrophic cancellation.
        """
        params = [ensemble.setting for ensemble, _ in candidates]
        min_leaf, penalty, tolerance = np.array(
            [(p.min_leaf, p.leaf_penalty, p.tie_tolerance) for p in params]
        ).T
        gains = np.array([node.sums for _, node in candidates], float)
        left = np.array([node.counts for _, node in candidates], float)
        total = gains[:, -1].copy()
        penalised_count = left[:, -1] + 2 * penalty
        right = left[:, -1:] - left
        is_valid_split = np.minimum(left, right) >= np.maximum(min_leaf, 1)[:, None]
        left += penalty[:, None]
        right += penalty[:, None]
        gains -= left * (total / penalised_count)[:, None]
        gains *= gains
        left *= right
        gains /= np.maximum(left, 1, out=left)
        gains -= (
            total**2 * penalty / ((penalised_count - penalty) * penalised_count**2)
        )[:, None]
        gains *= is_valid_split

        weights = np.array([p.feature_weights for p in params])
        weighted_gains = (
            gains
            if (weights == 1).all()
            else gains * weights.repeat(self._n_bins, axis=1)
        )
        best_cells = (
            weighted_gains >= (weighted_gains.max(axis=1) * (1 - tolerance))[:, None]
        ).argmax(axis=1)
        return zip(
            best_cells.tolist(),
            (gains[np.arange(len(best_cells)), best_cells] * penalised_count).tolist(),
        )
