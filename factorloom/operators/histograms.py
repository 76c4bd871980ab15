"""Distributed storage of binned rows for gradient boosting, and the jobs that build their residual histograms.

Bins are immutable, so they are cached and checkpointed once. Residuals live in a second, narrow RDD with the
same partitioner, so a union gives each task its partition of both: first the residuals, then the bin blocks
one at a time. Residuals are only materialised every few trees, as a checkpoint that replaces the previous one.
Between checkpoints, each job applies the pending trees to the rows it aggregates. RDDs of NumPy blocks are used because
hundreds of short jobs read the same rows, and each would otherwise plan a query and convert every row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from factorloom import cluster
from factorloom.operators.binning import BinningSpec
from factorloom.operators.merging import tree_reduce_by_key, make_partitioner
from factorloom.operators.trees import (
    Histograms,
    ResidualUpdate,
    Path,
    HistogramRequest,
    TreeUpdate,
)

ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 10_000
MIN_SHARDS = 2
TREES_PER_CHECKPOINT = 10
BLOCK_ROWS = 1 << 17
# Two features are aggregated in one joint histogram if it has at most this many cells.
MAX_PAIRED_CELLS = 1 << 10
# Integer sums are exact in double precision up to twice this value.
MAX_EXACT_SUM = 2.0**52
LOW_BITS = 30


def compute_shard_count(n_rows: int, available_cores: int) -> int:
    """Return the number of shards for ``n_rows``: at least two, rounded up so no core is idle in the last task wave."""
    n_shards = math.ceil(n_rows / ROWS_PER_TASK)
    if n_shards > available_cores > 0:
        n_shards += -n_shards % available_cores
    return max(n_shards, min(available_cores, n_rows // MIN_ROWS_PER_TASK), MIN_SHARDS)


class BinnedRows(AbstractContextManager):
    """Cached bins and residuals, built from the row chunks in ``pieces`` for the keys in ``binnings``.

    Each key starts with one residual vector (``line``), initialised to its targets.
    Exiting the ``with`` block unpersists the RDDs and deletes their checkpoints.
    """

    def __init__(self, pieces: DataFrame, binnings: Sequence[BinningSpec]):
        self._spark = pieces.sparkSession
        self._binnings = {spec.key_no: spec for spec in binnings}
        # Assign the most expensive shards first to balance the load across tasks.
        specs_by_cost = sorted(
            binnings, key=lambda spec: -spec.n_rows * len(spec.edges) / spec.n_shares
        )
        shard_counts = {spec.key_no: spec.n_shares for spec in specs_by_cost}
        n_rows = sum(spec.n_rows for spec in binnings)
        n_cores = self._spark.sparkContext.defaultParallelism
        n_tasks = compute_shard_count(n_rows, min(sum(shard_counts.values()), n_cores))
        partitioned = pieces.rdd.mapPartitions(
            partial(_key_by_shard, set(shard_counts))
        ).partitionBy(n_tasks, make_partitioner(shard_counts))

        cluster.ensure_checkpoint_dir(self._spark)
        self._bins = partitioned.mapPartitions(
            _build_bin_blocks, preservesPartitioning=True
        )
        self._residuals = partitioned.mapPartitions(
            _build_target_blocks, preservesPartitioning=True
        )
        self._lines: dict[int, list[ResidualUpdate]] = {
            key_no: [(0, ())] for key_no in shard_counts
        }
        self._n_unstored = TREES_PER_CHECKPOINT

    def __enter__(self) -> BinnedRows:
        self._bins.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._bins.count()
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in (self._bins, self._residuals):
            cluster.release_rdd(self._spark, rdd)

    def update(self, lines: Mapping[int, Sequence[ResidualUpdate]]) -> None:
        """Lazily replace each key's residual vectors with the updates in ``lines``. Omitted keys are treated as finished."""
        self._lines = {
            key_no: [
                (self._lines[key_no][source][0], self._lines[key_no][source][1] + trees)
                for source, trees in updates
            ]
            for key_no, updates in lines.items()
        }
        self._n_unstored += 1

    def histograms(
        self, requests: Mapping[int, Sequence[HistogramRequest]]
    ) -> dict[int, Histograms]:
        """Compute the histograms for all keys in one job. Sums are exact integers, so merge order does not affect them."""
        needs_residuals = any(
            line is not None
            for key_requests in requests.values()
            for line, _ in key_requests
        )
        previous_residuals = self._residuals
        params_by_key = {}
        if needs_residuals and self._n_unstored >= TREES_PER_CHECKPOINT:
            self._store_residuals()
        for key_no, key_requests in requests.items():
            lines = {
                line: self._lines[key_no][line]
                for line, _ in key_requests
                if line is not None
            }
            params_by_key[key_no] = (
                self._binnings[key_no].edges.shape[1],
                self._binnings[key_no].n_rows,
                key_requests,
                lines,
            )
        try:
            blocks = (
                self._residuals.union(self._bins) if needs_residuals else self._bins
            )
            shard_counts = {
                key_no: self._binnings[key_no].n_shares for key_no in requests
            }
            histogram_task = cluster.wrap_short_task(
                self._spark, partial(_compute_shard_histograms, params_by_key)
            )
            return tree_reduce_by_key(
                blocks.mapPartitions(histogram_task), shard_counts, _merge_histograms
            )
        finally:
            if previous_residuals is not self._residuals:
                cluster.release_rdd(self._spark, previous_residuals)

    def _store_residuals(self) -> None:
        self._residuals = self._residuals.union(self._bins).mapPartitions(
            partial(_update_residuals, self._lines), True
        )
        self._residuals.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._lines = {
            key_no: [(line, ()) for line in range(len(updates))]
            for key_no, updates in self._lines.items()
        }
        self._n_unstored = 0


def _key_by_shard(wanted: set[int], pieces: Iterable) -> Iterator[tuple]:
    return (
        ((chunk.key_no, chunk.share), (chunk.bins, chunk.targets))
        for chunk in pieces
        if chunk.key_no in wanted
    )


def _group_by_shard(items: Iterable[tuple]) -> Iterable[tuple[tuple[int, int], list]]:
    items_by_shard = defaultdict(list)
    for shard, item in items:
        items_by_shard[shard].append(item)
    return items_by_shard.items()


def _build_bin_blocks(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Build feature-major bin blocks, sorted by target so rows align with the target blocks regardless of arrival order."""
    for shard, chunks in _group_by_shard(pieces):
        bins, targets = (b"".join(column) for column in zip(*chunks))
        order = np.frombuffer(targets, np.int64).argsort()
        rows = np.frombuffer(bins, np.uint8).reshape(len(order), -1)
        yield from (
            ((*shard, block_no), rows.take(indices, axis=0).T.copy())
            for block_no, indices in _split_into_blocks(order)
        )


def _build_target_blocks(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for shard, chunks in _group_by_shard(
        (shard, targets) for shard, (_, targets) in pieces
    ):
        targets = np.sort(np.frombuffer(b"".join(chunks), np.int64))
        yield from (
            ((*shard, block_no), [block])
            for block_no, block in _split_into_blocks(targets)
        )


def _split_into_blocks(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS)))


def _join_bins_and_residuals(
    lines: Mapping[int, Iterable[ResidualUpdate]], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the block ID, feature-major bins and stored source residuals for each block of the keys in ``lines``."""
    residuals_by_block = {}
    for block_id, block in blocks:
        if block_id[0] in lines and isinstance(block, list):
            residuals_by_block[block_id] = {
                source: block[source] for source, _ in lines[block_id[0]]
            }
        elif block_id[0] in lines:
            yield block_id, block, residuals_by_block.pop(block_id, None)


def _take_unchecked(values: Sequence | np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values`` at the indices ``places``, which must be in bounds. Clipping is twice as fast as bounds checking."""
    return np.take(values, places, mode="clip")


def _assign_leaves(
    bins: np.ndarray, tree: TreeUpdate, leaf_values: list[int]
) -> np.ndarray | np.integer:
    """Append the tree's leaf values to ``leaf_values`` and return each row's leaf index in that list."""
    if not isinstance(tree, tuple):
        leaf_values.append(tree)
        return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
    left = _assign_leaves(bins, tree[2], leaf_values)
    right = _assign_leaves(bins, tree[3], leaf_values)
    goes_right = (bins[tree[0]] > tree[1]).view(np.uint8)
    return left + (
        goes_right * (right - left) if left.ndim or right.ndim else goes_right
    )


def _residuals(
    bins: np.ndarray,
    stored_residuals: np.ndarray,
    trees: Iterable[TreeUpdate],
    rows: np.ndarray,
) -> np.ndarray:
    """Return the stored residuals at the indices ``rows``, minus the predictions of ``trees``."""
    residuals = _take_unchecked(stored_residuals, rows)
    for tree in trees:
        leaf_indices = _assign_leaves(bins, tree, leaf_values := [])
        residuals -= _take_unchecked(
            leaf_values,
            _take_unchecked(leaf_indices, rows) if leaf_indices.ndim else leaf_indices,
        )
    return residuals


def _get_node_row_indices(bins: np.ndarray, path: Path) -> np.ndarray:
    in_node = np.ones(bins.shape[1], bool)
    for feature, split_bin, goes_right in path:
        in_node &= (
            bins[feature] > split_bin if goes_right else bins[feature] <= split_bin
        )
    return np.flatnonzero(in_node)


def _update_residuals(
    lines: Mapping[int, Sequence[ResidualUpdate]], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    for block_id, bins, stored_residuals in _join_bins_and_residuals(lines, blocks):
        rows = np.arange(bins.shape[1])
        yield block_id, [
            _residuals(bins, stored_residuals[source], trees, rows)
            for source, trees in lines[block_id[0]]
        ]


def _compute_shard_histograms(
    wanted: Mapping[int, tuple], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    joined = _join_bins_and_residuals(
        {key_no: lines.values() for key_no, (*_, lines) in wanted.items()}, blocks
    )
    for shard, shard_blocks in groupby(joined, key=lambda block: block[0][:2]):
        n_bins, n_rows, requests, lines = wanted[shard[0]]
        histograms = reduce(
            _merge_histograms,
            (
                _compute_block_histograms(bins, n_bins, requests, lines, residuals)
                for _, bins, residuals in shard_blocks
            ),
        )
        sums, counts = (
            hist.cumsum(2).reshape(len(hist), hist.shape[1] * n_bins)
            for hist in histograms
        )
        yield shard, (sums, counts.astype(np.min_scalar_type(n_rows)))


def _compute_block_histograms(
    bins: np.ndarray,
    n_bins: int,
    requests: Sequence[HistogramRequest],
    lines: Mapping[int, ResidualUpdate],
    stored_residuals: Mapping | None,
) -> Histograms:
    """Compute a block's residual sum and row count per request, feature and bin.

    Requests with the same node path share all work except the summation, even across residual vectors.
    """
    node_ids = {
        path: node
        for node, path in enumerate(dict.fromkeys(path for _, path in requests))
    }
    node_rows = [_get_node_row_indices(bins, path) for path in node_ids]
    node_weights = [[] for _ in node_ids]
    for line, (source, trees) in lines.items():
        line_requests = [
            (request_no, node_ids[path])
            for request_no, (request_line, path) in enumerate(requests)
            if request_line == line
        ]
        request_rows = [node_rows[node] for _, node in line_requests]
        residuals = _residuals(
            bins, stored_residuals[source], trees, np.concatenate(request_rows)
        )
        for (request_no, node), node_residuals in zip(
            line_requests, np.split(residuals, np.cumsum(list(map(len, request_rows))))
        ):
            node_weights[node] += [
                (request_no, weights)
                for weights in _split_for_exact_sum(node_residuals)
            ]

    features_per_pass = (
        2
        if n_bins**2 <= min(MAX_PAIRED_CELLS, sum(map(len, node_rows)) / len(node_rows))
        else 1
    )
    n_cells = n_bins**features_per_pass
    n_sum_requests = sum(line is not None for line, _ in requests)
    histograms = np.empty((n_sum_requests + len(node_ids), len(bins), n_bins), np.int64)
    row_indices = np.concatenate(node_rows)
    cell_buffer = np.empty_like(row_indices)
    cells_by_node = np.split(cell_buffer, np.cumsum(list(map(len, node_rows))))
    for first in range(0, len(bins), features_per_pass):
        last = min(first + features_per_pass, len(bins)) - 1
        cell_ids = (
            bins[first]
            if features_per_pass == 1
            else bins[first].astype(np.uint16) * n_bins + bins[last]
        )
        cell_buffer[:] = _take_unchecked(cell_ids, row_indices)
        totals = np.zeros((len(histograms), n_cells), np.int64)
        for node, (cells, request_weights) in enumerate(
            zip(cells_by_node, node_weights)
        ):
            totals[n_sum_requests + node] = np.bincount(cells, None, n_cells)
            for request_no, weights in request_weights:
                totals[request_no] += np.bincount(cells, weights, n_cells).astype(
                    np.int64
                )
        joint_histograms = totals.reshape(len(histograms), -1, n_bins)
        if features_per_pass == 2:
            histograms[:, first] = np.einsum("rab->ra", joint_histograms)
        histograms[:, last] = np.einsum("rab->rb", joint_histograms)
    return (
        histograms[:n_sum_requests],
        histograms[[n_sum_requests + node_ids[path] for _, path in requests]],
    )


def _split_for_exact_sum(residuals: np.ndarray) -> list[np.ndarray]:
    """Split ``residuals`` into additive float arrays that can each be summed over a block without rounding."""
    float_residuals = residuals.astype(float)
    if np.abs(float_residuals).sum() < MAX_EXACT_SUM:
        return [float_residuals]
    low_bits = residuals & ((1 << LOW_BITS) - 1)
    return [low_bits.astype(float), (residuals - low_bits).astype(float)]


def _merge_histograms(left: Histograms, right: Histograms) -> Histograms:
    return left[0] + right[0], left[1] + right[1]
