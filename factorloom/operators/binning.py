"""Bin features and split the binned rows into shards that fit in a task's memory."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import collect_bounded
from factorloom.operators import matrices
from factorloom.operators.matrices import VectorMap, LazyVectors, unchanged
from factorloom.operators.quantiles import compute_cut_matrices

DEFAULT_BINS = 32
MAX_BINS = 256
RESIDUAL_BITS = 44
# Each input partition writes to at most this many shards per key, so chunks do not shrink as the table grows.
SHARDS_PER_PARTITION = 64
CHUNK_FIELDS = "key_no bigint, share bigint, checksum bigint, total bigint, bins binary, targets binary"


@dataclass(frozen=True)
class BinningSpec:
    """Storage layout for one key's rows. ``edges`` holds each feature's upper bin edges, ending in infinity."""

    key_no: int
    n_rows: int
    n_shares: int
    largest_target: float
    edges: np.ndarray

    @property
    def unit(self) -> float:
        """The fixed-point unit for residuals: a small power of two that still lets all rows be summed in 64 bits."""
        return math.ldexp(
            1,
            math.frexp(self.largest_target)[1]
            - min(RESIDUAL_BITS, 60 - self.n_rows.bit_length()),
        )


def bin_edges(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    inputs: VectorMap = unchanged,
    n_bins: int = DEFAULT_BINS,
) -> dict[tuple, np.ndarray]:
    """Return bin edges per key, one row per feature: its minimum, roughly evenly spaced order statistics, then infinity."""
    ranks = [f"{i} * n_values div {n_bins - 1}" for i in range(n_bins - 1)]
    return {
        key: _append_inf_edge(cuts)
        for key, cuts in compute_cut_matrices(
            rows, by, ranks, inputs, slack=0.5 / n_bins
        ).items()
    }


def midway_edges(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    inputs: VectorMap = unchanged,
    n_bins: int = DEFAULT_BINS,
) -> dict[tuple, np.ndarray]:
    """Like :func:`bin_edges`, but place each edge just below the midpoint of an exact quantile and the next larger value.

    This takes a few extra passes, but maximises the margin on both sides of a split for unseen rows.
    """
    ranks = [f"({i} * n_values - 1) div {n_bins}" for i in range(1, n_bins)]
    quantiles = compute_cut_matrices(rows, by, ranks, inputs)
    broadcast_quantiles = rows.sparkSession.sparkContext.broadcast(quantiles)

    def find_next_larger(groups: matrices.Groups) -> matrices.Batches:
        for key, other_columns, x in groups:
            if key in broadcast_quantiles.value:
                keys = other_columns.select(list(by))
                columns = zip(
                    _append_inf_edge(np.sort(inputs(key, x).T)),
                    broadcast_quantiles.value[key],
                )
                next_values = np.concatenate(
                    [
                        values[values.searchsorted(cuts, "right")]
                        for values, cuts in columns
                    ]
                )
                yield from matrices.keyed_table(
                    keys, cell=np.arange(len(next_values)), above=next_values
                ).to_batches()

    schema = matrices.keyed_schema(rows, by, "cell bigint, above double")
    next_values_df = (
        LazyVectors.of(rows, by)
        .map(find_next_larger, schema)
        .groupBy(*by, "cell")
        .min("above")
    )
    sorted_by_cell = F.sort_array(F.collect_list(F.struct("cell", "min(above)")))[
        "min(above)"
    ].alias("above")
    collected = collect_bounded(
        next_values_df.groupBy(*by).agg(sorted_by_cell), "bin edges"
    )
    next_values = {
        key: matrices.flatten_values(collected["above"].take(indices))
        for key, indices in matrices.group_row_indices(collected, by)
    }
    midpoints = {
        key: cuts / 2 + next_values[key].reshape(cuts.shape) / 2
        for key, cuts in quantiles.items()
    }
    return {
        key: _append_inf_edge(np.nextafter(cuts, -np.inf))
        for key, cuts in midpoints.items()
    }


def build_binned_chunks(
    rows: DataFrame | LazyVectors,
    by: Sequence[str],
    inputs: VectorMap,
    binnings: Mapping[tuple, BinningSpec],
) -> DataFrame:
    """Bin rows into ``CHUNK_FIELDS`` chunks, each holding rows of one shard with their target sum and checksum.

    A row's shard (``share``) is derived from its content hash, salted with its partition ID. A retried task
    therefore assigns the same shards regardless of row order, while duplicate rows still spread across shards.
    """
    specs = {
        key: (spec.key_no, spec.n_shares, spec.edges, spec.unit)
        for key, spec in binnings.items()
    }
    broadcast_specs = rows.sparkSession.sparkContext.broadcast(specs)

    def bin_and_shard(groups: matrices.Groups) -> matrices.Batches:
        salt = int(hash_array(np.array([TaskContext.get().partitionId()]))[0])
        for key, other_columns, x in groups:
            if key in broadcast_specs.value:
                key_no, n_shards, edges, unit = broadcast_specs.value[key]
                columns = map(np.searchsorted, edges, inputs(key, x).T)
                bins = np.array(
                    [column.astype(np.uint8) for column in columns]
                ).T.copy()
                targets = np.rint(other_columns["y"].to_numpy() / unit).astype(np.int64)
                hashes = hash_array(
                    bins @ hash_array(np.arange(1, len(edges) + 1))
                    + targets.view(np.uint64)
                )
                shard_ids = (
                    salt % n_shards + hashes % min(n_shards, SHARDS_PER_PARTITION)
                ).astype(np.int64) % n_shards
                indices_by_shard = {
                    shard_id: np.flatnonzero(shard_ids == shard_id)
                    for shard_id in np.unique(shard_ids)
                }
                yield pa.record_batch(
                    {
                        "key_no": [key_no] * len(indices_by_shard),
                        "share": list(indices_by_shard),
                        "checksum": [
                            hashes[indices].view(np.int64).sum()
                            for indices in indices_by_shard.values()
                        ],
                        "total": [
                            targets[indices].sum()
                            for indices in indices_by_shard.values()
                        ],
                        "bins": [
                            bins[indices].tobytes()
                            for indices in indices_by_shard.values()
                        ],
                        "targets": [
                            targets[indices].tobytes()
                            for indices in indices_by_shard.values()
                        ],
                    }
                )

    return LazyVectors.of(rows, by, "y").map(bin_and_shard, CHUNK_FIELDS)


def _append_inf_edge(edges: np.ndarray) -> np.ndarray:
    return np.pad(edges, ((0, 0), (0, 1)), constant_values=np.inf)
