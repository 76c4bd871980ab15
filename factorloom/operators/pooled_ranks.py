"""Moments of exact ranks in large, overlapping groups, for Spearman's correlation.

Rows are read once, however many groups use them, and stored in dictionary-encoded blocks: each feature's
distinct values plus a compressed index per row. Only the dictionaries are replicated for every group,
preprocessed, and ranked per feature and value range. Each block then looks up its ranks and sums their
products, so ranked rows are never shuffled. No task holds more than a few blocks or one range in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint, broadcast_if_small
from factorloom.operators import matrices
from factorloom.operators.matrices import (
    Batches,
    Groups,
    LazyVectors,
    flatten_values,
    keyed_schema,
    to_list_array,
)
from factorloom.operators.moments import matrix_moments
from factorloom.operators.ranks import compute_range_offsets

# Limit the block size so that a dictionary index fits in two bytes.
BLOCK_ROWS = 1 << 16
MAX_WAITING_BYTES = 128 << 20
VALUES_PER_RANGE = 500_000
INDEX_CODEC = "zstd"
BLOCK_FIELDS = (
    "part int, block long, n_rows long, places binary, values array<array<double>>, counts array<array<int>>, "
    "targets binary, y double"
)


def build_encoded_blocks(rows: DataFrame, tallies_only: bool = False) -> DataFrame:
    """Encode rows with ``part``, ``y`` and ``x`` as ``BLOCK_FIELDS``. A block's ``y`` is its largest-magnitude target.

    Checkpoint scans do not prune columns, so ``tallies_only`` drops ``places`` and ``targets`` before checkpointing.
    """
    blocks = matrices.map_batches(
        rows.select("part", "y", "x"), _encode_blocks, BLOCK_FIELDS
    )
    return checkpoint(blocks.drop("places", "targets") if tallies_only else blocks)


def unpack_indices(places: bytes, width: int, n_rows: int) -> np.ndarray:
    """Decompress a block's indices into each feature's ``values``, as a ``(width, n_rows)`` array."""
    low_bytes, high_bytes = np.frombuffer(
        pa.decompress(places, 2 * width * n_rows, INDEX_CODEC), "u1"
    ).reshape(2, width, -1)
    return high_bytes.astype(np.uint16) << 8 | low_bytes


def compute_rank_moments(
    blocks: DataFrame, value_counts: LazyVectors, by: Sequence[str], width: int
) -> DataFrame:
    """Compute per-key :class:`moments.Moments` of the average ranks of the ``width`` preprocessed elements of ``x``.

    ``value_counts`` must contain each ``block`` once for every key it belongs to, with each of its ``values``
    replaced by the finite number to rank.
    """
    segments = _split_by_range(
        value_counts, by, _broadcast_range_bounds(value_counts, by)
    )
    range_counts = segments.groupBy(*by, "pos", "range").agg(F.sum("n").alias("n"))
    offsets = broadcast_if_small(
        compute_range_offsets(range_counts, [*by, "pos"]).select(
            *by, "pos", "range", "rows_below"
        )
    )
    rank_deltas = _compute_rank_deltas(
        segments.join(offsets, [*by, "pos", "range"]), by
    )
    combined = rank_deltas.unionByName(
        blocks.select("block", "n_rows", "places"), allowMissingColumns=True
    )

    def decode_rank_matrices(batches: Batches) -> Groups:
        for block in map(
            pa.concat_tables, matrices.iter_sorted_groups(batches, ["block"])
        ):
            (encoded,) = block.select(["n_rows", "places"]).drop_null().to_pylist()
            indices = unpack_indices(encoded["places"], width, encoded["n_rows"])
            block = block.filter(block["pos"].is_valid()).sort_by(
                [("pos", "ascending"), ("start", "ascending")]
            )
            for key, row_indices in matrices.group_row_indices(block, by):
                group = block.take(row_indices)
                starts = _list_offsets(group["steps"])[:-1]
                ranks = _segmented_cumsum(flatten_values(group["steps"]), starts) / 2
                feature_ranks = np.split(
                    ranks, starts[_run_starts(group["pos"].to_numpy())[1:]]
                )
                yield key, group.select(by), np.array(
                    list(map(np.take, feature_ranks, indices))
                ).T

    return matrix_moments(
        combined.repartition("block").sortWithinPartitions("block"),
        by,
        decode_rank_matrices,
    )


def _buffer_by_part(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Buffer rows by ``part`` as transposed matrices (features, then target), flushing the largest buffer when full."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for (part,), other_columns, x in matrices.group_matrices(batches, ["part"]):
        transposed = np.empty((x.shape[1] + 1, len(x)))
        transposed[:-1], transposed[-1] = x.T, other_columns["y"].to_numpy()
        buffers[part].append(transposed)
        buffered_bytes[part] += transposed.nbytes
        while buffered_bytes.total() > MAX_WAITING_BYTES:
            largest_part = max(buffered_bytes, key=buffered_bytes.get)
            del buffered_bytes[largest_part]
            yield largest_part, np.hstack(buffers.pop(largest_part))
    yield from ((part, np.hstack(buffers.pop(part))) for part in buffered_bytes)


def _factorize(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column as ``(indices, sorted distinct values)``. Missing values become infinity.

    Values are first deduplicated by bit pattern, so only the distinct ones need to be cleaned and sorted.
    """
    encoded = pa.array(column.view(np.int64)).dictionary_encode()
    raw_values = encoded.dictionary.to_numpy().view(float)
    values, inverse = np.unique(
        np.where(np.isfinite(raw_values), raw_values + 0.0, np.inf), return_inverse=True
    )
    return (
        inverse.astype(np.uint16).take(encoded.indices.to_numpy(), mode="clip"),
        values,
    )


def _encode_blocks(batches: Batches) -> Batches:
    """Yield one ``BLOCK_FIELDS`` row per block. Low and high index bytes are stored separately to compress better."""
    blocks = (
        (part, transposed[:, start : start + BLOCK_ROWS])
        for part, transposed in _buffer_by_part(batches)
        for start in range(0, transposed.shape[1], BLOCK_ROWS)
    )
    for block_id, (part, (*columns, y)) in enumerate(
        blocks, TaskContext.get().partitionId() << 32
    ):
        indices, values = zip(*map(_factorize, columns))
        counts = np.concatenate(list(map(np.bincount, indices)))
        offsets = np.cumsum([0, *map(len, values)])
        indices = np.array(indices)
        byte_planes = np.array(
            [indices.astype(np.uint8), (indices >> 8).astype(np.uint8)]
        )
        outer_offsets = pa.array([0, len(columns)], pa.int32())
        yield pa.record_batch(
            {
                "part": pa.array([part], pa.int32()),
                "block": [block_id],
                "n_rows": [len(y)],
                "places": [
                    pa.compress(byte_planes.tobytes(), INDEX_CODEC, asbytes=True)
                ],
                "values": pa.ListArray.from_arrays(
                    outer_offsets, to_list_array(np.concatenate(values), offsets)
                ),
                "counts": pa.ListArray.from_arrays(
                    outer_offsets, to_list_array(counts.astype(np.int32), offsets)
                ),
                "targets": [y.tobytes()],
                "y": [y[np.abs(y).argmax()]],
            }
        )


def _broadcast_range_bounds(value_counts: LazyVectors, by: Sequence[str]) -> Broadcast:
    """Broadcast one in ``VALUES_PER_RANGE`` values as bounds per ``(*key, pos)``. Sampling affects only load balance."""

    def sample_bounds(groups: Groups) -> Batches:
        for _, keys, features in groups:
            starts = np.random.default_rng(keys["block"][0].as_py()).integers(
                VALUES_PER_RANGE, size=len(features)
            )
            samples = [
                values[start::VALUES_PER_RANGE]
                for start, (values, _) in zip(starts, features)
            ]
            pos = np.arange(len(features), dtype=np.int32).repeat(
                list(map(len, samples))
            )
            yield from matrices.keyed_table(
                keys.select(by), pos=pos, value=np.concatenate(samples)
            ).to_batches()

    bounds = value_counts.map(
        sample_bounds, keyed_schema(value_counts, by, "pos int, value double")
    )
    return matrices.broadcast_groups(
        bounds, [*by, "pos"], lambda group: np.unique(group["value"]), "cut points"
    )


def _split_by_range(
    value_counts: LazyVectors, by: Sequence[str], range_bounds: Broadcast
) -> DataFrame:
    """Split each dictionary into segments, ordered by ``start``, that lie in one ``range`` and represent ``n`` rows."""

    def split_segments(groups: Groups) -> Batches:
        for key, keys, features in groups:
            values, counts = map(np.concatenate, zip(*features))
            feature_ranges = [
                np.searchsorted(range_bounds.value.get((*key, pos), []), dictionary)
                for pos, (dictionary, _) in enumerate(features)
            ]
            feature_offsets = np.cumsum([0, *map(len, feature_ranges)])
            range_ids = np.concatenate(feature_ranges)
            starts = np.union1d(feature_offsets[:-1], _run_starts(range_ids))
            pos, segment_offsets = (
                feature_offsets.searchsorted(starts, "right") - 1,
                np.r_[starts, len(values)],
            )
            metadata = {
                "start": starts - feature_offsets[pos],
                "range": range_ids[starts],
                "n": np.add.reduceat(counts, starts),
            }
            list_columns = {
                "values": to_list_array(values, segment_offsets),
                "counts": to_list_array(counts, segment_offsets),
            }
            yield from matrices.keyed_table(
                keys, pos=pos.astype(np.int32), **metadata, **list_columns
            ).to_batches()

    fields_ddl = "pos int, start long, range long, n long, values array<double>, counts array<int>"
    return value_counts.map(
        split_segments, keyed_schema(value_counts, [*by, "block"], fields_ddl)
    )


def _compute_rank_deltas(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Delta-encode each segment's doubled ranks as ``steps``. The deltas are small integers, which compress well."""
    keys = [*by, "pos", "block", "start"]

    def rank_range(group: pa.Table) -> pa.Table:
        _, inverse = np.unique(flatten_values(group["values"]), return_inverse=True)
        counts = np.bincount(inverse, flatten_values(group["counts"])).astype(np.int64)
        offsets = _list_offsets(group["values"])
        doubled_ranks = (
            2 * (group["rows_below"][0].as_py() + counts.cumsum()) - counts + 1
        )[inverse]
        deltas = np.diff(doubled_ranks, prepend=0)
        deltas[offsets[:-1]] = doubled_ranks[offsets[:-1]]
        return group.select(keys).append_column("steps", to_list_array(deltas, offsets))

    return matrices.map_groups(
        segments,
        [*by, "pos", "range"],
        rank_range,
        keyed_schema(segments, keys, "steps array<long>"),
    )


def _segmented_cumsum(deltas: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each index in ``starts``."""
    sums = deltas.cumsum()
    return sums - (sums - deltas)[starts].repeat(np.diff(starts, append=len(deltas)))


def _list_offsets(list_array: pa.ChunkedArray) -> np.ndarray:
    return np.r_[0, pc.list_value_length(list_array).to_numpy().cumsum()]


def _run_starts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ids, prepend=-1))
