"""Exact average ranks for every element of a vector column, within groups of any size.

Ranking fifty features with window functions takes fifty sorts of the table, or one sort of fifty times
as many rows. Instead, small groups are ranked as a single matrix in one task, and larger groups are split
into row blocks. Each block is dictionary-encoded: it emits its distinct values with their counts, and its
rows keep only indices into those values. The values are ranked per feature and value range, and the ranks
are joined back to the blocks. This step reads the rows once and never persists them. No task processes
more than one block or one range of one feature, and even a heavily skewed value is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.cluster import broadcast_if_small
from factorloom.operators import matrices
from factorloom.operators.matrices import (
    flatten_values,
    keyed_schema,
    map_groups,
    to_list_array,
    to_matrix,
)
from factorloom.operators.ranks import (
    compute_cut_points,
    find_large_groups,
    get_max_group_size,
    compute_range_count,
    compute_range_offsets,
)

MAX_MATRIX_CELLS = 13_000_000
BLOCKS_PER_MATRIX = 4
MAX_RANGE_VALUES = 2_000_000
SAMPLED_ROWS_PER_RANGE = 200
# Data rows set ``places`` (dictionary indices). Value lists, one per block, feature and range, set the other fields.
SPLIT_FIELDS = "places array<int>, pos long, range long, n long, values array<double>, counts array<int>"


def rank_vectors(
    rows: DataFrame,
    by: Sequence[str],
    width: int,
    centred: bool = False,
    largest: int | None = None,
    max_cells: int | None = None,
    max_values: int | None = None,
) -> DataFrame:
    """Replace the ``width`` elements of ``x`` with their ranks in the group, and add the group size as ``group_rows``.

    Ranks ascend from 1 and ties get their average rank; ``centred`` subtracts the mean rank. Null,
    NaN and infinite elements become null and are excluded from the ranking. ``rows`` is scanned more
    than once; passing an upper bound on the group size as ``largest`` saves one scan.
    """
    schema = keyed_schema(
        rows, rows.drop("x").columns, "group_rows long, x array<double>"
    )

    def rank_group(group: pa.Table) -> pa.Table:
        group_with_size = group.append_column(
            "group_rows", pa.array(np.full(group.num_rows, group.num_rows))
        )
        return _with_ranks(group_with_size, centred)

    largest = get_max_group_size(rows, by) if largest is None else largest
    max_rows = max_rows_per_matrix(width, max_cells)
    if largest <= max_rows:
        return map_groups(rows, by, rank_group, schema)

    large_groups = find_large_groups(rows, by, max_rows)
    small_df = rows.join(large_groups, list(by), "left_anti").select(*rows.columns)
    large_df = rows.join(large_groups, list(by)).select(*rows.columns, "group_rows")
    cut_points = _broadcast_feature_cuts(
        large_df, by, largest, max_values or MAX_RANGE_VALUES
    )
    encoded_df = _split_blocks(
        large_df, by, max(max_rows // BLOCKS_PER_MATRIX, 1), cut_points
    )
    ranked_large_df = _join_ranks_to_rows(
        _rank_values(_with_offsets(encoded_df, large_df, by, cut_points), by, centred),
        by,
        schema,
    )
    return map_groups(small_df, by, rank_group, schema).unionByName(ranked_large_df)


def max_rows_per_matrix(width: int, max_cells: int | None = None) -> int:
    """Return the maximum group size that is ranked in a single task."""
    return (max_cells or MAX_MATRIX_CELLS) // width


def centred_ranks(group: pa.Table) -> pa.Table:
    """Replace ``x`` with its centred ranks. Runs inside a task, on a complete group."""
    return _with_ranks(group, centred=True)


def _average_ranks(counts: np.ndarray, n_values: int | None) -> np.ndarray:
    """Compute average ranks from the counts of ascending distinct values, centred if ``n_values`` is given."""
    mean_rank = 0 if n_values is None else (n_values + 1) / 2
    return np.cumsum(counts) - (counts - 1) / 2 - mean_rank


def _with_ranks(rows: pa.Table, centred: bool) -> pa.Table:
    columns = np.ascontiguousarray(to_matrix(rows["x"]).T)
    ranks = np.full(columns.shape, np.nan)
    for pos, column in enumerate(columns):
        is_finite = np.isfinite(column)
        _, inverse, counts = np.unique(
            column[is_finite], return_inverse=True, return_counts=True
        )
        ranks[pos, is_finite] = _average_ranks(
            counts, counts.sum() if centred else None
        )[inverse]
    return rows.drop_columns("x").append_column("x", matrices.to_vectors(ranks.T))


def _broadcast_feature_cuts(
    rows: DataFrame, by: Sequence[str], largest: int, max_values: int
) -> Broadcast:
    """Broadcast cut points per ``(*key, pos)`` for groups in which a single feature is too large for one task."""
    if largest <= max_values:
        return rows.sparkSession.sparkContext.broadcast({})
    sampled_values = (
        rows.where(F.col("group_rows") > max_values)
        .sample(min(SAMPLED_ROWS_PER_RANGE / max_values, 1.0), seed=0)
        .select(*by, "group_rows", F.posexplode("x").alias("pos", "value"))
        .where(F.col("value").isNotNull())
    )
    cut_points = compute_cut_points(
        sampled_values,
        [*by, "pos"],
        "value",
        compute_range_count(largest, max_values),
        max_values,
    )
    return matrices.broadcast_groups(
        cut_points, [*by, "pos"], lambda row: flatten_values(row["cuts"]), "cut points"
    )


def _assign_ranges(cut_points: dict, key: tuple, x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each feature, the range indices of its finite values."""
    return (
        np.searchsorted(cut_points.get((*key, pos), []), column[np.isfinite(column)])
        for pos, column in enumerate(x)
    )


def _align_to_schema(schema: pa.Schema, table: pa.Table) -> list[pa.RecordBatch]:
    """Convert ``table`` to record batches with ``schema``, filling missing columns with nulls."""
    columns = [
        table[f.name] if f.name in table.column_names else pa.nulls(len(table), f.type)
        for f in schema
    ]
    return pa.table(columns, schema=schema).to_batches(matrices.OUTPUT_BATCH_ROWS)


def _split_blocks(
    rows: DataFrame, by: Sequence[str], block_size: int, cut_points: Broadcast
) -> DataFrame:
    """Dictionary-encode each ``block`` as its rows without ``x`` plus lists of distinct values; see ``SPLIT_FIELDS``.

    Partitions are sorted by all columns before being split into blocks. A retried task therefore produces
    the same blocks regardless of input order, and long runs of duplicate rows are still split across blocks.
    """
    block_id = F.expr(f"monotonically_increasing_id() div {block_size}")
    blocks_df = rows.sortWithinPartitions(*by, *rows.drop(*by).columns).withColumn(
        "block", block_id
    )
    schema = keyed_schema(blocks_df, blocks_df.drop("x").columns, SPLIT_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def encode_block(block: pa.Table) -> matrices.Batches:
        x = np.ascontiguousarray(to_matrix(block["x"]).T)
        value_counts = []
        indices = np.full(x.shape, -1, np.int32)
        for column_indices, column, is_finite in zip(indices, x, np.isfinite(x)):
            values, column_indices[is_finite], counts = np.unique(
                column[is_finite], return_inverse=True, return_counts=True
            )
            value_counts.append((values, counts))
        yield from _align_to_schema(
            arrow_schema, block.append_column("places", matrices.to_vectors(indices.T))
        )

        values, counts = zip(*value_counts)
        range_ids = np.concatenate(
            list(
                _assign_ranges(
                    cut_points.value,
                    tuple(block[name][0].as_py() for name in by),
                    values,
                )
            )
        )
        pos = np.repeat(np.arange(len(x)), list(map(len, values)))
        counts = np.concatenate(counts)
        starts = np.flatnonzero(
            np.diff(pos, prepend=-1) | np.diff(range_ids, prepend=-1)
        )
        list_offsets = np.r_[starts, len(counts)]
        list_columns = {
            "values": to_list_array(np.concatenate(values), list_offsets),
            "counts": to_list_array(np.int32(counts), list_offsets),
        }
        range_columns = {
            "pos": pos[starts],
            "range": range_ids[starts],
            "n": np.add.reduceat(counts, starts),
        }
        yield from _align_to_schema(
            arrow_schema,
            matrices.keyed_table(
                block.select([*by, "block"]), **range_columns, **list_columns
            ),
        )

    def encode_partition(batches: matrices.Batches) -> matrices.Batches:
        for chunks in matrices.iter_sorted_groups(batches, [*by, "block"]):
            yield from encode_block(pa.concat_tables(chunks))

    return matrices.map_batches(blocks_df, encode_partition, schema)


def _with_offsets(
    split: DataFrame, rows: DataFrame, by: Sequence[str], cut_points: Broadcast
) -> DataFrame:
    """Add each range's rank offset ``rows_below`` and its feature's ``n_values``, or 0 and null without cut points."""
    if not cut_points.value:
        return split.withColumns(
            {"rows_below": F.lit(0), "n_values": F.lit(None).cast("long")}
        )

    def count_by_range(batches: matrices.Batches) -> matrices.Batches:
        for key, keys, x in matrices.group_matrices(batches, by):
            ranges, sizes = zip(
                *(
                    np.unique(range_ids, return_counts=True)
                    for range_ids in _assign_ranges(cut_points.value, key, x.T)
                )
            )
            pos = np.repeat(np.arange(len(ranges)), list(map(len, ranges)))
            range_counts = matrices.keyed_table(
                keys, pos=pos, range=np.concatenate(ranges), n=np.concatenate(sizes)
            )
            yield from range_counts.to_batches()

    partial_counts = matrices.map_batches(
        rows.select(*by, "x"),
        count_by_range,
        keyed_schema(rows, by, "pos long, range long, n long"),
    )
    totals = partial_counts.groupBy(*by, "pos", "range").agg(F.sum("n").alias("n"))
    offsets = (
        compute_range_offsets(totals, [*by, "pos"])
        .drop("range_rows")
        .withColumnRenamed("group_rows", "n_values")
    )
    return split.join(broadcast_if_small(offsets), [*by, "pos", "range"], "left")


def _rank_values(split: DataFrame, by: Sequence[str], centred: bool) -> DataFrame:
    """Replace each list's ``values`` with their ranks in the whole group. Data rows pass through, grouped by block."""
    output_columns = split.drop("n", "counts", "rows_below", "n_values").columns

    def rank_range(value_lists: pa.Table) -> pa.Table:
        if value_lists["pos"].null_count:
            return value_lists.select(output_columns)
        _, inverse = np.unique(
            flatten_values(value_lists["values"]), return_inverse=True
        )
        counts = np.bincount(inverse, flatten_values(value_lists["counts"]))
        n_values = value_lists["n_values"][0].as_py() or counts.sum()
        ranks = value_lists["rows_below"][0].as_py() + _average_ranks(
            counts, n_values if centred else None
        )
        list_offsets = np.r_[
            0, np.cumsum(pc.list_value_length(value_lists["values"]).to_numpy())
        ]
        return (
            value_lists.drop_columns("values")
            .append_column("values", to_list_array(ranks[inverse], list_offsets))
            .select(output_columns)
        )

    keyed_df = split.withColumn("range", F.coalesce("range", "block"))
    schema = StructType([keyed_df.schema[name] for name in output_columns]).toNullable()
    return map_groups(keyed_df, [*by, "pos", "range"], rank_range, schema)


def _join_ranks_to_rows(
    ranked_df: DataFrame, by: Sequence[str], schema: StructType
) -> DataFrame:
    """Rebuild ``x`` for each block's rows by looking up the ranks of the block's distinct values."""

    def rank_block(block: pa.Table) -> pa.Table:
        rows = block.filter(block["pos"].is_null())
        rank_lists = block.filter(block["pos"].is_valid()).sort_by(
            [("pos", "ascending"), ("range", "ascending")]
        )
        indices = to_matrix(rows["places"])
        lengths = pc.list_value_length(rank_lists["values"]).to_numpy()
        feature_offsets = np.r_[0, lengths.cumsum()][
            rank_lists["pos"].to_numpy().searchsorted(np.arange(indices.shape[1]))
        ]
        ranks = np.append(flatten_values(rank_lists["values"]), np.nan)[
            np.where(indices < 0, -1, feature_offsets + indices)
        ]
        return rows.append_column("x", matrices.to_vectors(ranks)).select(schema.names)

    return map_groups(ranked_df, [*by, "block"], rank_block, schema)
