"""Conversion between ``array<double>`` columns and NumPy matrices inside Spark tasks.

Operations that are quadratic in the number of features, or that sort every feature, are far cheaper
when vectorised over a block of rows. Tasks process one bounded block at a time, while Spark handles
the keys, joins and shuffles.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from threading import Event, Lock, Thread
from types import SimpleNamespace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from factorloom.cluster import collect_bounded

Batches = Iterable[pa.RecordBatch]
# One (values, row counts) pair per feature for a block of rows, used by per-feature operations.
ValueCounts = list[tuple[np.ndarray, np.ndarray]]
# Chunks of rows that share a key, as (key, non-vector columns, vectors as a matrix or as value counts).
Groups = Iterable[tuple[tuple, pa.Table, np.ndarray | ValueCounts]]
VectorMap = Callable[[tuple, np.ndarray], np.ndarray]

BLOCK_BYTES = 32 << 20
OUTPUT_BATCH_ROWS = 10_000
STALL_SECONDS = 1.0


@dataclass(frozen=True)
class LazyVectors:
    """Keyed rows that are materialised only inside tasks, by applying ``read`` to the batches of ``frame``.

    Each ``outline`` row summarises ``n_rows`` rows: their keys and, if they have targets, the largest-magnitude ``y``.
    """

    frame: DataFrame
    read: Callable[[Batches], Groups]
    outline: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame | LazyVectors, by: Sequence[str], *other_columns: str
    ) -> LazyVectors:
        if isinstance(rows, cls):
            return rows
        return cls(
            rows.select(*by, *other_columns, "x"),
            partial(group_matrices, by=by),
            rows.withColumn("n_rows", F.lit(1)),
        )

    @property
    def sparkSession(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def schema(self) -> StructType:
        return self.outline.schema

    def then(self, step: Callable[[Groups], Iterable]) -> LazyVectors:
        read = self.read
        return replace(self, read=lambda batches: step(read(batches)))

    def map(
        self, transform: Callable[[Groups], Batches], schema: StructType | str
    ) -> DataFrame:
        return map_batches(self.frame, self.then(transform).read, schema)


def replicate_rows[R: (DataFrame, LazyVectors)](
    rows: R, name: str, values: list[str]
) -> R:
    """Replicate ``rows`` once per entry of ``values``, appending that entry as the last key column, ``name``."""
    if not isinstance(rows, LazyVectors):
        return rows.withColumn(name, F.explode(F.lit(values)))

    def replicate_groups(groups: Groups) -> Groups:
        for key, other_columns, x in groups:
            yield from (
                (
                    (*key, value),
                    other_columns.append_column(name, pa.repeat(value, len(x))),
                    x,
                )
                for value in values
            )

    return replace(
        rows.then(replicate_groups), outline=replicate_rows(rows.outline, name, values)
    )


def append_target[R: (DataFrame, LazyVectors)](rows: R) -> R:
    """Append the target ``y`` as the last element of ``x``."""
    if not isinstance(rows, LazyVectors):
        return rows.withColumn("x", F.concat("x", F.array("y")))
    return rows.then(
        lambda groups: (
            (key, table, np.vstack([x.T, table["y"].to_numpy()]).T)
            for key, table, x in groups
        )
    )


def unchanged(_: tuple, x: np.ndarray) -> np.ndarray:
    """Return the features unchanged (the identity ``VectorMap``)."""
    return x


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D array, converting nulls to NaN."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as the rows of a matrix."""
    return flatten_values(vectors).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into lists at ``offsets``, converting NaN to null."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(values, from_pandas=True)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_square_matrix(flat: Sequence[float]) -> np.ndarray:
    """Reshape a flat, row-major array into a square matrix."""
    return np.reshape(flat, (math.isqrt(len(flat)),) * 2)


def keyed_schema(
    df: DataFrame | LazyVectors, keys: Sequence[str], fields_ddl: str
) -> StructType:
    """Build a schema from the ``keys`` columns of ``df``, followed by the fields in ``fields_ddl``."""
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return StructType(key_fields + StructType.fromDDL(fields_ddl).fields)


def keyed_table(keys: pa.Table, **columns: Any) -> pa.Table:
    """Build a table from ``columns``, prefixing every row with the first row of ``keys``."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), np.int32)
    return pa.table(
        {name: keys[name].take(first_row_indices) for name in keys.column_names}
        | columns
    )


def group_row_indices(
    table: pa.Table, by: Sequence[str]
) -> list[tuple[tuple, np.ndarray]]:
    """Return each distinct key of ``table`` with its row indices, preserving row order."""
    row_indices = np.arange(table.num_rows)
    if not by:
        return [((), row_indices)] if table.num_rows else []
    indexed = table.select(list(by)).append_column("row", pa.array(row_indices))
    groups = indexed.group_by(list(by), use_threads=False).aggregate([("row", "list")])
    keys = zip(*(groups[name].to_pylist() for name in by))
    return [
        (key, indices.values.to_numpy())
        for key, indices in zip(keys, groups["row_list"])
    ]


def records(table: pa.Table) -> Iterator[SimpleNamespace]:
    """Yield the rows of a small table as objects, converting list values to NumPy arrays."""

    def convert_column(column: pa.ChunkedArray) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        return [
            cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
            for cell in column
        ]

    for row in zip(*map(convert_column, table.columns)):
        yield SimpleNamespace(**dict(zip(table.column_names, row)))


def blocks(batches: Batches) -> Iterator[pa.Table]:
    """Combine a task's input batches into tables of about ``BLOCK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def group_matrices(
    batches: Batches, by: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table, np.ndarray]]:
    """Yield ``(key, non-vector columns, x as a matrix)`` for each key in each block.

    Vectors must have the same length within a key, but lengths may differ between keys.
    """
    for block in blocks(batches):
        values = flatten_values(block["x"])
        widths = pc.list_value_length(block["x"]).to_numpy()
        starts = np.cumsum(widths) - widths
        other_columns = block.drop_columns("x")
        for key, indices in group_row_indices(block, by):
            yield key, other_columns.take(indices), sliding_window_view(
                values, widths[indices[0]]
            )[starts[indices]]


def with_prefetch(
    transform: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterator]:
    """Wrap ``transform`` to prefetch an input batch whenever writing an output batch stalls.

    A task that writes while its input socket buffer is full can deadlock, because some Linux kernels
    then drop the ACKs it needs. Reading a batch from the socket unblocks it. Prefetch errors are
    queued and re-raised to ``transform`` in order, so they cannot be mistaken for the end of the input.
    """

    def wrapper(batches):
        source = iter(batches)
        prefetched = deque()
        read_lock = Lock()

        def prefetch() -> deque:
            with read_lock:
                try:
                    prefetched.extend(islice(source, 1))
                except BaseException as error:
                    prefetched.append(error)
            return prefetched

        def iter_inputs() -> Iterator:
            while prefetched or prefetch():
                if isinstance(prefetched[0], BaseException):
                    raise prefetched[0]
                yield prefetched.popleft()

        def prefetch_on_stall(output_sent: Event) -> None:
            timeout = STALL_SECONDS
            while not output_sent.wait(timeout):
                prefetch()
                timeout *= 2

        for output in transform(iter_inputs()):
            output_sent = Event()
            Thread(target=prefetch_on_stall, args=(output_sent,), daemon=True).start()
            try:
                yield output
            finally:
                output_sent.set()

    return wrapper


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with ``transform`` wrapped in :func:`with_prefetch`."""
    return df.mapInArrow(with_prefetch(transform), schema)


def iter_sorted_groups(
    batches: Batches, by: Sequence[str]
) -> Iterator[Iterator[pa.Table]]:
    """Yield an iterator of per-batch table slices for each key. The input must be sorted by ``by``."""

    def iter_slices() -> Iterator[tuple[tuple, pa.Table]]:
        for table in map(pa.table, batches):
            for key, indices in sorted(
                group_row_indices(table, by), key=lambda group: group[1][0]
            ):
                yield key, table.slice(indices[0], len(indices))

    for _, group in groupby(iter_slices(), key=lambda item: item[0]):
        yield (table for _, table in group)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Emulate ``groupBy(by).applyInArrow`` with :func:`map_batches`. The caller must ensure that groups are small."""

    def process_partition(batches: Batches) -> Batches:
        for group in iter_sorted_groups(batches, by):
            yield from transform(pa.concat_tables(group)).to_batches(OUTPUT_BATCH_ROWS)

    return map_batches(
        df.repartition(*by).sortWithinPartitions(*by), process_partition, schema
    )


def broadcast_groups(
    fitted_df: DataFrame,
    by: Sequence[str],
    build_value: Callable[[pa.Table], Any],
    description: str,
) -> Broadcast:
    """Broadcast fitted values as ``{key: build_value(group)}``, after a size check.

    ``build_value`` must return plain containers and arrays: executors cannot import this package's classes.
    """
    table = collect_bounded(fitted_df, description)
    lookup = {
        key: build_value(table.take(indices))
        for key, indices in group_row_indices(table, by)
    }
    return fitted_df.sparkSession.sparkContext.broadcast(lookup)


def map_vectors(rows: DataFrame, by: Sequence[str], transform: VectorMap) -> DataFrame:
    """Replace ``x`` with ``transform(key, x)``, which is called on the rows of one key at a time."""

    def process_partition(batches: Batches) -> Batches:
        for key, other_columns, x in group_matrices(batches, by):
            columns = dict(
                zip(other_columns.column_names, other_columns.columns),
                x=to_vectors(transform(key, x)),
            )
            yield from pa.table(columns).to_batches(OUTPUT_BATCH_ROWS)

    return map_batches(
        rows,
        process_partition,
        keyed_schema(rows, rows.drop("x").columns, "x array<double>"),
    )


def solve_per_key(
    summaries: DataFrame,
    keys: Sequence[str],
    solve: Callable[[Any], Iterable[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``solve`` to each row of feature-by-feature summaries, returning ``keys`` followed by ``fields_ddl``."""
    schema = keyed_schema(summaries, keys, fields_ddl)

    def process_partition(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            results = [
                (*(getattr(summary, key) for key in keys), *result)
                for summary in pdf.itertuples(index=False)
                for result in solve(summary)
            ]
            if results:
                yield pd.DataFrame(results, columns=schema.names)

    return summaries.mapInPandas(process_partition, schema)
