"""Helpers for processing document text in Arrow tasks, in slices of bounded size."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorloom.cluster import broadcast_if_small
from factorloom.llm.words import runs
from factorloom.operators.matrices import with_prefetch

SLICE_BYTES = 2 << 20
STEP_BROADCAST_BYTES = 8 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Return a document join key that works even when ids are null or shared by different texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def broadcast_step_lookup(
    df: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Broadcast a lookup table for one step of a multi-step job, if it is small enough.

    The threshold is low because broadcasts from earlier steps accumulate until they are garbage collected.
    """
    return broadcast_if_small(df, extra_bytes, STEP_BROADCAST_BYTES)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows, each with at most ``max_bytes`` of text excluding its first row."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return map(slice, *runs(cumulative_bytes // max_bytes))


def iter_releasing_memory[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield ``batches``, releasing freed memory to the OS after each so reused workers do not stay at peak usage."""
    has_glibc = platform.libc_ver()[0] == "glibc"
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        if has_glibc:
            ctypes.CDLL(None).malloc_trim(0)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in iter_releasing_memory(batches):
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], max_bytes))


def make_arrow_udf(
    process_batches: Callable[[Iterable], Iterator[pa.Array]], schema: StructType
) -> Callable[..., Column]:
    """Wrap ``process_batches`` in an iterator Arrow UDF that returns one struct per input row.

    The UDF is marked nondeterministic so that a filter on its result is not pushed down, which would evaluate it twice.
    """

    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_prefetch(process_batches)(batches)

    return F.arrow_udf(batch_udf, schema).asNondeterministic()


def with_text_annotations(
    docs: DataFrame,
    annotate: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    also_reads: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``docs`` by applying ``annotate`` to each slice of texts.

    Only the text and the ``also_reads`` columns are sent to Python, and no shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def annotate_batches(batches: Iterable) -> Iterator[pa.Array]:
        for batch in iter_releasing_memory(batches):
            columns = batch if also_reads else [batch]
            for rows in slice_by_bytes(columns[0]):
                outputs = annotate(*(column[rows] for column in columns))
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in arrow_type],
                    type=arrow_type,
                )

    struct_col = unique_column_name(docs, "annotation")
    annotated = docs.withColumn(
        struct_col,
        make_arrow_udf(annotate_batches, schema)(text_or_empty(), *also_reads),
    )
    return annotated.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)
