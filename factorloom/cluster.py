"""Utilities for managing intermediate data: checkpointing, caching and size-checked broadcasts."""

from __future__ import annotations

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

MAX_BROADCAST_BYTES = 64 << 20
MAX_COLLECTED_ROWS = 1_000_000
MAX_COLLECTED_BYTES = 512 << 20
MAX_CACHED_SPLITS_PER_CORE = 2
MAX_HELD_BYTES_PER_CORE = 192 << 20
MAX_SHARES_PER_SPLIT = 2
MAX_CONCURRENT_JOBS = 8
FREEZE_WORKER_HEAP = "spark.factorloom.freezeWorkerHeap"


def tune_session(spark: SparkSession) -> None:
    """Enable two performance settings, unless they are already set on the session.

    HotSpot does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that for a
    fifty-column projection. With ``hugeMethodLimit`` set, Spark splits such a stage instead, which runs
    about six times faster. See :func:`wrap_short_task` for the other setting. The session owner should
    call this once; the library never changes session configuration implicitly.
    """
    for key, value in {
        "spark.sql.codegen.hugeMethodLimit": "8000",
        FREEZE_WORKER_HEAP: "true",
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def wrap_short_task(
    spark: SparkSession, task: Callable[[Iterable], Iterable]
) -> Callable[[Iterable], Iterable]:
    """Wrap ``task`` to reduce garbage collection overhead in loops that submit many short jobs.

    A Python worker runs garbage collection after every task. If ``FREEZE_WORKER_HEAP`` is enabled,
    ``gc.freeze()`` excludes the worker's loaded modules from it, cutting the cost of an empty job by a third.
    """

    def run_with_frozen_heap(iterator: Iterable) -> Iterable:
        if not gc.get_freeze_count():
            gc.freeze()
        return task(iterator)

    return (
        run_with_frozen_heap
        if spark.conf.get(FREEZE_WORKER_HEAP, "false") == "true"
        else task
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, job: str, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path for this run of ``job`` under the shared directory."""
    return (
        chosen or f"{get_shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def release_rdd(spark: SparkSession, blocks: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint. Use only for RDDs the current job created and no longer needs."""
    blocks.unpersist()
    if checkpoint_file := blocks.getCheckpointFile():
        file_system, path = locate(spark, checkpoint_file)
        file_system.delete(path, True)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def splits_per_core(df: DataFrame) -> float:
    return df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism


def estimate_decoded_bytes(df: DataFrame, n_rows: int | None = None) -> int:
    """Estimate the in-memory size of numeric and fixed-length array columns. On disk they may be ten times smaller."""
    array_cols = [
        df[position]
        for position, field in enumerate(df.schema)
        if isinstance(field.dataType, ArrayType)
    ]
    lengths = df.select(*map(F.array_size, array_cols)).first() if array_cols else None
    return (
        8
        * (len(df.columns) + sum(filter(None, lengths or ())))
        * (df.count() if n_rows is None else n_rows)
    )


def fits_in_memory(spark: SparkSession, n_bytes: float) -> bool:
    """Return whether ``n_bytes``, divided across all cores, fits the per-core memory budget."""
    return n_bytes <= MAX_HELD_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def is_skewed(df: DataFrame) -> bool:
    """Return whether any partition has several times the average rows per core.

    This happens, for example, when a Parquet file has a single large row group.
    """
    max_partition_rows, total_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        bool(total_rows)
        and max_partition_rows > MAX_SHARES_PER_SPLIT * total_rows / n_cores
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores if it has at most one partition per core. Large inputs are not shuffled."""
    return (
        fan_out(df)
        if splits_per_core(df) <= 1
        and fits_in_memory(df.sparkSession, estimate_decoded_bytes(df))
        else df
    )


def fan_out(frame: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows.

    Adaptive query execution (AQE) would otherwise coalesce the partitions based on their current size.
    """
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)


class CacheScope(ExitStack):
    """Context manager that handles caching for a job that makes several passes over ``rows``.

    A small input, and any derived DataFrame passed to :meth:`keep`, stays cached until the scope
    exits. An input that is large on disk or once decoded is re-read on each pass, since caching it
    would only fill up executor memory and disk.

    Jobs that benefit little from caching can lower ``max_bytes``. Above that size, an input is only
    cached if its partitions are skewed. Pass ``n_rows``, if known, to avoid a count.
    """

    def __init__(
        self, df: DataFrame, max_bytes: float = math.inf, n_rows: int | None = None
    ):
        super().__init__()
        partitions_per_core = splits_per_core(df)
        n_bytes = (
            estimate_decoded_bytes(df, n_rows)
            if partitions_per_core <= MAX_CACHED_SPLITS_PER_CORE
            else math.inf
        )
        self.is_compact = fits_in_memory(df.sparkSession, n_bytes) and (
            n_bytes <= max_bytes or is_skewed(df)
        )
        self.rows = self.keep(
            fan_out(df)
            if self.is_compact and (partitions_per_core <= 1 or is_skewed(df))
            else df
        )

    def keep(self, frame: DataFrame) -> DataFrame:
        return self.enter_context(cached(frame)) if self.is_compact else frame


def broadcast_if_small(
    frame: DataFrame, extra_bytes: Column | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its measured size is within the limit.

    ``extra_bytes`` is the per-row size of string and array columns. Larger tables fall back to a shuffle
    join, where AQE handles skewed keys. Lower ``max_bytes`` when creating many tables in a loop.
    """
    checkpointed_df = checkpoint(frame)
    row_bytes = F.lit(16 * len(checkpointed_df.columns))
    if extra_bytes is not None:
        row_bytes += F.coalesce(extra_bytes, F.lit(0))
    total_bytes = checkpointed_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(checkpointed_df)
        if total_bytes <= (max_bytes or MAX_BROADCAST_BYTES)
        else checkpointed_df
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so AQE can split skewed keys when it is joined back to its source rows.

    AQE only optimizes a skewed join if both sides come directly from a shuffle. Without the hint, the
    join would run in the same stage as the aggregation.
    """
    return agg_df.hint("rebalance")


def collect_bounded(
    frame: DataFrame, what: str, max_rows: int = MAX_COLLECTED_ROWS
) -> pa.Table:
    """Collect ``frame`` to the driver as an Arrow table, raising if it exceeds the row or byte limit.

    Intended for results whose size is bounded by the configuration or the calendar.
    """
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows or table.nbytes > MAX_COLLECTED_BYTES:
        raise ValueError(
            f"Too many {what}: the limit is {max_rows:,} rows and {MAX_COLLECTED_BYTES >> 20} MB."
        )
    return table


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small configuration table as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], names=struct_type.names), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_in_batches(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run Spark actions sequentially, triggering garbage collection after each to clean up shuffle files.

    Use instead of :func:`run_concurrently` when each action saturates the cluster. Spark only deletes
    shuffle files after garbage collection on the driver, which is rare while the driver is idle.
    """
    results = []
    for action in actions:
        results.append(action())
        gc.collect()
        spark._jvm.java.lang.System.gc()
    return results
