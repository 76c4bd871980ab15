"""Atomic appends to multiple Parquet tables, so an interrupted job neither loses nor duplicates rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.cluster import run_concurrently, locate
from factorloom.sources import sinks

COMMIT_MARKER = "_COMMITTED"


class BatchStore:
    """A single-writer store for the Parquet tables under ``folder``.

    Each batch is staged in its own directory under ``_batches`` and committed by creating an empty marker
    file. Its files are then moved into the tables. Every file is either staged or published, so opening
    the store recovers any partially published batch, and uncommitted data is never visible in a table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._files, staging_root = locate(spark, f"{folder}/_batches")
        for batch_path in (
            self._children(staging_root) if self._files.exists(staging_root) else ()
        ):
            if self._files.exists(batch_path.suffix(f"/{COMMIT_MARKER}")):
                self._publish(batch_path)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        path = f"{self._folder}/{table}"
        if not sinks.exists(self._spark, path):
            return self._spark.createDataFrame([], schema).limit(0)
        return sinks.read_parquet_with_schema(self._spark, path, schema)

    def append(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Atomically append rows to the given tables without modifying existing files."""
        staging_dir = f"{self._folder}/_batches/{uuid.uuid4().hex}"
        writes = [
            partial(sinks.write_parquet, df, f"{staging_dir}/{table}")
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(self._spark, writes)
        _, batch_path = locate(self._spark, staging_dir)
        self._files.createNewFile(batch_path.suffix(f"/{COMMIT_MARKER}"))
        self._publish(batch_path)

    def _publish(self, batch_path: JavaObject) -> None:
        for staged_path in self._children(batch_path):
            _, table_path = locate(
                self._spark, f"{self._folder}/{staged_path.getName()}"
            )
            self._files.mkdirs(table_path)
            for file in self._children(staged_path):
                self._move(file, table_path.suffix(f"/{file.getName()}"))

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        # Object stores rename by copy and delete, so the target may already exist after an interrupted move.
        if not self._files.exists(target) and not self._files.rename(source, target):
            raise OSError(f"Could not move {source} to {target}.")

    def _children(self, folder: JavaObject) -> list[JavaObject]:
        paths = [status.getPath() for status in self._files.listStatus(folder)]
        return [path for path in paths if not path.getName().startswith(("_", "."))]
