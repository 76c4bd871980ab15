"""Read Parquet files as a stream and incrementally update a month-partitioned table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorloom.cluster import cached
from factorloom.functions.names import quoted
from factorloom.operators.windows import get_observed_months
from factorloom.sources import sinks


@dataclass(frozen=True)
class StreamJob:
    """Streaming job configuration. Restarting with the same ``output_dir`` resumes from the checkpoint.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes all available files and stops.
    """

    source: str
    output_dir: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        is_single_file = sinks.is_file(spark, self.source)
        return reader.parquet(
            f"{self.source[:-1]}[{self.source[-1]}]" if is_single_file else self.source
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .start()
        )

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"


def recompute_affected_months(
    batch_df: DataFrame,
    batch_id: int,
    log_path: str,
    table_path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Write a micro-batch to the log, then recompute the affected months in ``table_path`` from all their logged rows.

    Each batch is logged under its batch ID and the table is derived only from the log, so replaying
    a batch after an interruption at any point is idempotent, and late data is never dropped.
    The log is partitioned by month, and only the affected partitions are read.
    """
    with cached(batch_df):
        months = get_observed_months(batch_df)
        writer = (
            batch_df.withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "eom")
            .write.partitionBy("eom", "batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            log_path
        )
    reader = batch_df.sparkSession.read.schema(batch_df.schema).option(
        "basePath", log_path
    )
    history_df = (
        reader.parquet(*(f"{log_path}/eom={month}" for month in months))
        if months
        else batch_df.limit(0)
    )
    sinks.write_months(
        transform(history_df.selectExpr(*map(quoted, batch_df.columns))), table_path
    )
