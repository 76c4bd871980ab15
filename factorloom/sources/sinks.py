"""Writers and readers for results. ``write_*`` functions overwrite existing output; ``append_*`` ones add to it."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.cluster import collect_bounded, create_literal_table, locate
from factorloom.functions.names import quoted

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so downstream steps do not recompute it."""
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_parquet_with_schema(frame.sparkSession, path, frame.schema)


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table in the column order of ``schema``, even if it is partitioned or empty."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def append_parquet(frame: DataFrame, path: str) -> None:
    """Append ``frame`` to a Parquet table without modifying existing files."""
    frame.write.mode("append").parquet(path)


def append_new_keys(frame: DataFrame, path: str, key: str) -> None:
    """Append only the rows whose ``key`` is not already in the table."""
    if exists(frame.sparkSession, path):
        frame = frame.join(
            read_parquet_with_schema(
                frame.sparkSession, path, frame.select(key).schema
            ),
            key,
            "left_anti",
        )
    append_parquet(frame, path)


def write_months(
    frame: DataFrame, path: str, month: str = "eom", keep_others: bool = True
) -> None:
    """Overwrite the month partitions present in ``frame``, or the whole table if ``keep_others`` is false.

    The rebalance hint writes one file per small partition and splits skewed partitions across tasks.
    """
    mode = "dynamic" if keep_others else "static"
    writer = (
        frame.hint("rebalance", month)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
    )
    writer.partitionBy(month).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as a directory of CSV files."""
    frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_report(frame: DataFrame, path: str, *order: str | Column) -> None:
    """Write a single sorted CSV file. Use for month-, model- or feature-level tables, never for stock-level data."""
    write_csv(frame.repartition(1).sortWithinPartitions(*order), path)


def write_wide_report(
    frame: DataFrame, path: str, index: str, key: str, keys: Sequence[str], value: str
) -> None:
    """Pivot to one row per ``index`` and one column for each of ``keys``, then call :func:`write_report`."""
    grouped_df = frame.groupBy(index).agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias("cells")
    )
    write_report(
        grouped_df.select(index, *(F.col("cells")[name].alias(name) for name in keys)),
        path,
        index,
    )


def write_monthly_returns(
    returns_df: DataFrame, output_dir: str, models: Sequence[str]
) -> None:
    """Write the ``monthly_returns`` report with one row per month and one column per model."""
    write_wide_report(
        returns_df, f"{output_dir}/monthly_returns", "eom", "model", models, "ret"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing if the header or values do not match ``schema``."""
    return (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_wide_report(
    spark: SparkSession, path: str, index: str, key: str, value: str
) -> DataFrame:
    """Read and unpivot :func:`write_wide_report` output. The first column is the string index, whatever its header."""
    wide_df = spark.read.options(**CSV_OPTIONS).csv(path)
    index_column, *value_columns = map(quoted, wide_df.columns)
    long_df = wide_df.unpivot(index_column, value_columns, key, value).toDF(
        index, key, value
    )
    return long_df.withColumn(value, F.col(value).try_cast("double"))


def write_json(frame: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    frame.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.option("mode", "FAILFAST").schema(schema).json(path)


def collect_records(frame: DataFrame) -> list[dict]:
    """Collect a small DataFrame to the driver as a list of dicts for use with :func:`write_record`."""
    return collect_bounded(frame, "rows in a run record", 100_000).to_pylist()


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write a run's audit record as a single JSON document."""
    json_df = create_literal_table(
        spark, [(json.dumps(record, default=str),)], "value string"
    )
    json_df.coalesce(1).write.mode("overwrite").text(path)


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read an audit record, or return None if its write was never committed."""
    return (
        json.loads(spark.read.text(path).first()[0])
        if is_committed(spark, path)
        else None
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return is_file(spark, f"{path}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)
