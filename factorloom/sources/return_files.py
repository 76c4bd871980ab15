"""Readers for monthly return series stored as unquoted CSV files, each with its own set of strategy columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions import statistics
from factorloom.functions.parsing import parse_date, parse_number


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each ``.csv`` file under ``path`` into one row of ``file_id`` (its path) and ``csv_text``."""
    raw_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("csv_text")
    )


def parse_returns(files_df: DataFrame) -> DataFrame:
    """Parse CSV text into one ``ret`` per ``file_id``, ``strategy`` and ``eom``, null if no value is numeric.

    The first header field is ignored and the rest are used verbatim as strategy names. Lines with the wrong
    field count or without a leading date are skipped. Values for duplicate dates are averaged.
    """
    lines_df = files_df.select("file_id", F.split("csv_text", "\r?\n").alias("lines"))
    records_df = (
        lines_df.select(
            "file_id", F.split(F.get("lines", 0), ",").alias("header"), "lines"
        )
        .select("file_id", "header", F.posexplode("lines").alias("line_no", "line"))
        .where(F.col("line_no") > 0)
        .select("file_id", "header", F.split("line", ",").alias("cells"))
        .withColumn("eom", parse_date(F.get("cells", 0)))
        .where((F.size("cells") == F.size("header")) & F.col("eom").isNotNull())
    )
    return (
        records_df.select(
            "file_id", "header", "eom", F.posexplode("cells").alias("pos", "cell")
        )
        .where(F.col("pos") > 0)
        .select(
            "file_id",
            F.get("header", "pos").alias("strategy"),
            "eom",
            parse_number(F.col("cell")).alias("ret"),
        )
        .groupBy("file_id", "strategy", "eom")
        .agg(statistics.mean("ret").alias("ret"))
    )
