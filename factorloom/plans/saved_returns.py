"""Reports on saved strategy return files, passed as a DataFrame of ``file_id`` and ``csv_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import spread
from factorloom.functions.statistics import annualised_metrics
from factorloom.operators.portfolio import with_cumulative_returns
from factorloom.sources import sinks
from factorloom.sources.return_files import parse_returns

SERIES_KEYS = ["file_id", "strategy"]


def compound_returns(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return each strategy's monthly ``ret`` and ``cum_ret``."""
    cumulative_df = with_cumulative_returns(
        parse_returns(spread(files_df)), SERIES_KEYS
    )
    return sinks.write_parquet(cumulative_df, f"{output_dir}/cumulative_returns")


def summarize_performance(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all files as one long-format table, and return each strategy's coverage and annualised performance."""
    returns_df = sinks.write_parquet(
        parse_returns(spread(files_df)), f"{output_dir}/monthly_returns"
    )
    return returns_df.groupBy(*SERIES_KEYS).agg(
        F.count("ret").alias("n_months"),
        F.count_if(F.col("ret").isNull()).alias("n_missing"),
        F.min("eom").alias("first_eom"),
        F.max("eom").alias("last_eom"),
        *annualised_metrics(),
    )
