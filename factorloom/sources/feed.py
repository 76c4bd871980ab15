"""Parsing and validation for the supplier feed, which delivers versioned panel rows as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.names import pack_columns, quoted, unpack_columns
from factorloom.functions.parsing import parse_date, parse_number

METADATA_COLUMN_TYPES = {
    "delivery_id": "bigint",
    "stated_at": "timestamp_ntz",
    "id": "bigint",
    "eom": "string",
    "excntry": "string",
}


def get_value_columns(feed_df: DataFrame) -> list[str]:
    """Return the target and feature column names, i.e. all columns expected to be numeric."""
    return [name for name in feed_df.columns if name not in METADATA_COLUMN_TYPES]


def build_feed_schema(value_columns: Sequence[str]) -> str:
    column_types = METADATA_COLUMN_TYPES | dict.fromkeys(value_columns, "string")
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Parse ``eom`` to a month-end date and the value columns to finite numbers. Invalid values become null."""
    value_columns = get_value_columns(feed_df)
    parsed_values = F.transform(
        pack_columns(value_columns, "string"), parse_number
    ).alias("x")
    return unpack_columns(
        feed_df.select(*METADATA_COLUMN_TYPES, parsed_values).withColumn(
            "eom", _parse_month_end()
        ),
        value_columns,
    )


def parse_unique_deliveries(feed_df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, then apply :func:`parse_feed`."""
    return parse_feed(feed_df.distinct())


def filter_valid_keys(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows that have a non-null ``id`` and a parseable ``eom``."""
    return feed_df.where(F.col("id").isNotNull() & _parse_month_end().isNotNull())


def rejected(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`filter_valid_keys` drops, with a ``reason`` column."""
    missing_id = F.col("id").isNull()
    invalid_eom = _parse_month_end().isNull()
    reason = F.concat_ws(
        "; ",
        F.when(missing_id, "missing id"),
        F.when(invalid_eom, "missing or unreadable eom"),
    )
    return feed_df.where(missing_id | invalid_eom).withColumn("reason", reason)


def _parse_month_end() -> Column:
    return F.last_day(parse_date(F.trim("eom")))
