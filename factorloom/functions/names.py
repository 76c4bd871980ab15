"""Helpers for converting between named columns and feature vector positions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested value, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def name_at(names: Sequence[str], position: str | Column = "pos") -> Column:
    """Return the name at a zero-based position."""
    return F.get(nested_literal(list(names), "array<string>"), position)


def position_of(names: Sequence[str], name: str) -> Column:
    """Return the zero-based position in ``names`` of the value in column ``name``, or null if not found."""
    one_based_position = F.array_position(
        nested_literal(list(names), "array<string>"), F.col(name)
    )
    return (F.nullif(one_based_position, F.lit(0)) - 1).cast("int")


def pack_columns(names: Sequence[str], element_type: str = "double") -> Column:
    """Combine the named columns into a single array column."""
    return F.expr(
        "array("
        + ", ".join(f"cast({quoted(n)} AS {element_type})" for n in names)
        + ")"
    )


def unpack_columns(
    df: DataFrame, names: Sequence[str], vector_col: str = "x"
) -> DataFrame:
    """Replace an array column with one column per name, filling with null where the array is too short."""
    other_cols = [quoted(name) for name in df.columns if name != vector_col]
    element_exprs = [
        f"get({vector_col}, {i}) AS {quoted(name)}" for i, name in enumerate(names)
    ]
    return df.selectExpr(*other_cols, *element_exprs)
