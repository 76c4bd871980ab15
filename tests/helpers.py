"""Helpers for converting small tables between pandas, DuckDB and Spark, and for comparing them."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def to_spark(spark, table: pd.DataFrame | dict, partitions: int = 3) -> DataFrame:
    """Convert to a Spark DataFrame, preserving NaN. Use None in a list for null; a 2-D array becomes an array column."""
    return spark.createDataFrame(to_arrow(table)).repartition(partitions)


def to_arrow(table: pd.DataFrame | dict) -> pa.Table:
    def to_array(values) -> pa.Array:
        is_matrix = isinstance(values, np.ndarray) and values.ndim == 2
        return pa.array(list(values) if is_matrix else values, from_pandas=False)

    return pa.table({name: to_array(values) for name, values in table.items()})


def write_tables(folder: Path, **tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(
            table if isinstance(table, pa.Table) else to_arrow(table),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_csv_folder(folder) -> pd.DataFrame:
    parts = [pd.read_csv(path) for path in sorted(Path(folder).glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_saved_record(folder: Path) -> dict:
    return json.loads(next(folder.glob("part-*")).read_text())


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def assert_same_rows(
    actual, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-10
) -> None:
    """Assert that two tables have the same rows in any order, with a tolerance for floating-point columns."""
    if isinstance(actual, DataFrame):
        table = actual.toArrow()
        for name, column in zip(table.column_names, table.columns):
            if pa.types.is_floating(column.type):
                assert np.isfinite(
                    column.drop_null().to_numpy()
                ).all(), f"{name} holds NaN or infinity"
        actual = table.to_pandas()
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual, expected = _expand_vector_columns(actual), _expand_vector_columns(expected)
    float_cols = [
        name
        for name in actual.columns
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    left = _sort_canonically(actual, float_cols)
    right = _sort_canonically(expected, float_cols)
    for name in actual.columns:
        if name in float_cols:
            np.testing.assert_allclose(
                left[name], right[name], rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert list(left[name]) == list(right[name]), name


def _expand_vector_columns(df: pd.DataFrame) -> pd.DataFrame:
    """Expand each numeric vector column into one column per element."""
    df = df.reset_index(drop=True)
    for name, values in df.head(1).items():
        if any(
            isinstance(value, (list, np.ndarray))
            and len(value)
            and not isinstance(value[0], str)
            for value in values
        ):
            expanded_df = pd.DataFrame(np.array(df[name].tolist(), float)).add_prefix(
                f"{name}_"
            )
            df = df.drop(columns=name).join(expanded_df)
    return df


def _sort_canonically(df: pd.DataFrame, float_cols: list[str]) -> pd.DataFrame:
    def to_string(value) -> str:
        if isinstance(value, (list, np.ndarray)):
            return str([to_string(element) for element in value])
        return "<null>" if pd.isna(value) else str(value)

    df = pd.DataFrame(
        {
            name: values.astype(float) if name in float_cols else values.map(to_string)
            for name, values in df.items()
        }
    ).reset_index(drop=True)
    sort_cols = [name for name in df.columns if name not in float_cols] + float_cols
    # Sort by rounded values first so that floating-point noise cannot reorder rows, then break ties on exact values.
    sort_keys = pd.concat(
        [df[sort_cols].round(7), df[float_cols]], axis=1, ignore_index=True
    )
    return df.loc[sort_keys.sort_values(list(sort_keys.columns)).index]
