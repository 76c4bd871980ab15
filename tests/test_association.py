from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from factorloom.operators import association, encoding
from factorloom.queries import associations
from tests.helpers import assert_same_rows, read_csv_folder, to_pandas, to_spark


def reference_association(a: pd.Series, b: pd.Series) -> tuple[str, float]:
    both_present = a.notna() & b.notna()
    x, y = sorted(
        [a[both_present], b[both_present]], key=lambda column: column.dtype != object
    )
    if y.dtype == object:
        observed = pd.crosstab(x, y).to_numpy()
        if not len(x):
            return "cramers_v", np.nan
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(x)
        dof = max(min(a.nunique(), b.nunique()) - 1, 1)
        return "cramers_v", np.sqrt(
            ((observed - expected) ** 2 / expected).sum() / len(x) / dof
        )
    is_constant = x.nunique() == 1 or y.min() == y.max()
    if x.dtype == object:
        return "correlation_ratio", (
            0.0 if is_constant else y.groupby(x).transform("mean").std() / y.std()
        )
    return "pearson", (
        np.nan if len(x) < 2 else 0.0 if is_constant else np.corrcoef(x, y)[0, 1]
    )


def reference_association_matrix(table: pd.DataFrame) -> pd.DataFrame:
    table = table.replace([np.inf, -np.inf], np.nan)
    rows = [
        (name, name, reference_association(table[name], table[name])[0], 1.0)
        for name in table
    ]
    for a, b in combinations(table, 2):
        result = reference_association(table[a], table[b])
        rows += [(a, b, *result), (b, a, *result)]
    return pd.DataFrame(
        rows, columns=["column_a", "column_b", "measure", "association"]
    )


def to_epoch_days(column: pd.Series) -> pd.Series:
    return (pd.to_datetime(column) - pd.Timestamp(0)) / pd.Timedelta(days=1)


def test_association_matrix_handles_edge_case_columns(spark):
    columns = {
        "x": [1.0, 2.0, 3.0, 4.0, np.inf, np.nan],
        "x.late": [None, None, None, 0.1, 0.1, 7.0],
        "far": [1e9 + 0.25, 1e9 + 0.5, 1e9, 1e9 + 1, 1e9, 1e9 + 2],
        "flat": [0.1] * 6,
        "a": ["a", "a", "b", "b", "only where b is null", None],
        "b": ["x", "y", "x", "y", None, ""],
        "one label": ["k"] * 6,
        "no label": pa.array([None] * 6, pa.string()),
        "flag": [True, True, False, False, None, None],
        "day": [date(2020, 1, day) for day in (1, 2, 4, 8, 16, 31)],
    }
    df = to_spark(spark, columns)
    pdf = to_pandas(df).assign(day=lambda frame: to_epoch_days(frame["day"]))
    assert_same_rows(
        association.association_matrix(df), reference_association_matrix(pdf), rtol=1e-6
    )


def test_association_matrix_uses_declared_category_and_date_columns(spark):
    df = to_spark(
        spark,
        {
            "code": [7, 7, 3, 3],
            "day": ["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04"],
        },
    )
    pair = (
        association.association_matrix(df, ["code"], ["day"])
        .where("column_a <> column_b")
        .first()
    )
    assert (pair.measure, pair.association) == (
        "correlation_ratio",
        pytest.approx(0.894427),
    )


def test_association_matrix_query(spark, tiny_dir):
    panel, securities = (
        pd.read_parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("stock_panel", "securities")
    )
    joined = panel.merge(securities, "left", "id").drop(columns=["id", "sec_name"])
    joined = joined.assign(
        eom=to_epoch_days(joined["eom"]), listed_at=to_epoch_days(joined["listed_at"])
    )
    assert_same_rows(
        associations.association_matrix(spark, tiny_dir),
        reference_association_matrix(joined),
    )


def test_mixed_type_encode(spark, data_dir, tmp_path):
    securities = (
        pd.read_parquet(f"{data_dir}/securities.parquet").set_index("id").sort_index()
    )
    encoded = (
        to_pandas(associations.mixed_type_encode(spark, data_dir, str(tmp_path)))
        .set_index("id")
        .sort_index()
    )
    days = to_epoch_days(securities["listed_at"])
    np.testing.assert_allclose(encoded["listed_days"], days - days.min(), atol=1e-9)
    np.testing.assert_array_equal(
        encoded["free_float"],
        securities["free_float"].replace([np.inf, -np.inf], np.nan),
    )
    category_counts = read_csv_folder(tmp_path / "column_kinds").set_index("column")[
        "n_categories"
    ]
    for name in associations.SECURITY_CATEGORY_COLUMNS:
        codes = encoded[f"{name}_code"]
        k = securities[name].nunique()
        assert codes.isna().equals(securities[name].isna())
        assert (
            sorted(codes.groupby(securities[name]).unique().explode()) == list(range(k))
            and category_counts[name] == k
        )


def test_one_hot_orders_by_code_point_and_ignores_unseen_categories(spark):
    encoder = encoding.OneHotEncoding.fit(
        to_spark(spark, {"land": ["b", None, "B", " b", "é", "b"]}), "land"
    )
    assert encoder.names == ["land_B", "land_b", "land_é", "land_null"]
    df = to_spark(spark, {"land": [" b", "b", None, "new"]})
    encoded = {row.land: row[1:] for row in encoder.transform(df).collect()}
    zeros = ([0.0] * 4, None)
    assert encoded == {
        " b": zeros,
        "new": zeros,
        "b": ([0, 1, 0, 0], 1),
        None: ([0, 0, 0, 1], 3),
    }
