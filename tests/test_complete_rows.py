"""Test that a single comparison detects rows with a missing target or feature, regardless of column count."""

import math
from datetime import date

from factorloom.functions.numeric import all_finite_sql
from factorloom.sources.panel import Panel


def test_complete_rows_require_finite_values(spark):
    values = [1.7e308, -1.7e308, -0.0, 5e-324, math.nan, math.inf, -math.inf, None]
    rows = [
        (row_id, date(2020, 1, 31), -1.0, value, value, -(2**63))
        for row_id, value in enumerate(values)
    ]
    rows += [
        (8, date(2020, 1, 31), math.inf, 1.0, 1.0, 1),
        (9, date(2020, 1, 31), 1.0, 1.0, 1.0, None),
    ]
    schema = "id long, eom date, ret_exc_lead1m double, `a b` double, c double, n long"
    panel = Panel.of(spark.createDataFrame(rows, schema))
    assert sorted(row.id for row in panel.complete().rows.collect()) == [0, 1, 2, 3]
    assert dict(panel.rows.select("id", panel.is_complete()).collect()) == {
        row_id: row_id < 4 for row_id in range(10)
    }


def test_all_finite_sql_uses_one_comparison_for_many_columns(spark):
    condition = all_finite_sql(["id"] * 1000 + ["last"])
    df = spark.range(3).selectExpr("id", "if(id = 1, double('nan'), id) AS last")
    assert condition.count("=") == 1 and [
        row.id for row in df.where(condition).collect()
    ] == [0, 2]
