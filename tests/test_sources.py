from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.functions.parsing import parse_date, parse_number
from factorloom.operators import profiling
from factorloom.sources import return_files, sinks
from factorloom.sources.panel import Panel, Roles, SchemaError
from tests.helpers import assert_same_rows, to_pandas, to_spark

JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)
NAN, INF = float("nan"), float("inf")


def parse_texts(spark, parser, texts):
    return dict(
        to_spark(spark, {"text": list(texts)})
        .select("text", parser(F.col("text")))
        .collect()
    )


def test_parse_number(spark):
    valid = {
        "+.5": 0.5,
        "3.": 3.0,
        "007": 7.0,
        "2E-3": 0.002,
        "  -1e+2 ": -100.0,
        "1e-999": 0.0,
    }
    # Synthetic malformed inputs.
    invalid = [
        "",
        " ",
        "1\n",
        "\t1",
        *". NaN inf 1,234.5 12% 1.5d 1_000 0x1p3 ١٢ −1 1e999 1e".split(),
    ]
    assert parse_texts(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date(spark):
    invalid = [
        "2020-01-31 ",
        *"2021-02-29 2020-1-31 2020-01-31T00 31/01/2020 0000-01-31 +2020-01-31 2020-13-01".split(),
    ]
    assert parse_texts(spark, parse_date, ["2020-02-29", *invalid]) == {
        "2020-02-29": FEBRUARY
    } | dict.fromkeys(invalid)


def test_return_files_are_parsed_with_per_file_headers(spark):
    # A synthetic, deliberately malformed CSV file.
    malformed_csv = ",a,A\r\n2020-02-29, 0.5 ,n/a\r\n\r\n2020-01-31,1,2\r\n2020-01-31,3,\r\n2020-03-31,1\r\ntotal,9,9\r\n"
    csv_texts = [malformed_csv, None, "date,b\n", "2020-01-31,7\n2020-02-29,-1"]
    files_df = to_spark(spark, {"file_id": [1, 2, 3, 4], "csv_text": csv_texts})
    assert set(map(tuple, return_files.parse_returns(files_df).collect())) == {
        (1, "a", JANUARY, 2.0),
        (1, "a", FEBRUARY, 0.5),
        (1, "A", JANUARY, 2.0),
        (1, "A", FEBRUARY, None),
        (4, "7", FEBRUARY, -1.0),
    }


def test_panel_accepts_custom_column_names_and_numeric_types(spark):
    table = {"t": [datetime(2020, 1, 31)], "isin": ["X"], "next ret": [1]}
    table |= {"a.b": [Decimal("1.5")], "n": [2], "note": ["-"]}
    panel = Panel.of(to_spark(spark, table), Roles("isin", "t", "next ret"))
    assert panel.features == ("a.b", "n")
    row = panel.widen(panel.vectors()).first()
    assert row.asDict() == {
        "isin": "X",
        "t": JANUARY,
        "next ret": 1.0,
        "a.b": 1.5,
        "n": 2.0,
    }


@pytest.mark.parametrize(
    ("table", "message"),
    [
        ({"id": [1], "eom": [JANUARY], "f": [1.0]}, "'ret_exc_lead1m' is missing"),
        (
            {"id": [1], "eom": [1.5], "ret_exc_lead1m": [0.1], "f": [1.0]},
            "'eom' has the unusable type double",
        ),
        (
            {"id": [1], "eom": [JANUARY], "ret_exc_lead1m": [0.1], "f": ["text"]},
            "no numeric predictor",
        ),
        (
            {"id": [1], "eom": [JANUARY], "ret_exc_lead1m": [0.1], "y": [1.0]},
            "reserved",
        ),
    ],
)
def test_invalid_panel_raises_schema_error(spark, table, message):
    with pytest.raises(SchemaError, match=message):
        Panel.of(to_spark(spark, table))


def make_small_panel(spark, ids, **columns) -> Panel:
    table = {
        "id": ids,
        "eom": [JANUARY] * len(ids),
        "ret_exc_lead1m": [0.1] * len(ids),
    } | columns
    return Panel.of(to_spark(spark, table))


def test_duplicate_key_check_normalizes_missing_values_and_signed_zeros(spark):
    targets = [None, NAN, -INF, 0.0, -0.0, 0.1, 0.2, 0.1, None, 0.3]
    values = [INF, None, NAN, -0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    panel = make_small_panel(
        spark, [1, 1, 1, 2, 2, 3, 3, 4, 4, 5], ret_exc_lead1m=targets, f=values
    )
    duplicates = {
        row.id: row[2:] for row in profiling.find_duplicate_keys(panel).collect()
    }
    assert duplicates == {
        1: (3, 1, False),
        2: (2, 1, False),
        3: (2, 2, True),
        4: (2, 2, False),
    }


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    df = to_spark(
        spark,
        {
            "name": [" padded ", 'a,"b"', "", None],
            "value": [0.1 + 0.2, 1e-300, None, -7.0],
        },
    )
    sinks.write_csv(df, str(tmp_path / "table"))
    saved_df = sinks.read_csv(spark, str(tmp_path / "table"), df.schema)
    assert set(saved_df.fillna("").collect()) == set(df.fillna("").collect())


def test_wide_report_round_trip(spark, tmp_path):
    cells = pd.DataFrame(
        {
            "row": ["a", "a", "b", "b"],
            "key": ["x.1", "y z"] * 2,
            "value": [1.5, 2.0, 3.0, -4.0],
        }
    )
    sinks.write_wide_report(
        to_spark(spark, cells),
        str(tmp_path / "wide"),
        "row",
        "key",
        ["x.1", "y z"],
        "value",
    )
    assert_same_rows(
        to_pandas(
            sinks.read_wide_report(spark, str(tmp_path / "wide"), "row", "key", "value")
        ),
        cells,
    )
