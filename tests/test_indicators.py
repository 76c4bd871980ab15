"""Tests for one-hot indicators, which use codegen expressions that look up each row's category once."""

import pytest

from factorloom.cluster import checkpoint
from factorloom.operators.encoding import GroupedOneHotEncoder, OneHotEncoding
from tests.helpers import to_spark


@pytest.mark.parametrize("by", [[], ["window_no"]])
def test_indicator_plan_has_no_interpreted_lambdas(spark, by, capsys):
    columns = {"a": ["", None, "new", "b"], "none": ["z"] * 4, "c": [7, 8, None, 9]}
    df = checkpoint(
        to_spark(
            spark, {"window_no": [0] * 4, "x": [[0.0], [1.0], [2.0], [3.0]], **columns}
        )
    )
    encoders = [
        OneHotEncoding("a", ("", "b", None)),
        OneHotEncoding("none", ()),
        OneHotEncoding("c", ("8", "9")),
    ]
    encoded_df = GroupedOneHotEncoder(
        tuple(columns), {(0,) * len(by): encoders}
    ).append_to(df, df.select(*by).schema)
    assert sorted(encoded_df.select("x", "n_indicators", "hot").collect()) == [
        ([0, 1, 0, 0, 0, 0], 5, [0, None, None]),
        ([1, 0, 0, 1, 1, 0], 5, [2, None, 3]),
        ([2, 0, 0, 0, 0, 0], 5, [None, None, None]),
        ([3, 0, 1, 0, 0, 1], 5, [1, None, 4]),
    ]
    encoded_df.explain()
    assert "lambda" not in capsys.readouterr().out


def test_single_category_column_adds_no_indicator(spark):
    df = to_spark(spark, {"window_no": [0], "x": [[2.0]], "a": ["only"]})
    encoded_df = GroupedOneHotEncoder.fit(df, ["a"], ["window_no"]).append_to(
        df, df.select("window_no").schema
    )
    assert encoded_df.select("x", "n_indicators", "hot").collect() == [
        ([2.0], 0, [None])
    ]
