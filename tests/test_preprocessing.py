import re
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import preprocessing, windows
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import (
    IMPUTE_FIRST,
    IMPUTE_ONLY,
    LOG_FIRST,
    RECIPES,
    Recipe,
)
from tests import brute_force
from tests.helpers import assert_same_rows, to_pandas, to_spark

FEATURES = [
    "normal",
    "spiky",
    "mostly_missing",
    "two_values",
    "flat_in_training",
    "absent_in_training",
    "one_value",
]


@pytest.fixture(scope="module")
def awkward():
    rng = np.random.default_rng(5)
    n = 1201
    window_no = np.arange(n) % 2
    is_train = np.arange(n) < 1001
    x = rng.normal(size=(n, len(FEATURES)))
    x[:, 1] = np.exp(4 * x[:, 1]) * np.where(rng.random(n) < 0.1, np.inf, 1)
    x[rng.random(n) < 0.985, 2] = np.nan
    x[4:1001, 3] = np.nan
    x[is_train, 4] = 0.1
    x[is_train, 5] = -np.inf
    x[2:1001, 6] = np.nan
    return {"row": np.arange(n), "window_no": window_no, "is_train": is_train, "x": x}


@pytest.fixture(params=["interpreted", "unrolled"])
def either_projection(request, monkeypatch):
    if request.param == "unrolled":
        monkeypatch.setattr(preprocessing, "UNROLL_FROM_VALUES", 1)


@pytest.mark.parametrize("name", RECIPES)
def test_grouped_fit_matches_per_window_reference(
    spark, awkward, name, either_projection
):
    df = to_spark(spark, awkward)
    recipe = RECIPES[name]
    group_cols = ["window_no"]
    parameters = Preprocessor.fit(
        df.where("is_train"), FEATURES, recipe, group_cols
    ).parameters(spark)
    result = to_pandas(
        Preprocessor.from_parameters(parameters, recipe, group_cols).transform(df)
    ).sort_values("row")
    for window_no, actual in result.groupby("window_no"):
        in_window = awkward["window_no"] == window_no
        raw = pd.DataFrame(awkward["x"][in_window]).replace([np.inf, -np.inf], np.nan)
        expected = brute_force.preprocess(
            raw, pd.Series(awkward["is_train"][in_window]), name
        )
        np.testing.assert_allclose(np.stack(actual["x"]), expected, atol=1e-10)
        assert pd.DataFrame(np.stack(actual["x"])).rank().equals(expected.rank())
        assert not np.stack(actual["x"])[:, 4:].any()
    for row in parameters.where("feature = 'absent_in_training'").collect():
        assert row[3:] == (0, None, False, None, None, None, None, None)


def test_overlapping_windows_fit_same_parameters_without_duplicating_rows(
    spark, awkward
):
    months = [date(year, 12, 31) for year in range(2001, 2009)]
    df = to_spark(
        spark, {"eom": [months[row % 8] for row in awkward["row"]], "x": awkward["x"]}
    )
    schedule = windows.Schedule(
        windows.build_rolling_schedule(months, 3, 1, 2).folds
        + windows.build_expanding_schedule(months, 2005, 2008).folds
    )
    train_df, parts = schedule.training_parts(df)
    assert train_df.count() == np.count_nonzero(awkward["row"] % 8 < 7)

    shared_fit = Preprocessor.fit(
        train_df, FEATURES, IMPUTE_FIRST, ["window_no"], parts
    )
    exploded_fit = Preprocessor.fit(
        schedule.assign(df, "train"), FEATURES, IMPUTE_FIRST, ["window_no"]
    )
    assert_same_rows(
        shared_fit.parameters(spark), to_pandas(exploded_fit.parameters(spark))
    )


def test_skewed_features_are_log_transformed_when_scaling_is_disabled(spark):
    df = to_spark(spark, {"x": [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [4.0, 99.0]]})
    preprocessor = Preprocessor.fit(
        df, ["even", "spiky"], replace(IMPUTE_ONLY, skew_limit=1.0)
    )
    assert max(row.x for row in preprocessor.transform(df).collect()) == pytest.approx(
        [4.0, np.log(100)]
    )


def test_wide_projection_codegen_stays_below_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(preprocessing, "UNROLL_FROM_VALUES", 1)
    df = spark.range(20, numPartitions=1).selectExpr(
        "array_repeat(double(id), 60) AS x"
    )
    Preprocessor.fit(df, [f"f{pos}" for pos in range(60)], IMPUTE_FIRST).transform(
        df
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_fitted_parameters_match_known_values(spark):
    df = to_spark(spark, {"x": [[1.0], [2.0], [2.0], [4.0], [100.0]]})
    parameters = Preprocessor.fit(df, ["a"], IMPUTE_FIRST).parameters(spark).first()
    assert (
        parameters.skewness == pytest.approx(2.232614, abs=1e-6)
        and not parameters.is_logged
    )
    assert (
        parameters.impute_median,
        parameters.winsor_lower,
        parameters.winsor_upper,
    ) == pytest.approx((2, 1.04, 96.16))


def test_median_imputation_and_signed_log_transform(spark, either_projection):
    df = to_spark(
        spark, {"x": [[-3.0, -3.0], [None, float("nan")], [1.0, 1.0], [7.0, 7.0]]}
    )
    recipe = replace(IMPUTE_ONLY, log_features=("b",))
    result = Preprocessor.fit(df, ["a", "b"], recipe).transform(df)
    expected = [[-3, -np.log(4)], [1, np.log(2)], [1, np.log(2)], [7, np.log(8)]]
    np.testing.assert_allclose(sorted(row.x for row in result.collect()), expected)


def test_empty_training_set_transforms_all_features_to_zero(spark):
    df = to_spark(spark, {"x": [[1.0, 2.0]]})
    preprocessor = Preprocessor.fit(df.limit(0), ["a", "b"], LOG_FIRST)
    assert [row[1:5] for row in preprocessor.parameters(spark).collect()] == [
        ("a", 0, None, False),
        ("b", 0, None, False),
    ]
    assert preprocessor.transform(df).first().x == [0.0, 0.0]


def test_grouped_fit_on_empty_input_returns_no_parameters_or_rows(spark, awkward):
    empty_df = to_spark(spark, awkward).limit(0)
    preprocessor = Preprocessor.fit(empty_df, FEATURES, IMPUTE_FIRST, ["window_no"])
    assert (
        preprocessor.parameters(spark).isEmpty()
        and preprocessor.transform(empty_df).isEmpty()
    )


def test_empty_schedule_produces_no_parameters(spark):
    train_df, parts = windows.Schedule(()).training_parts(
        to_spark(spark, {"eom": [date(2001, 1, 31)], "x": [[1.0]]})
    )
    assert (
        Preprocessor.fit(train_df, ["a"], IMPUTE_FIRST, ["window_no"], parts)
        .parameters(spark)
        .isEmpty()
    )


def test_recipe_rejects_unordered_quantiles():
    with pytest.raises(ValueError, match="ordered"):
        Recipe(impute_first=True, quantiles=(0.9, 0.1))
