from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.functions.statistics import annualised_metrics, ic_summary
from factorloom.operators import evaluation, portfolio, tuning
from tests import brute_force
from tests.helpers import to_pandas, to_spark
from tests.synthetic import TARGET, month_ends


def compute_weights(spark, weight_fn, preds, *args):
    df = to_spark(
        spark, {"month": [1] * len(preds), "pred": preds, "y": [0.0] * len(preds)}
    )
    return list(
        to_pandas(weight_fn(df, ["month"], *args)).sort_values("pred")["weight"]
    )


def test_capped_weights_can_exceed_cap_and_need_not_be_dollar_neutral(spark):
    assert compute_weights(
        spark, portfolio.rank_weights, [1.0, 2, 2, 4, 100]
    ) == pytest.approx([-0.2, -0.2, -0.2, 0.2, 0.2])


def test_balanced_weights_allocate_half_to_each_leg(spark):
    weights = compute_weights(
        spark, portfolio.rank_weights, [1.0, 2, 2, 4, 100], portfolio.BALANCED_WEIGHTING
    )
    assert weights == pytest.approx([-1 / 6, -1 / 6, -1 / 6, 0.25, 0.25])


def test_demeaned_weights(spark):
    assert compute_weights(
        spark, portfolio.demeaned_weights, [1.0, 2, 6]
    ) == pytest.approx([-1 / 3, -1 / 6, 1 / 2])


@pytest.mark.parametrize("preds", [[0.1], [0.1] * 7])
def test_constant_predictions_produce_zero_weights(spark, preds):
    assert not any(compute_weights(spark, portfolio.demeaned_weights, preds))
    for weighting in (
        portfolio.EPSILON_WEIGHTING,
        portfolio.EXACT_WEIGHTING,
        portfolio.BALANCED_WEIGHTING,
    ):
        assert not any(compute_weights(spark, portfolio.rank_weights, preds, weighting))


def test_single_pass_capping_matches_reference_across_group_sizes_and_ties(spark):
    rng, monthly_dfs = np.random.default_rng(2), []
    for n in [*range(1, 45), 300]:
        for n_outliers in (1, 4, 9, 10, 11, n):
            pred = np.zeros(n)
            pred[:n_outliers] = rng.integers(-1, 4, n)[:n_outliers] * rng.choice(
                [-1, 1]
            )
            monthly_dfs.append(
                pd.DataFrame(
                    {"eom": len(monthly_dfs), "pred": pred, TARGET: rng.normal(size=n)}
                )
            )
        monthly_dfs.append(
            pd.DataFrame(
                {
                    "eom": len(monthly_dfs),
                    "pred": rng.normal(size=n),
                    TARGET: rng.normal(size=n),
                }
            )
        )
    forecasts = pd.concat(monthly_dfs, ignore_index=True)
    df = to_spark(spark, forecasts.rename(columns={TARGET: "y"}))
    expected = brute_force.rank_returns(forecasts, forecasts["pred"])
    exp_pred_df = df.withColumn("x", F.array(F.exp("pred")))
    for returns in (
        portfolio.rank_weighted_returns(df, ["eom"]),
        portfolio.grid_returns(exp_pred_df, ["eom"], width=1),
    ):
        np.testing.assert_allclose(
            to_pandas(returns).sort_values("eom")["ret"], expected, atol=1e-13
        )


def test_cumulative_returns_handle_nulls_and_losses_over_100_percent(spark):
    returns = to_spark(
        spark, {"eom": month_ends("2020-01-01", 4), "ret": [0.1, None, -0.2, -1.5]}
    )
    cumulative_returns = to_pandas(
        portfolio.with_cumulative_returns(returns)
    ).sort_values("eom")["cum_ret"]
    np.testing.assert_allclose(cumulative_returns, [0.1, np.nan, -0.12, -1.44])


def test_annualisation(spark):
    returns = to_spark(spark, {"ret": [0.01, 0.03]})
    assert returns.agg(*annualised_metrics()).first()[::2] == pytest.approx(
        (0.24, 4.898979)
    )
    assert returns.agg(
        *annualised_metrics(sample=False)
    ).first().sharpe == pytest.approx(6.928203)


def test_constant_series_has_null_ratios_despite_rounding_error(spark):
    constant_df = to_spark(spark, {"ret": [0.1] * 23}, partitions=7)
    assert constant_df.agg(*annualised_metrics()).first()[1:] == (0.0, None)
    assert constant_df.agg(*annualised_metrics(flat_as_zero=True)).first().sharpe == 0.0
    assert constant_df.agg(*ic_summary("ret")).first()[1:] == (0.0, None)


def test_r_squared_excludes_rows_without_benchmark(spark):
    df = to_spark(
        spark,
        {
            "y": [1.0, 2, 3, 9],
            "pred": [1.0, 2, 4, 0],
            "y_null": [0.0, 0, 0, float("nan")],
        },
    )
    result = (
        df.withColumns(evaluation.squared_error_columns())
        .agg(*evaluation.accuracy_aggregates())
        .first()
    )
    assert tuple(result) == pytest.approx((4, 82 / 4, 13 / 14))


def test_overlapping_windows_average_returns_and_pool_ranks(spark):
    data = {
        "window_no": [0, 0, 1, 1],
        "pred": [1.0, 2, 3, 4],
        "y": [0.3, 0.4, 0.0, 0.2],
    }
    df = to_spark(
        spark, pd.DataFrame(data).assign(model="m", eom=date(2020, 1, 31), y_null=0.0)
    )
    monthly_df = evaluation.compute_monthly_metrics(df)
    return_row = evaluation.build_return_series(monthly_df).first()
    assert (return_row.n_windows, return_row.ret) == pytest.approx((2, 0.075))
    assert evaluation.compute_pooled_ic(monthly_df, df).first().ic == pytest.approx(
        -0.6
    )


@pytest.mark.parametrize(
    ("scores", "tolerance", "best"),
    [
        ([1.0, 2.0, 2.0], 0.0, 1),
        ([None, 2.0 - 1e-10, 2.0], 1e-9, 1),
        ([None, -5.0, None], 0.0, 1),
        ([None, None, None], 0.0, 0),
    ],
)
def test_mark_best_selects_first_candidate_with_top_score(
    spark, scores, tolerance, best
):
    candidates = spark.createDataFrame(
        list(enumerate(scores)), "slot int, score double"
    )
    marked = tuning.mark_best(candidates, F.col("score"), ["slot"], tolerance=tolerance)
    assert [row.slot for row in marked.where("is_best").collect()] == [best]
