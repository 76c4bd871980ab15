"""Test that ranks, order statistics and moments are exact on both the small-group and large-group code paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorloom.operators import matrices, vector_ranks
from factorloom.operators.moments import Moments, PairwiseMoments, grouped_moments
from factorloom.operators.quantiles import MOMENTS, order_statistics
from factorloom.operators.ranks import with_ranks
from factorloom.operators.vector_ranks import rank_vectors
from tests.helpers import to_pandas, to_spark


@pytest.fixture(scope="module")
def skewed():
    """Return skewed group keys and a matrix with continuous, tied, constant, near-constant and all-NaN columns."""
    rng = np.random.default_rng(3)
    n = 3000
    group = np.where(rng.random(n) < 0.7, 0, rng.integers(1, 12, n))
    group[-1] = 99
    partly_finite = np.where(
        rng.random(n) < 0.2,
        rng.choice([np.nan, np.inf, -np.inf], n),
        rng.standard_cauchy(n),
    )
    mostly_zero = np.where(
        rng.random(n) < 0.6, rng.choice([0.0, -0.0], n), rng.normal(size=n).round(1)
    )
    near_constant = 1e9 + rng.random(n) * 1e-3
    return group, np.column_stack(
        [partly_finite, mostly_zero, np.full(n, 7.0), near_constant, np.full(n, np.nan)]
    )


def to_finite_frame(x: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(np.where(np.isfinite(x), x, np.nan))


@pytest.mark.parametrize("max_rows", [10_000, 150])
def test_column_ranks(spark, skewed, max_rows):
    group, x = skewed
    pdf = pd.DataFrame(
        {
            "row": range(len(x)),
            "group": group,
            "tied": x[:, 1],
            "same": x[:, 2],
            "close": x[:, 3],
        }
    )
    columns = ["tied", "same", "close"]
    ranked = to_pandas(
        with_ranks(to_spark(spark, pdf), ["group"], columns, max_rows=max_rows)
    ).sort_values("row")
    for column in columns:
        assert list(ranked[f"{column}_rank"]) == list(
            pdf.groupby("group")[column].rank()
        )
    assert list(ranked["group_rows"]) == list(
        pdf.groupby("group")["row"].transform("size")
    )


@pytest.mark.parametrize("centred", [False, True])
@pytest.mark.parametrize(
    ("max_rows", "max_values"), [(10_000, 10_000), (400, 10_000), (400, 250)]
)
def test_vector_ranks(spark, skewed, centred, max_rows, max_values):
    group, x = skewed
    df = to_spark(spark, {"row": range(len(x)), "group": group, "x": x})
    ranked = rank_vectors(
        df, ["group"], 5, centred, max_cells=5 * max_rows, max_values=max_values
    )
    ranked = to_pandas(ranked).sort_values("row")
    expected = to_finite_frame(x).groupby(group).rank()
    if centred:
        expected -= (expected.groupby(group).transform("count") + 1) / 2
    np.testing.assert_array_equal(np.stack(ranked["x"]), expected)
    assert list(ranked["group_rows"]) == list(np.bincount(group)[group])


def test_large_group_is_split_across_partitions(spark, uncoalesced):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "0 AS key", "double(if(id % 3 = 0, 5, id)) AS value"
    )
    for ranked_df in (
        with_ranks(df, ["key"], ["value"], max_rows=500),
        rank_vectors(
            df.select("key", F.array("value").alias("x")),
            ["key"],
            1,
            max_cells=1000,
            max_values=1000,
        ),
    ):
        partition_sizes = to_pandas(
            ranked_df.withColumn("task", F.spark_partition_id())
        )["task"].value_counts()
        assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_ranking_large_groups_does_not_checkpoint_vectors(spark, skewed, monkeypatch):
    checkpoint = type(spark.range(0)).checkpoint
    checkpointed = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: checkpointed.append(df) or checkpoint(df),
    )
    input_df = to_spark(spark, dict(zip(("key", "x"), skewed)))
    assert (
        rank_vectors(input_df, ["key"], 5, max_cells=2000, max_values=250).count()
        == 3000
    )
    assert not [
        dtype
        for df in checkpointed
        for _, dtype in df.dtypes
        if dtype.startswith("array")
    ]


def test_block_assignment_is_independent_of_row_order(spark):
    def assign_blocks(id_expr):
        df = spark.range(200, numPartitions=1).selectExpr(
            "0 AS key", f"{id_expr} AS id", "array(1D) AS x"
        )
        blocks_df = vector_ranks._split_blocks(
            df, ["key"], 30, spark.sparkContext.broadcast({})
        )
        return dict(blocks_df.where("pos IS NULL").select("id", "block").collect())

    assert (
        assign_blocks("id") == assign_blocks("id * 7 % 200")
        and len(set(assign_blocks("id").values())) == 7
    )


@pytest.mark.parametrize("max_listed", [1 << 16, 0])
def test_order_statistics(spark, skewed, max_listed):
    group, x = skewed
    ranks = {
        "least": "0",
        "third": "n_values div 3",
        "most": "n_values - 1",
        "beyond": "n_values",
    }
    actual = order_statistics(
        to_spark(spark, {"key": group, "x": x}), ["key"], ranks, max_listed
    )
    assert len(actual) == len(set(group)) * x.shape[1]
    for (key, pos), row in actual.iterrows():
        column = x[group == key, pos]
        values = np.sort(column[np.isfinite(column)])
        expected = values[[0, len(values) // 3, -1]] if len(values) else [np.nan] * 3
        np.testing.assert_array_equal(
            row, [len(column), len(values), *expected, np.nan]
        )


@pytest.mark.parametrize("slack", [0.0, 1 / 64])
def test_order_statistics_with_counts_beyond_float32_precision(spark, slack):
    n = (1 << 24) + 2
    df = spark.range(n).selectExpr("array(double(id % 3)) AS x")
    actual = order_statistics(df, [], {"middle": "n_values div 2"}, slack=slack)
    assert list(actual.loc[0]) == [n, n, 1.0]


def test_later_passes_convert_only_unresolved_features(spark, skewed, monkeypatch):
    df_class = type(spark.range(0))
    x = skewed[1][:, 2:]
    scanned_dfs = []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: scanned_dfs.append(args[0]) or map_in_arrow(*args),
    )
    actual = order_statistics(
        to_spark(spark, {"x": x}), [], {"fifth": "4"}
    ).sort_index()
    np.testing.assert_array_equal(actual["fifth"], np.sort(x, axis=0)[4])
    assert [len(df.first().x) for df in scanned_dfs] == [3, 1]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=60)
)
def test_order_statistics_sort_arbitrary_finite_doubles(spark, values):
    df = to_spark(spark, {"x": np.array(values)[:, None]})
    ranks = {f"at_{rank}": str(rank) for rank in range(len(values))}
    assert list(
        order_statistics(df, [], ranks, max_listed=2).loc[0, list(ranks)]
    ) == sorted(values)


def test_moments_are_numerically_stable_with_large_offsets_and_heterogeneous_partitions(
    spark,
):
    noise = np.sort(np.random.default_rng(3).exponential(size=3000))
    x = np.column_stack(
        [
            noise,
            1e6 + noise,
            1e-30 * noise,
            np.exp(5 * noise),
            np.where(noise < 2, np.inf, noise),
        ]
    )
    df = to_spark(spark, {"row": range(3000), "x": x}).repartitionByRange(5, "row")
    actual = order_statistics(df, [], {"least": "0"}, moments=True)
    for pos, values in enumerate(column[np.isfinite(column)] for column in x.T):
        expected = [
            values.mean(),
            values.var(),
            ((values - values.mean()) ** 3).mean(),
            np.ptp(values),
        ]
        np.testing.assert_allclose(actual.loc[pos, list(MOMENTS)], expected, rtol=1e-8)


def test_grouped_moments_are_numerically_stable_with_large_offsets(spark, skewed):
    group, x = skewed
    x = x[:, 1:4] - [0, 0, 1e9 - 1e3]
    for row in matrices.records(
        grouped_moments(to_spark(spark, {"key": group, "x": x}, 70), ["key"]).toArrow()
    ):
        group_x = x[group == row.key]
        n, mean, scatter = Moments.load(row)
        assert n == len(group_x) and mean[1] == 7.0 and not scatter[1].any()
        centred = group_x - group_x.mean(axis=0)
        np.testing.assert_allclose(scatter, centred.T @ centred, rtol=1e-6, atol=1e-12)


def test_pairwise_moments_detect_column_constant_only_on_pairwise_complete_rows():
    x = np.array(
        [[0.1, 1.0], [0.1, 2.0], [0.1, 4.0], [9.0, np.nan], [0.1, 3.0], [-5.0, np.inf]]
    )
    merged = PairwiseMoments.of(x[:4]).merge(PairwiseMoments.of(x[4:]))
    assert (
        merged.n[0, 1] == 4
        and merged.squares[0, 1] == 0
        and merged.correlation()[0, 1] == 0
    )


def test_prefetch_during_slow_writes_preserves_all_rows_in_order(spark, monkeypatch):
    monkeypatch.setattr(matrices, "STALL_SECONDS", 1e-5)
    df = spark.range(300_000, numPartitions=1).withColumn(
        "padding", F.array_repeat(F.col("id"), 10)
    )
    result_df = matrices.map_batches(df, lambda batches: batches, df.schema)
    np.testing.assert_array_equal(
        to_pandas(result_df.select("id"))["id"], np.arange(300_000)
    )
