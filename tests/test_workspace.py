"""Test that repartitioning and caching depend on the decoded data size, even when there are few input files."""

import pytest

from factorloom import cluster


def vectors(spark, n_rows):
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "array_repeat(double(id), 1000) AS x"
    )


@pytest.fixture
def large(spark):
    """Return a single-partition DataFrame with a decoded size of 800 MB per core."""
    return vectors(spark, 100_000 * spark.sparkContext.defaultParallelism)


def test_large_decoded_input_is_not_cached_or_repartitioned(large):
    with cluster.CacheScope(large) as scope:
        assert (
            scope.rows is large
            and not large.is_cached
            and not scope.keep(large.select("x")).is_cached
        )
    assert cluster.spread(large) is large


@pytest.mark.parametrize("n_rows", [0, 100])
def test_small_input_is_cached(spark, n_rows):
    with cluster.CacheScope(vectors(spark, n_rows)) as scope:
        assert scope.rows.is_cached and scope.rows.count() == n_rows


@pytest.mark.parametrize("limits", [{}, {"max_bytes": 0}])
def test_skewed_input_is_repartitioned_evenly_and_cached(spark, limits, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(cluster, "MAX_SHARES_PER_SPLIT", 1)
    df = spark.range(100 * n_cores * (n_cores + 1), numPartitions=n_cores + 1)
    with cluster.CacheScope(df.where(f"id < {100 * n_cores}"), **limits) as scope:
        assert (
            scope.rows.is_cached
            and max(scope.rows.rdd.glom().map(len).collect()) == 100
        )
