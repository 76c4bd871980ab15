"""Test end-to-end query properties: physical plans, Spark job counts, scan pruning and absence of look-ahead bias."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.operators import association
from factorloom.operators.recipes import IMPUTE_ONLY
from factorloom.plans.holdout import Holdout
from factorloom.plans.walk_forward import Layout, WalkForward
from factorloom.queries import (
    calendars,
    dimensions,
    ingestion,
    portfolios,
    preparation,
    regressions,
)
from factorloom.sources import sinks
from factorloom.sources.panel import read_panel
from tests.helpers import assert_same_rows, to_pandas, write_tables
from tests.synthetic import SYNTHETIC_FEATURES, TARGET, make_synthetic_panel


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        ingestion.panel_load,
        preparation.design_matrix,
        preparation.pair_interactions,
        preparation.weighted_features,
        preparation.country_one_hot,
        calendars.window_assign,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, capsys, query
):
    assert not re.search(
        r"\bExchange|Python|Arrow|Pandas",
        get_query_plan(query(spark, tiny_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        portfolios.rank_weights,
        portfolios.model_scorecard,
        regressions.entity_mean_forecast,
    ],
)
def test_queries_use_only_equi_joins(spark, tiny_dir, capsys, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        get_query_plan(query(spark, tiny_dir), capsys),
    )


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir, capsys):
    plan = get_query_plan(regressions.entity_mean_forecast(spark, tiny_dir), capsys)
    assert f"ReadSchema: struct<id:bigint,eom:date,{TARGET}:double>" in plan
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(eom,2024-12-31\)", plan)


def test_large_panel_is_preprocessed_directly_from_pruned_scan(
    spark, planted_dir, capsys, monkeypatch
):
    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    with WalkForward(read_panel(spark, planted_dir)) as walk_forward:
        plan = get_query_plan(
            walk_forward.rows_of(walk_forward.evaluation, "test"), capsys
        )
    assert not re.search(r"\bExchange|InMemoryTableScan|Python|Arrow", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(eom,2019-01-31\)", plan)


def test_month_filters_are_pushed_down_for_trading_day_dates(
    spark, tmp_path, capsys, monkeypatch
):
    def get_pushed_filters(df) -> str:
        return re.search("PushedFilters: .*", get_query_plan(df, capsys))[0]

    rows = make_synthetic_panel(3)
    trading_day_rows = rows.assign(
        eom=[row.eom - timedelta(row.id) for row in rows.itertuples()]
    )
    panel = read_panel(spark, write_tables(tmp_path, stock_panel=trading_day_rows))
    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    with WalkForward(panel, Layout(recipe=IMPUTE_ONLY)) as walk_forward, Holdout(
        panel, IMPUTE_ONLY
    ) as holdout:
        dfs_by_years = {
            (2019, 2020): walk_forward.rows_of(walk_forward.evaluation, "test"),
            (2016, 2018): holdout.prepared("valid"),
        }
    for (first_year, last_year), df in dfs_by_years.items():
        assert f"GreaterThanOrEqual(eom,{first_year}-01-01)" in get_pushed_filters(df)
        assert f"LessThanOrEqual(eom,{last_year}-12-31)" in get_pushed_filters(df)
        assert df.count() == 3 * 12 * (last_year - first_year + 1)
    assert panel.roles.restore(panel.cleaned()).columns == list(rows)


def test_lookup_table_is_broadcast_only_below_size_limit(spark, capsys, monkeypatch):
    large_df = spark.range(10**9)
    lookup_df = spark.range(10**7).where("id < 100")
    assert "BroadcastHashJoin" in get_query_plan(
        large_df.join(cluster.broadcast_if_small(lookup_df), "id"), capsys
    )
    oversized_df = cluster.broadcast_if_small(
        lookup_df, extra_bytes=F.lit(cluster.MAX_BROADCAST_BYTES // 50)
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        large_df.join(oversized_df, "id"), capsys
    )


def test_each_saved_split_pushes_down_its_date_range(
    spark, planted_dir, tmp_path, monkeypatch
):
    original_write = sinks.write_parquet
    pushed_filters = {}

    def spy_write(df, path):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        pushed_filters[path.rpartition("/")[2]] = re.search("PushedFilters: .*", plan)[
            0
        ]
        return original_write(df, path)

    monkeypatch.setattr(cluster, "splits_per_core", lambda scan: 1000.0)
    monkeypatch.setattr(sinks, "write_parquet", spy_write)
    preparation.prepare_splits_log_first(spark, planted_dir, str(tmp_path))
    assert "LessThanOrEqual(eom,2015-12-31)" in pushed_filters["train"]
    assert (
        "GreaterThan(eom,2015-12-31)" in pushed_filters["valid"]
        and "LessThanOrEqual(eom,2018-12-31)" in pushed_filters["valid"]
    )
    assert "GreaterThan(eom,2018-12-31)" in pushed_filters["test"]


def test_association_matrix_reads_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr(
        "id AS a", "id % 7 AS b", "string(id % 2) AS c", "id < 30 AS d"
    )
    assert (
        association.association_matrix(df.mapInArrow(count_rows, df.schema)).count()
        == 16
    )
    assert rows_read.value == 100


def test_read_panel_does_not_modify_session_config(spark, tiny_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_panel(session, tiny_dir)
    assert session.conf.getAll == original_conf


def test_job_count_does_not_scale_with_window_count(spark, planted_dir, count_jobs):
    def run_and_count_windows(step: int) -> int:
        with WalkForward(
            read_panel(spark, planted_dir), Layout(12, 3, step)
        ) as walk_forward:
            walk_forward.cluster_factors(3).collect()
        return len(walk_forward.schedule.folds)

    (base_windows, base_jobs), (scaled_windows, scaled_jobs) = count_jobs(
        lambda: run_and_count_windows(36)
    ), count_jobs(lambda: run_and_count_windows(3))
    assert scaled_windows == 8 * base_windows and scaled_jobs <= base_jobs + 2


def test_future_rows_do_not_leak_into_earlier_results(spark, planted_dir, tmp_path):
    panel = make_synthetic_panel()
    is_future = pd.to_datetime(panel["eom"]) >= "2020-07-01"
    panel.loc[is_future, [TARGET, *SYNTHETIC_FEATURES]] = np.random.default_rng(
        0
    ).lognormal(3, 2, (is_future.sum(), 10))
    perturbed_dir = write_tables(tmp_path, stock_panel=panel)
    for query in (
        regressions.expanding_ridge_forecast,
        regressions.rolling_ridge_forecast,
        dimensions.pca_project,
    ):
        baseline_df, perturbed_df = (
            query(spark, input_dir).where("eom < '2020-07-01'")
            for input_dir in (planted_dir, perturbed_dir)
        )
        assert_same_rows(perturbed_df, to_pandas(baseline_df), rtol=1e-9)
