"""Stored tables must be identical regardless of input batching, ordering, duplicates or job interruptions."""

from contextlib import contextmanager
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorloom.plans import panel_store, scoring
from factorloom.queries import ingestion, ingestion_sql, monitors_sql
from factorloom.sources import feed as deliveries
from factorloom.sources import sinks
from factorloom.sources.batches import BatchStore
from factorloom.sources.forecasts import get_model_names
from factorloom.sources.panel import read_panel
from factorloom.sources.tables import read_table
from factorloom.streaming import feed, forecasts
from factorloom.streaming.streams import StreamJob
from tests.helpers import assert_same_rows, run_sql, to_pandas, write_tables
from tests.synthetic import TARGET

INVALID_DELIVERIES_SQL = f"SELECT delivery_id FROM {ingestion_sql.TYPED_DELIVERIES} WHERE id IS NULL OR eom IS NULL"


def make_shuffled_batches(data_dir: str, table_name: str, copies: int = 0) -> list:
    """Shuffle the table, append ``copies`` duplicate rows and split the result into three batches."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    return [
        table.take(indices)
        for indices in np.array_split(
            np.r_[shuffled_indices, shuffled_indices[:copies]], 3
        )
    ]


@contextmanager
def stopping_midway(monkeypatch, writer: str):
    """Simulate a killed job by patching ``writer`` to fail after a partial write, and expect that failure."""
    original_write = getattr(sinks, writer)

    def fail_after_partial_write(df, *args, **kwargs):
        original_write(df.limit(5), *args, **kwargs)
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, StreamingQueryException), match="made-up"
    ):
        patch.setattr(sinks, writer, fail_after_partial_write)
        yield


def run_stream_with_restart(
    batches, tmp_path, start_query, failure_context=None
) -> StreamJob:
    job = StreamJob(
        write_tables(tmp_path / "in", first=batches[0]),
        str(tmp_path / "out"),
        files_per_batch=1,
    )
    start_query(job).awaitTermination()
    write_tables(tmp_path / "in", second=batches[1], third=batches[2])
    if failure_context:
        with failure_context:
            start_query(job).awaitTermination()
    start_query(job).awaitTermination()
    start_query(job).awaitTermination()
    return job


def test_latest_versions(spark, data_dir, tmp_path, monkeypatch):
    value_cols = deliveries.get_value_columns(read_table(spark, data_dir, "panel_feed"))
    batches = make_shuffled_batches(data_dir, "panel_feed", copies=150)
    failure_context = stopping_midway(monkeypatch, "write_months")
    job = run_stream_with_restart(
        batches,
        tmp_path,
        lambda job: feed.upsert_latest_versions(spark, job, value_cols),
        failure_context,
    )
    expected = run_sql(data_dir, monitors_sql.STREAM_FEED_LATEST)
    assert_same_rows(
        feed.read_latest_versions(spark, job, value_cols).select(*expected.columns),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(job.path("rejected")).select("delivery_id"),
        run_sql(data_dir, INVALID_DELIVERIES_SQL),
    )


def test_scores(spark, data_dir, tiny_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    scoring.train_model(read_panel(spark, tiny_dir), model_dir)
    batches = make_shuffled_batches(data_dir, "panel_feed", copies=150)
    job = run_stream_with_restart(
        batches, tmp_path, lambda job: feed.score_deliveries(spark, job, model_dir)
    )
    valid_df = deliveries.parse_unique_deliveries(
        deliveries.filter_valid_keys(read_table(spark, data_dir, "panel_feed"))
    )
    expected = scoring.Scorer.load(spark, model_dir).score(
        valid_df, ["delivery_id", "id", "eom"]
    )
    assert_same_rows(feed.read_scores(spark, job), to_pandas(expected), rtol=0, atol=0)


def test_accuracy(spark, tiny_dir, tmp_path, monkeypatch):
    models = get_model_names(read_table(spark, tiny_dir, "forecasts"))
    batches = make_shuffled_batches(tiny_dir, "forecasts")
    failure_context = stopping_midway(monkeypatch, "write_parquet")
    job = run_stream_with_restart(
        batches,
        tmp_path,
        lambda job: forecasts.track_accuracy(spark, job, models),
        failure_context,
    )
    assert_same_rows(
        forecasts.read_accuracy(spark, job),
        run_sql(tiny_dir, monitors_sql.STREAM_FORECAST_ACCURACY),
    )


def test_returns(spark, tiny_dir, tmp_path, monkeypatch):
    models = get_model_names(read_table(spark, tiny_dir, "forecasts"))
    batches = make_shuffled_batches(tiny_dir, "forecasts")
    failure_context = stopping_midway(monkeypatch, "write_months")
    job = run_stream_with_restart(
        batches,
        tmp_path,
        lambda job: forecasts.track_returns(spark, job, models),
        failure_context,
    )
    assert_same_rows(
        forecasts.read_returns(spark, job),
        run_sql(tiny_dir, monitors_sql.STREAM_PORTFOLIO_RETURNS),
    )


def test_merge_feed_handles_out_of_order_rows_duplicates_and_retries(
    spark, data_dir, tmp_path, monkeypatch
):
    panel_df = read_panel(spark, data_dir)
    output_dir = str(tmp_path)
    first_batch, second_batch, third_batch = map(
        spark.createDataFrame, make_shuffled_batches(data_dir, "panel_feed", copies=150)
    )
    panel_store.merge_feed(panel_df, first_batch, output_dir)
    with stopping_midway(monkeypatch, "write_months"):
        panel_store.merge_feed(panel_df, second_batch, output_dir)
    merged_df = panel_store.merge_feed(
        panel_df, second_batch.union(third_batch), output_dir
    )
    expected = run_sql(data_dir, ingestion_sql.PANEL_UPSERT)
    assert_same_rows(merged_df.select(*expected.columns), expected)
    rejection_reasons = {
        row.reason for row in spark.read.parquet(f"{output_dir}/rejected").collect()
    }
    assert {"missing id", "missing or unreadable eom"} <= rejection_reasons
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected").select("delivery_id"),
        run_sql(data_dir, INVALID_DELIVERIES_SQL),
    )


def test_append_feed_is_idempotent_and_preserves_existing_files(
    spark, data_dir, tmp_path, monkeypatch, uncoalesced
):
    panel_df = read_panel(spark, data_dir)
    output_dir = str(tmp_path)
    original_move = BatchStore._move
    first_batch, second_batch, third_batch = map(
        spark.createDataFrame, make_shuffled_batches(data_dir, "panel_feed", copies=150)
    )

    def snapshot_files() -> set:
        return {
            (path.name, path.stat().st_mtime_ns)
            for path in (tmp_path / "appended_panel").glob("*.parquet")
        }

    def fail_after_first_file(store, file, target):
        original_move(store, file, target)
        if snapshot_files() != initial_files:
            raise InterruptedError("made-up stop")

    panel_store.append_feed(panel_df, first_batch, output_dir)
    initial_files = snapshot_files()
    with stopping_midway(monkeypatch, "write_parquet"):
        panel_store.append_feed(panel_df, third_batch, output_dir)
    assert snapshot_files() == initial_files
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchStore, "_move", fail_after_first_file)
        panel_store.append_feed(panel_df, second_batch, output_dir)
    assert len(snapshot_files() - initial_files) == 1
    panel_store.append_feed(panel_df, third_batch, output_dir)
    appended_df, _ = panel_store.append_feed(
        panel_df, first_batch.union(second_batch), output_dir
    )

    assert initial_files < snapshot_files()
    expected = run_sql(data_dir, ingestion_sql.PANEL_APPEND)[["eom", "n_rows"]]
    assert_same_rows(appended_df.groupBy("eom").count().toDF(*expected), expected)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected").select("delivery_id"),
        run_sql(data_dir, INVALID_DELIVERIES_SQL),
    )


def test_micro_batch_reads_only_affected_partitions_without_dataframe_checkpoint(
    spark, tmp_path, monkeypatch
):
    def ingest_month(month: date) -> None:
        columns = {
            "id": [1, 2],
            "eom": [month] * 2,
            "window_no": np.zeros(2, np.int32),
            TARGET: [0.0, 0.2],
        }
        write_tables(
            tmp_path / "in",
            **{str(month): columns | {"y_null": [0.0] * 2, "pred_a": [1.0, 2.0]}},
        )
        forecasts.track_returns(spark, job, ["a"]).awaitTermination()

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    job = StreamJob(str(tmp_path / "in"), str(tmp_path / "out"))
    ingest_month(date(2020, 1, 31))
    # Corrupt January's arrivals log so that any attempt to read it again fails.
    (january_log_file,) = (tmp_path / "out" / "arrivals").rglob("*.parquet")
    january_log_file.write_bytes(b"made up")
    ingest_month(date(2020, 2, 29))
    assert [
        row.ret for row in forecasts.read_returns(spark, job).collect()
    ] == pytest.approx([0.1, 0.1])


def test_panel_append_is_idempotent(spark, tiny_dir, tmp_path):
    for _ in range(2):
        monthly_counts = to_pandas(
            ingestion.panel_append(spark, tiny_dir, str(tmp_path))
        )
    saved_df = spark.read.parquet(str(tmp_path / "appended_panel"))
    assert saved_df.dtypes == read_table(spark, tiny_dir, "stock_panel").dtypes
    assert saved_df.count() == monthly_counts["n_rows"].sum()


def test_saved_finite_row_counts_match_report(spark, data_dir, tmp_path):
    report_df = ingestion.finite_rows_report(spark, data_dir, str(tmp_path))
    saved_counts_df = (
        spark.read.parquet(str(tmp_path / "finite_rows")).groupBy("split").count()
    )
    assert dict(saved_counts_df.collect()) == dict(
        report_df.select("split", "n_after").collect()
    )
