"""Test that streams match the batch results regardless of arrival order, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tillwise.operators.cleaning import compute_revenue_cap
from tillwise.plans.live import run_stream
from tillwise.queries import evaluation, inputs, streams
from tillwise.sources import tables
from tillwise.sources.tables import stream_table, table_path
from tillwise.storage import total_bytes
from tillwise.streaming import live_table
from tillwise.streaming.customers import RepurchaseLabels
from tillwise.streaming.trading import DailyQuality, MonthlyRevenue

SQL_BY_STREAM = {
    "ingest": streams.MONTHLY_OUTCOMES_SQL,
    "revenue": streams.MONTHLY_COUNTRY_REVENUE_SQL,
    "quality": streams.DAILY_QUALITY_SQL,
    "profiles": streams.CUSTOMER_PROFILES_SQL,
    "labels": streams.FIRST_REPURCHASES_SQL,
    "progress": streams.LATEST_SEARCH_PROGRESS_SQL,
    "calibration": evaluation.CALIBRATION_WITH_BRIER_SQL,
}
NUM_INPUT_BATCHES = 4


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_running_stream_can_be_read_between_batches(spark, small_dir, tmp_path):
    revenue = MonthlyRevenue(spark, str(tmp_path), cap=None)
    query = revenue.start(
        stream_table(spark, small_dir, "invoice_lines"), every="1 second"
    )
    try:
        query.processAllAvailable()
        monthly_pdf = revenue.read().toPandas()
        assert query.isActive
    finally:
        query.stop()
    with_country_df = inputs.valid(spark, small_dir).dropna(subset="country")
    assert monthly_pdf["n_lines"].sum() == with_country_df.count()


def test_growing_state_uses_rocksdb_without_changing_session_conf(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    quality = DailyQuality(spark, str(tmp_path))
    query = quality.start(stream_table(spark, small_dir, "invoice_lines"))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf


def test_label_stream_requires_enrolled_customers(spark, small_dir, tmp_path):
    labels = RepurchaseLabels(spark, str(tmp_path), cap=None)
    with pytest.raises(RuntimeError, match="Enrol"):
        labels.start(stream_table(spark, small_dir, "invoice_lines"))


def test_backlog_is_read_in_size_bounded_partitions(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "STREAM_BYTES_PER_TASK", 10_000)
    original_conf = spark.conf.getAll
    partition_counts = []
    writer = stream_table(spark, small_dir, "invoice_lines").writeStream
    writer = writer.foreachBatch(
        lambda df, _: partition_counts.append(df.rdd.getNumPartitions())
    )
    query = writer.start(checkpointLocation=str(tmp_path))
    try:
        query.processAllAvailable()
        assert query.id in [active.id for active in spark.streams.active]
    finally:
        query.stop()
    assert (
        partition_counts[0]
        >= Path(table_path(small_dir, "invoice_lines")).stat().st_size / 10_000
        > 1
    )
    assert spark.conf.getAll == original_conf


def test_state_partition_count_scales_with_backlog_size(
    spark, small_dir, tmp_path, monkeypatch
):
    input_path = table_path(small_dir, "{invoice_lines}")
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        live_table, "STREAM_BYTES_PER_TASK", total_bytes(spark, input_path) / 4.5
    )
    quality_df = run_stream(spark, "quality", input_path, str(tmp_path))
    assert len(list(tmp_path.glob("quality/checkpoint/state/0/[0-9]*"))) == 5
    assert spark.conf.getAll == original_conf
    assert_matches_sql(quality_df, streams.DAILY_QUALITY_SQL, small_dir)
