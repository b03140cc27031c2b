"""Tests for streaming jobs with late-arriving data and failures between batch write and commit."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from layerlake.plans.publish import read_silver
from layerlake.streaming import layers
from layerlake.streaming.monitors import LandingSessions, StatusChanges
from layerlake.streaming.sinks import UpsertLog
from tests.comparing import create_df, collect_sorted
from tests.test_lake import (
    APRIL,
    COUNTS_SPEC,
    MARCH,
    PAGES_SCHEMA,
    make_page,
    read_bronze_ids,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs a stream to completion."""

    def append_and_run(start_query, schema, *rows):
        source_dir = str(tmp_path / "arrived")
        create_df(spark, rows, schema).write.parquet(source_dir, mode="append")
        start_query(
            spark.readStream.schema(schema).parquet(source_dir)
        ).awaitTermination()

    return append_and_run


def fail_once_after_call(monkeypatch, target, attr_name):
    """Patch a function so that its next call completes and then raises.

    Return a context manager that expects the resulting streaming query failure.
    """
    original_func = getattr(target, attr_name)

    def call_then_raise(*args):
        original_func(*args)
        monkeypatch.undo()
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, attr_name, call_then_raise)
    return pytest.raises(StreamingQueryException, match="stopped by the test")


def test_bronze_batch_replay_is_idempotent(lake, deliver, monkeypatch):
    def start_query(pages_df):
        return layers.stream_to_bronze(
            pages_df, [COUNTS_SPEC], lake, None, f"{lake.root}/checkpoint"
        )

    with fail_once_after_call(monkeypatch, layers, "append_pages"):
        deliver(start_query, PAGES_SCHEMA, make_page("a", APRIL, 1, 2))
    deliver(start_query, PAGES_SCHEMA, make_page("late", MARCH, 2))
    assert read_bronze_ids(lake) == [1, 2, 2]


def test_silver_reflects_latest_extract_despite_late_data(lake, deliver, monkeypatch):
    def start_query(bronze_df):
        return layers.stream_to_silver(
            bronze_df, COUNTS_SPEC, lake, f"{lake.root}/checkpoint"
        )

    schema = COUNTS_SPEC.bronze_schema.toDDL()
    deliver(start_query, schema, ("1", "5", "a", MARCH), ("2", "5", "a", MARCH))
    with fail_once_after_call(monkeypatch, layers, "publish_silver"):
        deliver(start_query, schema, ("1", "6", "c", APRIL))
    deliver(
        start_query,
        schema,
        ("2", "7", "z", MARCH),
        ("1", "7", "b", APRIL),
        ("3", "7", "b", APRIL),
    )
    assert collect_sorted(read_silver(lake, COUNTS_SPEC)) == [
        (1, 6, APRIL, "c"),
        (3, 7, APRIL, "b"),
    ]


def test_stream_does_not_retain_silver_snapshot_per_batch(spark, lake, tmp_path):
    schema = COUNTS_SPEC.bronze_schema.toDDL()
    source_dir = str(tmp_path / "arrived")
    for objectid in "123":
        create_df(spark, [(objectid, "5", objectid, MARCH)], schema).coalesce(
            1
        ).write.parquet(source_dir, mode="append")
    bronze_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    layers.stream_to_silver(
        bronze_df, COUNTS_SPEC, lake, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(lake.root).count() == 3
    )


def test_late_pages_update_and_retract_status_changes(
    spark, tmp_path, deliver, monkeypatch
):
    job = StatusChanges(spark, str(tmp_path / "job"))
    schema = "objectid string, status string, ingest_file string, ingest_ts string"
    with fail_once_after_call(monkeypatch, job.log, "upsert"):
        deliver(job.start, schema, ("1", "Open", "a", "T1"), ("1", "Closed", "a", "T3"))
    assert collect_sorted(job.result()) == [("1", "T3", "T1", "open", "closed")]
    deliver(job.start, schema, ("1", " closed", "b", "T2"), ("1", "loses", "A", "T1"))
    assert collect_sorted(job.result()) == [("1", "T2", "T1", "open", "closed")]
    deliver(job.start, schema, ("1", "CLOSED", "b", "T1"))
    assert collect_sorted(job.result()) == []


def test_late_file_merges_two_sessions(spark, tmp_path, deliver):
    job = LandingSessions(spark, str(tmp_path / "job"))
    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)

    def make_page_at(offset_minutes, *objectids):
        path, layer, ingest_ts, _, body = make_page(offset_minutes, MARCH, *objectids)
        return path, layer, ingest_ts, noon + timedelta(minutes=offset_minutes), body

    deliver(job.start, PAGES_SCHEMA, make_page_at(0, 1, 2), make_page_at(20))
    assert job.result().count() == 2
    deliver(job.start, PAGES_SCHEMA, make_page_at(10, 3))
    assert collect_sorted(job.result()) == [
        ("Counts", MARCH, noon, noon + timedelta(minutes=20), 3, 1, 3)
    ]


def test_upsert_log_reads_are_consistent_across_compactions(spark, tmp_path):
    log = UpsertLog(
        spark, str(tmp_path / "log"), "key int, value int", ["key"], fold_every=2
    )
    assert collect_sorted(log.read()) == []
    for batch_id in (0, 1, 1, 2, 3):
        log.upsert(
            create_df(
                spark, [(None, batch_id), (batch_id, batch_id)], "key int, value int"
            ),
            batch_id,
        )
    assert collect_sorted(log.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (None, 3)]
    assert len({file.split("/")[-2] for file in log.read().inputFiles()}) == 2

    # Retention may delete versions older than the last compaction.
    Path(log.table.versions()[0].folder, "_COMMITTED").unlink()
    assert collect_sorted(log.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (None, 3)]
