"""Tests for backlogs, old files and out-of-order input, using synthetic messages."""

import os
import time

import pyarrow.parquet as pq
import pytest

from galeworks.changes.envelopes import add_change_numbers, decode_published_rows
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.plans.sql import OUTPUT_COUNTS
from galeworks.plans.stack import Settings, Stack
from galeworks.schemas import ARRIVAL_ORDER, LONG, TIMESTAMP, record
from galeworks.sources.batches import Batch
from galeworks.sources.datasets import (
    BatchLimit,
    dataset_path,
    read_dataset,
    stream_dataset,
)
from galeworks.sources.specs import ALERTS_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.sources.topics import CHANGELOG_TOPIC, FolderTopic
from galeworks.streaming import changelog, queries, reorder
from galeworks.streaming.archives import Archive
from galeworks.streaming.runner import finish
from galeworks.streaming.sql import ALERT_TABLE_CHANGES
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_df,
    make_message,
    records,
    run_sql,
    values,
)
from tests.test_alerts import make_changelog_entry, make_alert_message

ONE_FILE_PER_BATCH = BatchLimit(size=1)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "data"), str(tmp_path / "out")


def distribute_across_files(source_dir, target_dir, dataset, files=3):
    """Distribute a dataset's rows round-robin so that each file spans the full time range."""
    table = pq.read_table(dataset_path(source_dir, dataset))
    for start in reversed(range(files)):
        add_parquet_file(
            target_dir, dataset, table.take(list(range(start, len(table), files)))
        )


def test_resumed_job_reads_file_with_year_old_mtime(spark, tmp_path, folders):
    data_dir, out_dir = folders
    add_parquet_file(data_dir, "stored_averages", [])
    for offset, temperature in enumerate((10, 20)):
        reading = {"temperature_c": temperature, "location": {"city": "A"}}
        add_parquet_file(
            data_dir, "observation_messages", [make_message(offset, reading)]
        )
        for backdated_file in tmp_path.glob(
            "data/observation_messages.parquet/part-001.parquet"
        ):
            os.utime(backdated_file, (0, time.time() - 365 * 86_400))
        averages_df = queries.daily_averages_job(spark, data_dir, out_dir)
    assert values(averages_df, "avg_temperature_c") == [(15.0,)]


def test_out_of_order_binlog_batches_are_published_in_order(spark, small_data, folders):
    data_dir, out_dir = folders
    distribute_across_files(small_data, data_dir, "alert_binlog")
    topic = FolderTopic(spark, out_dir, CHANGELOG_TOPIC, LOG_HEADERS)
    snapshot_df = read_dataset(spark, small_data, "alert_snapshot")
    binlog_df = stream_dataset(spark, data_dir, "alert_binlog", ONE_FILE_PER_BATCH)
    job = changelog.publish_changelog(
        snapshot_df, binlog_df, Changelog(topic), f"{out_dir}/progress"
    )
    finish(job)
    assert job.query.lastProgress["batchId"] == 2
    consumed = records(topic.read(), "msg_key", *ARRIVAL_ORDER)
    assert consumed == records(topic.read(), "msg_key", "log_pos", "step")
    assert len(consumed) == queries.changelog_job(spark, small_data).count()


def test_out_of_order_alert_batches_produce_same_changelog(spark, small_data, folders):
    data_dir, out_dir = folders
    distribute_across_files(small_data, data_dir, "alert_messages")
    table = ParquetTable(spark, out_dir, ALERTS_SPEC)
    table.create(read_dataset(spark, small_data, "stored_alerts"))
    topic = FolderTopic(spark, out_dir, CHANGELOG_TOPIC)
    messages_df = stream_dataset(spark, data_dir, "alert_messages", ONE_FILE_PER_BATCH)
    finish(
        changelog.store_and_publish(
            messages_df, table, Changelog(topic), f"{out_dir}/progress"
        )
    )
    published_df = decode_published_rows(add_change_numbers(topic.read()), "change_no")
    assert_same_rows(published_df, run_sql(ALERT_TABLE_CHANGES, small_data))


def test_full_stack_output_counts_are_unchanged_with_small_batches(
    spark, small_data, folders
):
    data_dir, out_dir = folders
    distribute_across_files(small_data, data_dir, "station_responses", files=2)
    responses = pq.read_table(dataset_path(small_data, "alert_responses")).sort_by(
        "response_id"
    )
    for half in (responses[: len(responses) // 2], responses[len(responses) // 2 :]):
        add_parquet_file(data_dir, "alert_responses", half)
    stack = Stack(spark, out_dir, Settings(batch_limit=ONE_FILE_PER_BATCH))
    stack.run(read_dataset(spark, small_data, "locations"), data_dir)
    assert_same_rows(stack.output_counts(), run_sql(OUTPUT_COUNTS, small_data))


def test_reorder_buffer_delays_rows_and_emits_same_rows_on_retry(spark, tmp_path):
    schema = record(n=LONG, time=TIMESTAMP)
    emitted_by_batch = {}

    def check_batch(batch_df, batch):
        emitted = [n for (n,) in values(batch_df, "n")]
        assert emitted_by_batch.setdefault(batch.number, emitted) == emitted

    for batch_id, seconds in enumerate([(10, 30, None), (25, 40), (5, 59)]):
        rows = (
            {"n": n, "time": n and at(f"2024-01-01T00:00:{n:02d}")} for n in seconds
        )
        rows = make_df(spark, schema, *rows)
        for _ in range(2):
            reorder._ReorderBuffer(rows, "time", check_batch, str(tmp_path)).take(
                rows, Batch("s", batch_id), 10
            )
    assert emitted_by_batch == {0: [10], 1: [None, 25, 30], 2: [5, 40]}


def test_late_binlog_entry_is_written_to_rejects_and_does_not_restore_deleted_row(
    spark, folders
):
    data_dir, out_dir = folders
    add_parquet_file(data_dir, "alert_snapshot", [])
    row_image = {"alert_id": "A"}
    entries = [
        make_changelog_entry(n, op) | {"row_before": row_image, "row_after": row_image}
        for n, op in enumerate("cud")
    ]
    replica = ParquetTable(spark, out_dir, changelog.REPLICA_SPEC).create()
    topic = FolderTopic(spark, out_dir, CHANGELOG_TOPIC, LOG_HEADERS)
    for batch in ([entries[0], entries[2]], [entries[1]]):
        add_parquet_file(data_dir, "alert_binlog", batch)
        published_df = queries.changelog_job(spark, data_dir, out_dir)
        finish(
            changelog.maintain_replica(
                topic.stream(), replica, f"{out_dir}/replica-progress"
            )
        )
    assert (published_df.count(), replica.read().count()) == (4, 0)
    rejects_path = ParquetTable(
        spark, f"{out_dir}/progress", changelog.PUBLISHED_SPEC
    ).rejects_path
    assert values(spark.read.parquet(f"{rejects_path}/*"), "log_pos", "reasons") == [
        (1, ["overtaken"])
    ]


def test_late_alert_is_written_to_rejects_instead_of_published(spark, folders):
    data_dir, out_dir = folders
    add_parquet_file(data_dir, "stored_alerts", [])
    for minute, city in ((2, "later"), (1, "earlier")):
        add_parquet_file(
            data_dir, "alert_messages", [make_alert_message(minute, city, "Severe")]
        )
        published_df = queries.alerts_to_changelog_job(spark, data_dir, out_dir)
    assert values(published_df, "op", "city") == [("c", "later")]
    rejects_df = spark.read.parquet(
        f"{ParquetTable(spark, out_dir, ALERTS_SPEC).rejects_path}/*"
    )
    assert values(rejects_df, "city", "reasons") == [("earlier", ["overtaken"])]


def test_minute_counts_resume_from_checkpoint(spark, folders):
    data_dir, out_dir = folders
    for seq, fetch_time in enumerate(("10:00:01", "10:00:05", "10:01:30")):
        add_parquet_file(
            data_dir,
            "alert_records",
            [{"seq": seq, "fetched_at": f"2024-01-08T{fetch_time}"}] * 2,
        )
        counts_df = queries.stream_alert_minute_counts(spark, data_dir, out_dir)
    assert values(counts_df, "window_start", "row_count") == [
        (at("2024-01-08T10:00:00"), 4),
        (at("2024-01-08T10:01:00"), 2),
    ]


def test_archive_appends_in_order_and_quarantines_malformed_messages(spark, folders):
    data_dir, out_dir = folders
    existing_rows = [{"seq": 70, "station_id": "old"}] * 2
    add_parquet_file(data_dir, "observations", existing_rows)
    for dataset in ("alert_records", "alert_messages"):
        add_parquet_file(data_dir, dataset, [])
    add_parquet_file(
        data_dir,
        "observation_messages",
        [make_message(3, {"station_id": "b"}), make_message(2, "[]")],
    )
    add_parquet_file(
        data_dir, "observation_messages", [make_message(1, {"station_id": "a"})]
    )
    first_run_rows = values(
        queries.topic_archive_job(spark, data_dir, out_dir), "seq", "subject_id"
    )
    add_parquet_file(data_dir, "observation_messages", [make_message(4, {})])
    for _ in range(2):
        appended_rows = values(
            queries.topic_archive_job(spark, data_dir, out_dir), "seq", "subject_id"
        )
    assert appended_rows[:2] == first_run_rows and [
        station for _, station in appended_rows
    ] == ["a", "b", None]
    archived_rows = values(
        read_dataset(spark, out_dir, "observations"), "seq", "station_id"
    )
    assert archived_rows == [(70, "old"), (70, "old"), *appended_rows]
    quarantined_df = Archive(spark, out_dir, "observations").quarantine.read()
    assert values(quarantined_df, "msg_value", "reason") == [("[]", "not_object")]
