"""Tests for the alert table and its changelog, using synthetic alerts."""

import json

import pytest

from galeworks.alerts.enrichment import enrich_alerts, enrich_wall_clock_alerts
from galeworks.alerts.queries import alert_rejects
from galeworks.changes import queries as changes
from galeworks.changes.journal import Journal
from galeworks.functions.severity import is_serious
from galeworks.functions.times import timestamp_literal
from galeworks.plans import maintenance
from galeworks.schemas import ARCHIVED_ALERT_SCHEMA, ARRIVAL_ORDER, STORED_ALERT_SCHEMA
from galeworks.sources.datasets import read_dataset, stream_dataset
from galeworks.sources.specs import ALERTS_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.sources.topics import CHANGELOG_TOPIC, FolderTopic
from galeworks.streaming import queries as streaming
from galeworks.streaming.alerts import store_alerts
from galeworks.streaming.changelog import REPLICA_SPEC, maintain_replica
from galeworks.streaming.runner import finish
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_df,
    make_message,
    records,
    values,
)

NOON = "2024-01-15T12:00:00Z"

# effective, expires, then (is_active, duration in hours) with UTC offsets applied and dropped.
TIMING_CASES = [
    (NOON, "2024-01-15T13:30:00Z", True, 1.5, True, 1.5),
    ("2024-01-15T10:00:00Z", NOON, False, 2.0, False, 2.0),
    ("2024-01-15T06:00:00-05:00", "2024-01-15T09:00:00-05:00", True, 3.0, False, 3.0),
    ("2024-03-10T00:00:00-05:00", "2024-03-10T06:00:00-04:00", False, 5.0, False, 6.0),
    (None, None, True, None, True, None),
    ("2024-01-15T10:00:00Z", None, True, None, True, None),
    ("2024-01-15T10:00:00Z", "soon", None, None, None, None),
    ("2024-01-16T10:00:00Z", "soon", False, None, False, None),
    ("2024-01-15T14:00:00Z", "2024-01-15T13:00:00Z", False, -1.0, False, -1.0),
]


def test_status_and_duration_with_and_without_offsets(spark):
    rows = (
        {"seq": n, "severity": "Severe", "effective": case[0], "expires": case[1]}
        for n, case in enumerate(TIMING_CASES)
    )
    alerts_df = make_df(spark, ARCHIVED_ALERT_SCHEMA, *rows)
    utc_rows = records(
        enrich_alerts(alerts_df, timestamp_literal(NOON), ["seq"]), "seq"
    )
    wall_clock_rows = records(
        enrich_wall_clock_alerts(alerts_df, timestamp_literal(NOON)), "seq"
    )
    for case, *actual_rows in zip(TIMING_CASES, utc_rows, wall_clock_rows, strict=True):
        timing = [
            row[name]
            for row in actual_rows
            for name in ("is_active", "alert_duration_hours")
        ]
        assert timing == list(case[2:])
        assert actual_rows[1]["status_differs"] == (case[2] != case[4])


def make_alert_message(minute, city, severity, **overrides):
    alert = {
        "id": "A",
        "city": city,
        "severity": severity,
        "fetched_at": str(minute),
        **overrides,
    }
    return make_message(minute, alert, f"2024-01-22T10:{minute:02d}:00.750000")


@pytest.fixture
def folders(tmp_path):
    data_dir = str(tmp_path / "data")
    add_parquet_file(data_dir, "stored_alerts", [])
    return data_dir, str(tmp_path / "out")


def test_changelog_skips_no_op_updates_and_replica_matches_table(
    spark, tmp_path, folders
):
    data_dir, out_dir = folders
    first_batch = [
        make_alert_message(1, "a", "Moderate"),
        make_alert_message(2, "a", "Moderate"),
        make_alert_message(3, "a", "Severe"),
    ]
    second_batch = [
        make_alert_message(0, "late", "Severe"),
        make_alert_message(4, "b", "Severe"),
        make_alert_message(5, "b", "Minor"),
    ]
    for batch in (first_batch, second_batch):
        add_parquet_file(data_dir, "alert_messages", batch)
        published_df = streaming.alerts_to_changelog_job(spark, data_dir, out_dir)
    assert values(published_df, "change_no", "op", "city", "severity") == [
        (1, "c", "a", "Moderate"),
        (2, "d", "a", "Moderate"),
        (3, "c", "a", "Severe"),
        (4, "d", "a", "Severe"),
        (5, "c", "b", "Severe"),
    ]
    assert set(values(published_df, "insert_time")) == {(at("2024-01-22T10:01:00"),)}

    replica = ParquetTable(spark, str(tmp_path), REPLICA_SPEC).create()
    topic = FolderTopic(spark, out_dir, CHANGELOG_TOPIC)
    finish(maintain_replica(topic.stream(), replica, str(tmp_path / "progress")))
    assert_same_rows(replica.read(), ParquetTable(spark, out_dir, ALERTS_SPEC).read())


def test_upsert_preserves_null_insert_time_and_writes_rejects(spark, folders):
    data_dir, out_dir = folders
    add_parquet_file(data_dir, "stored_alerts", [{"alert_id": "A", "headline": "old"}])
    invalid_messages = [
        make_alert_message(2, "x" * 51, "Severe"),
        make_alert_message(3, "a", "Severe", id=None),
    ]
    minor_message = make_alert_message(4, "x" * 51, "Minor")
    add_parquet_file(
        data_dir,
        "alert_messages",
        [make_alert_message(1, "x" * 50, "Severe"), *invalid_messages, minor_message],
    )
    stored_df = streaming.alerts_job(spark, data_dir, out_dir)
    assert values(stored_df, "city", "headline", "insert_time") == [
        ("x" * 50, None, None)
    ]
    rejects_df = spark.read.parquet(
        f"{ParquetTable(spark, out_dir, ALERTS_SPEC).rejects_path}/*"
    )
    assert values(rejects_df, "msg_offset", "reasons") == [
        (2, ["city_too_long"]),
        (3, ["id_null"]),
    ]


def test_deleted_alert_is_reinserted_only_by_newer_message(spark, folders):
    data_dir, out_dir = folders
    table = ParquetTable(spark, out_dir, ALERTS_SPEC).create()
    journal = Journal(spark, f"{out_dir}/journal")

    def ingest_alert(minute):
        add_parquet_file(
            data_dir,
            "alert_messages",
            [make_alert_message(minute, "a", "Severe", expires=NOON)],
        )
        messages_df = stream_dataset(spark, data_dir, "alert_messages")
        finish(store_alerts(messages_df, table, f"{out_dir}/progress", journal.record))

    ingest_alert(5)
    sweep_df = maintenance.sweep_alerts(table, journal, timestamp_literal(NOON))
    assert values(sweep_df, "action") == [("deleted",)]
    ingest_alert(4)
    assert table.read().count() == 0
    ingest_alert(6)
    assert values(table.read(), "insert_time") == [(at("2024-01-22T10:06:00"),)]
    assert [entry["op"] for entry in records(journal.read(), "log_pos")] == [
        "c",
        "d",
        "c",
    ]


def test_sweep_and_backfill_are_idempotent(spark, small_data, tmp_path):
    stored_df = read_dataset(spark, small_data, "stored_alerts")
    archive_df = read_dataset(spark, small_data, "alert_records")
    table = ParquetTable(spark, str(tmp_path), ALERTS_SPEC).create(stored_df)
    journal = Journal(spark, str(tmp_path / "journal"))

    maintenance.backfill_alerts(
        archive_df, table, timestamp_literal("2024-01-10T00:00:00Z")
    )
    first_backfill_df = table.read()
    maintenance.backfill_alerts(
        archive_df, table, timestamp_literal("2024-01-10T00:00:00Z"), journal.record
    )
    assert_same_rows(table.read(), first_backfill_df)
    assert journal.read().count() == 0

    first_sweep_df = maintenance.sweep_alerts(table, journal, timestamp_literal(NOON))
    journal_df = journal.read().replace({"u": "refreshed", "d": "deleted"}, subset="op")
    changed_alerts = values(
        first_sweep_df.filter("action <> 'kept'"), "alert_id", "action"
    )
    assert {action for _, action in changed_alerts} == {"refreshed", "deleted"}
    assert values(journal_df, "alert_id", "op") == changed_alerts
    second_sweep_df = maintenance.sweep_alerts(table, journal, timestamp_literal(NOON))
    assert (
        values(second_sweep_df, "action")
        == [("kept",)] * first_sweep_df.filter("action <> 'deleted'").count()
    )


def test_validation_writes_each_serious_record_as_valid_or_rejected(
    spark, rough_data, tmp_path
):
    alert_rejects(spark, rough_data, str(tmp_path))
    written_df = spark.read.schema(ARCHIVED_ALERT_SCHEMA).parquet(str(tmp_path / "*"))
    assert_same_rows(
        written_df,
        read_dataset(spark, rough_data, "alert_records").filter(is_serious()),
    )


def test_full_envelopes_round_trip_in_log_order(spark, rough_data, tmp_path):
    def to_json_dict(row_image):
        if row_image is None:
            return None
        return {
            name: f"{value:%Y-%m-%d %H:%M:%S}" if hasattr(value, "tzinfo") else value
            for name, value in row_image.items()
        }

    entries_by_pos = {
        row["log_pos"]: row
        for row in records(read_dataset(spark, rough_data, "alert_binlog"))
    }
    published = records(
        changes.changelog_full_envelopes(spark, rough_data, str(tmp_path)), "log_pos"
    )
    assert [row["log_pos"] for row in published] == sorted(entries_by_pos)
    for row in published:
        entry = entries_by_pos[row["log_pos"]]
        assert (row["msg_key"], row["op"]) == (entry["alert_id"], entry["op"])
        assert json.loads(row["msg_value"]) == {
            "before": None if entry["op"] == "c" else to_json_dict(entry["row_before"]),
            "after": None if entry["op"] == "d" else to_json_dict(entry["row_after"]),
            "op": entry["op"],
        }

    topic_df = FolderTopic(spark, str(tmp_path), CHANGELOG_TOPIC).read()
    consumed = [
        row["msg_value"] for row in records(topic_df, "msg_key", *ARRIVAL_ORDER)
    ]
    assert consumed == [
        row["msg_value"] for row in sorted(published, key=lambda row: row["msg_key"])
    ]


def test_compacted_changelog_replays_to_same_table(spark, small_data, tmp_path):
    changes.changelog_compact(
        spark, small_data, str(tmp_path / "changelog_messages.parquet")
    )
    assert_same_rows(
        streaming.stream_alert_replica(spark, str(tmp_path)),
        streaming.stream_alert_replica(spark, small_data),
    )


def make_changelog_entry(log_pos, op, before=None, after=None):
    row_images = {
        "row_before": before and {"city": before},
        "row_after": after and {"city": after},
    }
    committed_at = at("2023-12-30T00:00:00")
    return {
        "log_pos": log_pos,
        "committed_at": committed_at,
        "op": op,
        "alert_id": "A",
        **row_images,
    }


def test_empty_snapshot_replays_full_binlog_and_audit_detects_gaps(spark, tmp_path):
    data_dir = str(tmp_path)
    add_parquet_file(data_dir, "alert_snapshot", [])
    entries = [
        make_changelog_entry(-5, "u", "a", "b"),
        make_changelog_entry(2, "u", "b", "c"),
        make_changelog_entry(3, "x", "c", "z"),
        make_changelog_entry(4, "u", "lost", "d"),
        make_changelog_entry(5, "c", after="e"),
        make_changelog_entry(6, "d", "e"),
        make_changelog_entry(7, "c", after="f"),
    ]
    add_parquet_file(data_dir, "alert_binlog", entries * 2)
    audit_df = changes.binlog_continuity_audit(spark, data_dir)
    assert values(audit_df, "log_pos", "problem", "previous_pos") == [
        (-5, "row_missing", None),
        (4, "image_differs", 2),
        (5, "row_exists", 4),
    ]
    versions = values(
        changes.alert_versions(spark, data_dir), "version_no", "city", "ended_by"
    )
    assert versions == [
        (1, "b", "u"),
        (2, "c", "u"),
        (3, "d", "c"),
        (4, "e", "d"),
        (5, "f", None),
    ]
    assert values(changes.alert_table_as_of(spark, data_dir), "alert_id", "city") == [
        ("A", "f")
    ]
    assert streaming.changelog_job(spark, data_dir).count() == 9


def test_restart_with_newer_snapshot_keeps_initial_snapshot_position(spark, folders):
    data_dir, out_dir = folders
    add_parquet_file(
        data_dir, "alert_snapshot", [{"alert_id": "A", "city": "a", "snapshot_pos": 1}]
    )
    add_parquet_file(
        data_dir, "alert_binlog", [make_changelog_entry(1, "c", after="a")]
    )
    streaming.changelog_job(spark, data_dir, out_dir)
    add_parquet_file(data_dir, "alert_snapshot", [{"alert_id": "B", "snapshot_pos": 9}])
    add_parquet_file(data_dir, "alert_binlog", [make_changelog_entry(2, "d", "a")])
    published_df = streaming.changelog_job(spark, data_dir, out_dir)
    assert published_df.columns[4:] == STORED_ALERT_SCHEMA.names
    assert values(published_df, "log_pos", "msg_key", "op") == [
        (1, "A", "c"),
        (2, "A", "d"),
    ]
