"""Test the alert job alongside backfills and external writers, using synthetic alerts."""

import time
from datetime import datetime, timezone

import pytest

from galeworks.changes.outside import MirrorMonitor
from galeworks.functions.times import timestamp_literal
from galeworks.plans.maintenance import backfill_alerts
from galeworks.plans.stack import Settings, Stack
from galeworks.schemas import ARCHIVED_ALERT_SCHEMA, MESSAGE_SCHEMA, STORED_ALERT_SCHEMA
from galeworks.sources.specs import ALERTS_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.streaming.runner import finish, stop
from tests.support import at, make_df, records, values
from tests.test_alerts import make_alert_message


@pytest.fixture
def shared(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "shared"), ALERTS_SPEC).create()


@pytest.fixture
def stack(spark, tmp_path, shared):
    return Stack(spark, str(tmp_path / "home"), Settings(capture_interval=0), shared)


def ingest_alert(stack, minute, city, **fields):
    message_df = make_df(
        stack.spark,
        MESSAGE_SCHEMA,
        make_alert_message(minute, city, "Extreme", **fields),
    )
    stack.alert_topic.publish(message_df, f"minute-{minute}")
    finish(stack.start_alerts())


def read_logged_changes(stack):
    entries = records(stack.journal.read(), "log_pos")
    return [
        (e["op"], e["origin"], (e["row_after"] or e["row_before"])["city"])
        for e in entries
    ]


def test_backfill_replaces_row_and_is_overwritten_by_newer_messages(spark, tmp_path):
    stack = Stack(spark, str(tmp_path))
    old_alert = {
        "seq": 1,
        "arrival_ts": at("2024-01-10T00:00:00"),
        "id": "A",
        "severity": "Moderate",
    }
    archive_df = make_df(spark, ARCHIVED_ALERT_SCHEMA, old_alert)
    now = timestamp_literal("2030-01-01T00:00:00Z")
    for minute in (1, 2):
        backfill_alerts(archive_df, stack.alerts, now, stack.journal.record)
        assert values(stack.alerts.read(), "severity") == [("Moderate",)]
        ingest_alert(stack, minute, "a")
        assert values(stack.alerts.read(), "severity") == [("Extreme",)]
    assert [op for op, _, _ in read_logged_changes(stack)] == ["c", "u", "u", "u"]


def test_later_messages_apply_on_top_of_external_writes(spark, stack, shared):
    ingest_alert(stack, 1, "a")
    shared.upsert(
        make_df(spark, STORED_ALERT_SCHEMA, {"alert_id": "A", "city": "edited"})
    )
    ingest_alert(stack, 2, "b")
    shared.delete(shared.read())
    ingest_alert(stack, 3, "c")
    assert read_logged_changes(stack) == [
        ("c", "job", "a"),
        ("u", "other", "edited"),
        ("u", "job", "b"),
        ("d", "other", "b"),
        ("c", "job", "c"),
    ]
    assert values(shared.read(), "city", "insert_time") == [
        ("c", at("2024-01-22T10:03:00"))
    ]


def test_idle_live_job_captures_external_changes_without_writing_back(
    spark, tmp_path, shared
):
    stack = Stack(
        spark, str(tmp_path / "home"), Settings(live=True, capture_interval=0.1), shared
    )
    job = stack.start_alerts()
    try:
        shared.upsert(
            make_df(spark, STORED_ALERT_SCHEMA, {"alert_id": "B", "city": "b"})
        )
        version = shared.version
        time.sleep(0.1)
        job.meanwhile()
    finally:
        stop(job)
    assert read_logged_changes(stack) == [("c", "other", "b")]
    assert shared.version == version


def test_interrupted_batch_is_not_captured_as_external_write(
    stack, shared, monkeypatch
):
    original_upsert = shared.upsert

    def upsert_then_fail(df):
        original_upsert(df)
        raise RuntimeError("a made-up stop")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(shared, "upsert", upsert_then_fail)
        ingest_alert(stack, 1, "a")
    MirrorMonitor(stack.alerts, stack.journal, 0).poll()
    finish(stack.start_alerts())
    assert read_logged_changes(stack) == [("c", "job", "a")]
    assert values(stack.alerts.read(), "city") == [("a",)]


def test_wall_clock_and_drop_offsets_settings_are_independent(spark, tmp_path):
    started_at = datetime.now(timezone.utc).replace(microsecond=0)
    actual = []
    for setting in ("alert_wall_clock", "drop_offsets"):
        stack = Stack(spark, str(tmp_path / setting), Settings(**{setting: True}))
        ingest_alert(stack, 1, "a", expires="2024-01-22T12:00:00-05:00")
        (row,) = records(stack.alerts.read())
        actual.append(
            (row["is_active"], row["expires"].hour, row["insert_time"] >= started_at)
        )
    assert actual == [(False, 17, True), (True, 12, False)]
