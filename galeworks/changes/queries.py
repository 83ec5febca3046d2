"""Queries on the alert table's snapshot, binlog and published changelog in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.alerts.enrichment import enrich_alerts
from galeworks.alerts.queries import DEFAULT_AS_OF
from galeworks.changes import capture, envelopes, log
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.functions.severity import is_serious
from galeworks.functions.times import timestamp_literal
from galeworks.schemas import ALERT_KEY, STRING, record
from galeworks.session import cached, new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets, materialize_parquet
from galeworks.sources.topics import CHANGELOG_TOPIC, FolderTopic


def _read_snapshot_and_binlog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_datasets(spark, data_dir, "alert_snapshot", "alert_binlog")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes, with full row images, from two versions of the table."""
    old, new = read_datasets(spark, data_dir, "alert_snapshot", "stored_alerts")
    return capture.explode_row_images(capture.diff_versions(old, new, ALERT_KEY))


def changes_from_upserts(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Derive the ordered row changes produced by upserting the archived serious alerts."""
    records = read_dataset(spark, data_dir, "alert_records").filter("id IS NOT NULL")
    upserts = enrich_alerts(
        records.filter(is_serious()), timestamp_literal(as_of), ["seq"]
    )
    return capture.explode_row_images(
        capture.derive_upsert_changes(upserts, ALERT_KEY, ["seq"]), "seq"
    )


def changelog_full_envelopes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish binlog entries as keyed JSON messages, with both row images for each update."""
    out = out or new_scratch_path(spark, "envelopes")
    topic = FolderTopic(spark, out, CHANGELOG_TOPIC, record(LOG_HEADERS, op=STRING))
    entries = log.get_entries_after(
        read_dataset(spark, data_dir, "alert_binlog"), cut=None
    )
    with cached(entries.dropDuplicates(["log_pos"])) as changes:
        Changelog(topic, split_updates=False).publish(changes, "log", log.LOG_ORDER)
    return topic.read().select("log_pos", "msg_key", "op", "msg_value")


def changelog_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published changelog as typed row images, skipping malformed messages."""
    changes = envelopes.decode_changes(
        read_dataset(spark, data_dir, "changelog_messages")
    )
    return capture.explode_row_images(
        changes, "msg_partition", "msg_offset", "arrival_ts"
    )


def changelog_rejoin_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge split updates into single changes, distinguishing them from real deletes and inserts."""
    return envelopes.rejoin_updates(read_dataset(spark, data_dir, "changelog_messages"))


def changelog_compact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a compacted changelog with the latest message per alert, to bootstrap new consumers."""
    compacted = envelopes.compact_changelog(
        read_dataset(spark, data_dir, "changelog_messages")
    )
    messages = compacted.selectExpr(
        "alert_id AS msg_key", f"'{CHANGELOG_TOPIC}' AS topic", "*"
    )
    return materialize_parquet(
        messages, out or new_scratch_path(spark, "compacted")
    ).select(*compacted.columns)


def alert_table_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2023-12-31T00:00:00Z"
) -> DataFrame:
    """Reconstruct the alert table at a point in time from its snapshot and binlog."""
    return log.get_table_as_of(
        *_read_snapshot_and_binlog(spark, data_dir), timestamp_literal(as_of)
    )


def alert_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with the validity period of each alert version."""
    versions = log.build_version_history(*_read_snapshot_and_binlog(spark, data_dir))
    return materialize_parquet(versions, out or new_scratch_path(spark, "versions"))


def changed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that changed each column of the alert table."""
    return log.count_updates_by_column(read_dataset(spark, data_dir, "alert_binlog"))


def binlog_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find binlog entries that are inconsistent with the row's previous state."""
    return log.find_continuity_errors(*_read_snapshot_and_binlog(spark, data_dir))
