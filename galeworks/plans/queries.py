"""Entry points that run the end-to-end plans and table maintenance jobs on a data directory.

Outputs and checkpoints go to ``out`` (default: a new directory). Each job returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.alerts.queries import DEFAULT_AS_OF
from galeworks.changes.envelopes import add_change_numbers, decode_published_rows
from galeworks.changes.journal import Journal
from galeworks.changes.outside import capture_external_changes
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.functions.times import timestamp_literal
from galeworks.ingest.decoding import decode_alerts, decode_observations
from galeworks.plans import maintenance
from galeworks.plans.stack import Stack
from galeworks.schemas import FLAT_OBSERVATION_COLUMNS, RAW_ALERT_SCHEMA
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets
from galeworks.sources.specs import ALERTS_SPEC, AVERAGES_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.sources.topics import CHANGELOG_TOPIC, FolderTopic
from galeworks.streaming.changelog import publish_changelog
from galeworks.streaming.runner import finish


def _build_observation_stack(
    spark: SparkSession, data_dir: str, out: str | None
) -> Stack:
    stack = Stack(spark, out or new_scratch_path(spark, "observation-path"))
    finish(
        stack.start_observation_ingest(
            read_dataset(spark, data_dir, "locations"), data_dir
        )
    )
    return stack


def _build_alert_stack(spark: SparkSession, data_dir: str, out: str | None) -> Stack:
    stack = Stack(spark, out or new_scratch_path(spark, "alert-path"))
    finish(
        stack.start_alert_ingest(read_dataset(spark, data_dir, "locations"), data_dir)
    )
    return stack


def observation_ingest_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish observation messages from the city list and the landed station responses."""
    messages_df = _build_observation_stack(
        spark, data_dir, out
    ).observation_topic.read()
    return decode_observations(messages_df).select("msg_key", *FLAT_OBSERVATION_COLUMNS)


def alert_ingest_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a message per poll, city and alert from the city list and landed alert responses."""
    messages_df = _build_alert_stack(spark, data_dir, out).alert_topic.read()
    return decode_alerts(messages_df).select("msg_key", *RAW_ALERT_SCHEMA.names)


def responses_to_averages_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the observation pipeline: landed responses to messages to the daily averages table."""
    stack = _build_observation_stack(spark, data_dir, out)
    finish(stack.start_averages())
    return stack.averages.read()


def responses_to_alerts_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the alert pipeline: landed responses to messages to the alert table."""
    stack = _build_alert_stack(spark, data_dir, out)
    finish(stack.start_alerts(log_changes=False))
    return stack.alerts.read()


def full_stack_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run both ingest jobs and all three streaming jobs, and return each output's row count."""
    stack = Stack(spark, out or new_scratch_path(spark, "stack"))
    stack.run(read_dataset(spark, data_dir, "locations"), data_dir)
    return stack.output_counts()


def averages_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recompute daily averages from the archive and merge them into the stored averages table."""
    observations_df, existing_df = read_datasets(
        spark, data_dir, "observations", "stored_averages"
    )
    table = ParquetTable(
        spark, out or new_scratch_path(spark, "backfill"), AVERAGES_SPEC
    ).create(existing_df)
    return maintenance.backfill_averages(observations_df, table)


def alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: str = "2024-01-22T00:00:00Z",
) -> DataFrame:
    """Merge the alert archive into the stored alert table with last-write-wins semantics."""
    records_df, existing_df = read_datasets(
        spark, data_dir, "alert_records", "stored_alerts"
    )
    table = ParquetTable(
        spark, out or new_scratch_path(spark, "backfill"), ALERTS_SPEC
    ).create(existing_df)
    maintenance.backfill_alerts(records_df, table, timestamp_literal(now))
    return table.read()


def expired_alerts_sweep(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete expired alerts from the stored table, refresh the active flag and log the changes."""
    out = out or new_scratch_path(spark, "sweep")
    table = ParquetTable(spark, out, ALERTS_SPEC).create(
        read_dataset(spark, data_dir, "stored_alerts")
    )
    return maintenance.sweep_alerts(
        table, Journal(spark, f"{out}/journal"), timestamp_literal(as_of)
    )


def polled_table_changelog_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the changelog of a table without a readable log by diffing two snapshots."""
    out = out or new_scratch_path(spark, "polled-changelog")
    previous_df, current_df = read_datasets(
        spark, data_dir, "alert_snapshot", "stored_alerts"
    )
    table = ParquetTable(spark, out, ALERTS_SPEC).create(previous_df)
    journal = Journal(spark, f"{out}/journal")
    topic = FolderTopic(spark, out, CHANGELOG_TOPIC, LOG_HEADERS)
    snapshot = journal.snapshot_of(table.read())
    capture_external_changes(current_df, table, journal)
    finish(
        publish_changelog(
            snapshot, journal.stream(), Changelog(topic), f"{out}/progress"
        )
    )
    return decode_published_rows(add_change_numbers(topic.read()), "change_no")
