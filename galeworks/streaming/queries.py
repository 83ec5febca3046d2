"""Entry points that run each streaming job over all available input in a data directory.

Outputs and checkpoints are written to ``out``, which defaults to a new directory. Rerunning a job
with the same ``out`` resumes from its checkpoint. Each function returns the job's output.

Backlogs are processed in bounded micro-batches. The minute count and escalation jobs use a single
batch instead, because they need ordered records and a dataset's files are unordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from galeworks.alerts.writes import TimeSettings
from galeworks.changes.envelopes import add_change_numbers, decode_published_rows
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.functions.times import timestamp_literal, utc_clock
from galeworks.ingest.stations import resolve_stations
from galeworks.observations.averages import filter_known_cities
from galeworks.session import checkpoint_dataframe, new_scratch_path
from galeworks.sources.batches import BatchFolder
from galeworks.sources.datasets import (
    NO_LIMIT,
    read_dataset,
    read_datasets,
    stream_dataset,
)
from galeworks.sources.specs import ALERTS_SPEC, AVERAGES_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.sources.topics import CHANGELOG_TOPIC, FolderTopic
from galeworks.streaming import (
    alerts,
    averages,
    changelog,
    episodes,
    escalations,
    ingest,
    readings,
)
from galeworks.streaming.archives import Archive, archive_messages
from galeworks.streaming.runner import finish


def daily_averages_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream observation messages into daily averages per city, upserted into the stored table."""
    out = out or new_scratch_path(spark, "daily-averages")
    stored_averages = read_dataset(spark, data_dir, "stored_averages")
    table = ParquetTable(spark, out, AVERAGES_SPEC).create(stored_averages)
    messages = stream_dataset(spark, data_dir, "observation_messages")
    finish(averages.average_messages(messages, table, f"{out}/progress"))
    return table.read()


def live_clock_averages_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute daily averages using each message's processing time as its timestamp."""
    out = out or new_scratch_path(spark, "wall-clock-averages")
    table = ParquetTable(spark, out, AVERAGES_SPEC).create()
    messages = stream_dataset(spark, data_dir, "observation_messages")
    finish(averages.average_on_wall_clock(messages, table, f"{out}/progress"))
    return table.read()


def stream_minute_averages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain per-city averages of the observation stream over one-minute tumbling windows."""
    out = out or new_scratch_path(spark, "minute-averages")
    table = ParquetTable(spark, out, averages.MINUTE_AVERAGES_SPEC).create()
    df = filter_known_cities(stream_dataset(spark, data_dir, "observations"))
    finish(averages.maintain_window_averages(df, table, f"{out}/progress", "1 minute"))
    return table.read()


def stream_sliding_averages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain per-city averages over 24-hour windows that slide every six hours."""
    out = out or new_scratch_path(spark, "sliding-averages")
    table = ParquetTable(spark, out, averages.SLIDING_AVERAGES_SPEC).create()
    df = filter_known_cities(stream_dataset(spark, data_dir, "observations"))
    finish(
        averages.maintain_window_averages(
            df, table, f"{out}/progress", "24 hours", "6 hours"
        )
    )
    return table.read()


def alerts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Filter alert messages by severity, enrich them and upsert them into the alert table."""
    out = out or new_scratch_path(spark, "alerts")
    table = ParquetTable(spark, out, ALERTS_SPEC).create(
        read_dataset(spark, data_dir, "stored_alerts")
    )
    messages = stream_dataset(spark, data_dir, "alert_messages")
    finish(alerts.store_alerts(messages, table, f"{out}/progress"))
    return table.read()


def alerts_takeover_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: str = "2024-01-25T00:00:00Z",
) -> DataFrame:
    """Upsert a backlog, evaluated as of ``now``, into an alert table that uses wall-clock times."""
    out = out or new_scratch_path(spark, "alerts-takeover")
    table = ParquetTable(spark, out, ALERTS_SPEC).create(
        read_dataset(spark, data_dir, "stored_alerts")
    )
    messages = stream_dataset(spark, data_dir, "alert_messages")
    time_settings = TimeSettings(clock=timestamp_literal(now), drop_offsets=True)
    finish(alerts.store_alerts(messages, table, f"{out}/progress", times=time_settings))
    time_columns = {name: utc_clock(name) for name in ("sent", "effective", "expires")}
    return table.read().withColumns(time_columns)


def topic_archive_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append observation and alert messages to their typed archives and return the added rows."""
    out = out or new_scratch_path(spark, "archives")
    jobs, archives = [], []
    for topic, dataset, *select_exprs in (
        (
            "observation_messages",
            "observations",
            "location.city",
            "station_id AS subject_id",
        ),
        ("alert_messages", "alert_records", "city", "id AS subject_id"),
    ):
        archive = Archive(spark, out, dataset).create(
            read_dataset(spark, data_dir, dataset)
        )
        archives.append((archive, select_exprs))
        messages = stream_dataset(spark, data_dir, topic)
        jobs.append(archive_messages(messages, archive, f"{out}/progress/{dataset}"))
    finish(*jobs)
    observations, alert_records = (
        archive.read()
        .filter("msg_offset IS NOT NULL")
        .selectExpr(
            "msg_partition",
            "msg_offset",
            "seq",
            "arrival_ts",
            *select_exprs,
            "fetched_at",
        )
        .select(lit(archive.dataset).alias("archive_name"), "*")
        for archive, select_exprs in archives
    )
    return observations.union(alert_records)


def changelog_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the alert table's snapshot, then every later row change, with no gaps or overlap."""
    out = out or new_scratch_path(spark, "changelog")
    topic = FolderTopic(spark, out, CHANGELOG_TOPIC, LOG_HEADERS)
    snapshot = read_dataset(spark, data_dir, "alert_snapshot")
    binlog = stream_dataset(spark, data_dir, "alert_binlog")
    finish(
        changelog.publish_changelog(
            snapshot, binlog, Changelog(topic), f"{out}/progress"
        )
    )
    return decode_published_rows(topic.read(), "log_pos", "step", "msg_key")


def alerts_to_changelog_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the alert job together with change data capture to publish each write exactly once."""
    out = out or new_scratch_path(spark, "alerts-with-changelog")
    table = ParquetTable(spark, out, ALERTS_SPEC).create(
        read_dataset(spark, data_dir, "stored_alerts")
    )
    topic = FolderTopic(spark, out, CHANGELOG_TOPIC)
    messages = stream_dataset(spark, data_dir, "alert_messages")
    finish(
        changelog.store_and_publish(
            messages, table, Changelog(topic), f"{out}/progress"
        )
    )
    return decode_published_rows(add_change_numbers(topic.read()), "change_no")


def stream_current_conditions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each city's current conditions as station responses arrive."""
    out = out or new_scratch_path(spark, "current-conditions")
    table = ParquetTable(spark, out, ingest.CURRENT_CONDITIONS_SPEC).create()
    locations, static_responses = read_datasets(
        spark, data_dir, "locations", "station_responses"
    )
    station_map = checkpoint_dataframe(resolve_stations(locations, static_responses))
    responses = stream_dataset(spark, data_dir, "station_responses")
    finish(
        ingest.maintain_current_conditions(
            responses, station_map, table, f"{out}/progress"
        )
    )
    return table.read()


def stream_unique_readings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the observation topic while retaining corrected readings."""
    out = out or new_scratch_path(spark, "unique-readings")
    table = ParquetTable(spark, out, readings.UNIQUE_READINGS_SPEC).create()
    messages = stream_dataset(spark, data_dir, "observation_messages")
    finish(readings.maintain_unique_readings(messages, table, f"{out}/progress"))
    return table.read()


def stream_alert_readings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each severe alert to its city's readings around the time it was sent."""
    out = out or new_scratch_path(spark, "alert-readings")
    matches = BatchFolder(spark, f"{out}/matches", readings.MATCH_SCHEMA)
    alerts_df = stream_dataset(spark, data_dir, "alert_messages")
    readings_df = stream_dataset(spark, data_dir, "observation_messages")
    finish(
        readings.match_alerts_to_readings(
            alerts_df, readings_df, matches, f"{out}/progress"
        )
    )
    return matches.read()


def stream_alert_minute_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count alert records by event-time minute and severity level, with a ten-second watermark."""
    out = out or new_scratch_path(spark, "minute-counts")
    table = ParquetTable(spark, out, alerts.MINUTE_COUNTS_SPEC).create()
    records = stream_dataset(spark, data_dir, "alert_records", NO_LIMIT)
    finish(alerts.count_per_minute(records, table, f"{out}/progress"))
    return table.read()


def stream_city_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a table keyed by alert and city that retains every city and applies downgrades."""
    out = out or new_scratch_path(spark, "city-alerts")
    table = ParquetTable(spark, out, alerts.CITY_ALERTS_SPEC).create()
    records = stream_dataset(spark, data_dir, "alert_records")
    finish(alerts.maintain_city_alerts(records, table, f"{out}/progress"))
    return table.read()


def stream_alert_escalations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one notification per serious alert and city, then more only if its severity rises."""
    out = out or new_scratch_path(spark, "escalations")
    notifications = BatchFolder(
        spark, f"{out}/notifications", escalations.NOTIFICATION_SCHEMA
    )
    records = stream_dataset(spark, data_dir, "alert_records", NO_LIMIT)
    finish(escalations.notify_escalations(records, notifications, f"{out}/progress"))
    return notifications.read()


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each city's serious alert records into episodes separated by inactivity gaps."""
    out = out or new_scratch_path(spark, "episodes")
    table = ParquetTable(spark, out, episodes.EPISODES_SPEC).create()
    records = stream_dataset(spark, data_dir, "alert_records")
    finish(episodes.maintain_episodes(records, table, f"{out}/progress"))
    return table.read()


def stream_alert_replica(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the alert table from the changelog topic, including deletes."""
    out = out or new_scratch_path(spark, "replica")
    table = ParquetTable(spark, out, changelog.REPLICA_SPEC).create()
    messages = stream_dataset(spark, data_dir, "changelog_messages")
    finish(changelog.maintain_replica(messages, table, f"{out}/progress"))
    return table.read()


def stream_severity_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain alert counts by city and severity from the alert table's row changes."""
    out = out or new_scratch_path(spark, "severity-totals")
    totals = ParquetTable(spark, out, changelog.SEVERITY_TOTALS_SPEC).create()
    snapshot = read_dataset(spark, data_dir, "alert_snapshot")
    binlog = stream_dataset(spark, data_dir, "alert_binlog")
    finish(
        changelog.maintain_severity_totals(snapshot, binlog, totals, f"{out}/progress")
    )
    return totals.read()
