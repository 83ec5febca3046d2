"""An end-to-end pipeline deployment: its topics, tables, checkpoints and streaming jobs.

::

    station responses -> weather-data   -> averages table
    alert responses   -> weather-alerts -> alert table -> journal -> weather-alerts-changelog
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from galeworks.alerts.writes import TimeSettings
from galeworks.changes.journal import Journal
from galeworks.changes.outside import MirrorMonitor
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.ingest.stations import STATION_MAP, save_station_map
from galeworks.sources.database import (
    ALERT_DELIVERY,
    AVERAGES_DELIVERY,
    DatabaseTable,
    Delivery,
)
from galeworks.sources.datasets import (
    DEFAULT_LIMIT,
    BatchLimit,
    read_dataset,
    stream_dataset,
)
from galeworks.sources.specs import ALERTS_SPEC, AVERAGES_SPEC, TableSpec
from galeworks.sources.tables import Mirror, ParquetTable
from galeworks.sources.topics import (
    ALERT_TOPIC,
    CHANGELOG_TOPIC,
    OBSERVATION_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from galeworks.streaming.alerts import store_alerts
from galeworks.streaming.archives import Archive, archive_messages
from galeworks.streaming.averages import average_messages, average_on_wall_clock
from galeworks.streaming.changelog import publish_changelog, publish_snapshot
from galeworks.streaming.ingest import publish_alerts, publish_observations
from galeworks.streaming.runner import Job, finish, stop

OUTPUTS = (
    OBSERVATION_TOPIC,
    ALERT_TOPIC,
    CHANGELOG_TOPIC,
    AVERAGES_SPEC.name,
    ALERTS_SPEC.name,
)


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for a deployment.

    Attributes:
        live: Run continuously instead of stopping once all available input is processed.
        batch_limit: The maximum input each job processes per micro-batch.
        reorder_delay: How long order-sensitive live jobs buffer rows, in seconds of newer input.
        window: The window duration for the averages.
        wall_clock: Assign observations to windows by processing time instead of arrival time.
        alert_wall_clock: Use processing time instead of arrival time to decide if alerts are active.
        drop_offsets: Store alert timestamps as local times, discarding their UTC offsets.
        capture_interval: Seconds between polls for external changes to the alert table.
        split_updates: Publish an update as a delete and an insert, not as one message.
        kafka_servers: Use Kafka topics on these brokers instead of folders.
        kafka_client: Kafka client settings, such as acks, retries, group.id and authentication.
        database_url: Also write both tables to this JDBC database.
        database_properties: JDBC connection properties, such as user and password.
    """

    live: bool = False
    batch_limit: BatchLimit = DEFAULT_LIMIT
    reorder_delay: int = 0
    window: str = "1 day"
    wall_clock: bool = False
    alert_wall_clock: bool = False
    drop_offsets: bool = False
    capture_interval: float | None = None
    split_updates: bool = True
    kafka_servers: str | None = None
    kafka_client: Mapping[str, str] = field(default_factory=dict, repr=False)
    database_url: str | None = field(default=None, repr=False)
    database_properties: Mapping[str, str] = field(default_factory=dict, repr=False)


class Stack:
    """A pipeline deployment rooted at ``home``. Topics and tables are created on first use.

    ``shared_alerts`` is an alert table shared with external writers. If given, it replaces the
    database table as the alert mirror.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        settings: Settings | None = None,
        shared_alerts: Mirror | None = None,
    ) -> None:
        self.spark = spark
        self.home = home
        self.settings = settings or Settings()
        self._shared_alerts = shared_alerts

    @cached_property
    def observation_topic(self) -> Topic:
        """The topic for observation messages."""
        return self._topic(OBSERVATION_TOPIC)

    @cached_property
    def alert_topic(self) -> Topic:
        """The topic for alert messages."""
        return self._topic(ALERT_TOPIC)

    @cached_property
    def changelog(self) -> Changelog:
        """The alert table's published changelog."""
        return Changelog(
            self._topic(CHANGELOG_TOPIC, LOG_HEADERS), self.settings.split_updates
        )

    @cached_property
    def station_map(self) -> ParquetTable:
        """The city-to-station lookup table."""
        return ParquetTable(self.spark, f"{self.home}/tables", STATION_MAP)

    @cached_property
    def averages(self) -> ParquetTable:
        """The table of windowed averages per city."""
        return self._table(
            AVERAGES_SPEC, self.database(AVERAGES_SPEC, AVERAGES_DELIVERY)
        )

    @cached_property
    def alerts(self) -> ParquetTable:
        """The table of serious alerts."""
        return self._table(
            ALERTS_SPEC,
            self._shared_alerts or self.database(ALERTS_SPEC, ALERT_DELIVERY),
        )

    @cached_property
    def journal(self) -> Journal:
        """The alert table's change journal. The snapshot is published before any change is logged."""
        publish_snapshot(self._snapshot, self.changelog, self._progress("changelog"))
        return self._journal

    def database(self, spec: TableSpec, delivery: Delivery) -> DatabaseTable | None:
        """Return a table's database mirror, or ``None`` if no database is configured."""
        url = self.settings.database_url
        properties = self.settings.database_properties
        return (
            DatabaseTable(self.spark, url, spec, delivery, properties) if url else None
        )

    def start_observation_ingest(
        self, locations: DataFrame, data_dir: str
    ) -> StreamingQuery:
        """Resolve each city's station, then publish the observations landed in ``data_dir``."""
        responses_df = read_dataset(self.spark, data_dir, "station_responses")
        save_station_map(locations, responses_df, self.station_map)
        return publish_observations(
            self._landed(data_dir, "station_responses"),
            self.station_map.read(),
            self.observation_topic,
            self._progress("observation_ingest"),
            self.settings.live,
        )

    def start_alert_ingest(self, locations: DataFrame, data_dir: str) -> StreamingQuery:
        """Publish the alerts landed in ``data_dir``."""
        return publish_alerts(
            self._landed(data_dir, "alert_responses"),
            locations,
            self.alert_topic,
            self._progress("alert_ingest"),
            self.settings.live,
        )

    def start_averages(self) -> StreamingQuery:
        """Start the job that updates the averages table from the observation topic."""
        start_job = (
            average_on_wall_clock if self.settings.wall_clock else average_messages
        )
        return start_job(
            self.observation_topic.stream(self.settings.batch_limit),
            self.averages,
            self._progress("averages"),
            self.settings.window,
            self.settings.live,
        )

    def start_alerts(self, log_changes: bool = True) -> Job:
        """Update the alert table from the alert topic, optionally logging changes to the journal."""
        settings = self.settings
        interval = self.settings.capture_interval
        processing_time = current_timestamp() if settings.alert_wall_clock else None
        return store_alerts(
            self.alert_topic.stream(settings.batch_limit),
            self.alerts,
            self._progress("alerts"),
            self.journal.record if log_changes else None,
            settings.live,
            TimeSettings(processing_time, settings.drop_offsets),
            settings.reorder_delay,
            (
                None
                if interval is None
                else MirrorMonitor(self.alerts, self.journal, interval)
            ),
        )

    def start_changelog(self) -> Job:
        """Publish a snapshot of the alert table on first start, then stream the journal's changes."""
        return publish_changelog(
            self._snapshot,
            self.journal.stream(self.settings.batch_limit),
            self.changelog,
            self._progress("changelog"),
            self.settings.live,
        )

    def start_observation_archive(self, data_dir: str) -> Job:
        """Archive the observation topic to the ``observations`` dataset in ``data_dir``."""
        return self._start_archive(self.observation_topic, data_dir, "observations")

    def start_alert_archive(self, data_dir: str) -> Job:
        """Archive the alert topic to the ``alert_records`` dataset in ``data_dir``."""
        return self._start_archive(self.alert_topic, data_dir, "alert_records")

    def run(self, locations: DataFrame, data_dir: str) -> None:
        """Run the five main jobs: continuously in live mode, otherwise in dependency order."""
        started_jobs: list[StreamingQuery | Job] = []

        def track_job(job: StreamingQuery | Job) -> StreamingQuery | Job:
            started_jobs.append(job)
            return job

        def await_unless_live(job: StreamingQuery | Job) -> None:
            if not self.settings.live:
                finish(job)

        try:
            observation_ingest = track_job(
                self.start_observation_ingest(locations, data_dir)
            )
            alert_ingest = track_job(self.start_alert_ingest(locations, data_dir))
            await_unless_live(observation_ingest)
            track_job(self.start_averages())
            await_unless_live(alert_ingest)
            await_unless_live(track_job(self.start_alerts()))
            track_job(self.start_changelog())
            finish(*started_jobs)
        finally:
            stop(*started_jobs)

    def read_output(self, name: str) -> DataFrame:
        """Read one of :data:`OUTPUTS` by name."""
        outputs = {
            OBSERVATION_TOPIC: self.observation_topic,
            ALERT_TOPIC: self.alert_topic,
            CHANGELOG_TOPIC: self.changelog.topic,
            AVERAGES_SPEC.name: self.averages,
            ALERTS_SPEC.name: self.alerts,
        }
        return outputs[name].read()

    def output_counts(self) -> DataFrame:
        """Return the ``row_count`` of each of the three topics and two tables."""
        count_dfs = (
            self.read_output(name).selectExpr(
                f"'{name}' AS output_name", "count(*) AS row_count"
            )
            for name in OUTPUTS
        )
        return reduce(DataFrame.union, count_dfs)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.home}/journal")

    @cached_property
    def _snapshot(self) -> DataFrame:
        return self._journal.snapshot_of(self.alerts.read())

    def _landed(self, data_dir: str, dataset: str) -> DataFrame:
        return stream_dataset(self.spark, data_dir, dataset, self.settings.batch_limit)

    def _start_archive(self, topic: Topic, data_dir: str, dataset: str) -> Job:
        return archive_messages(
            topic.stream(self.settings.batch_limit),
            Archive(self.spark, data_dir, dataset),
            self._progress(f"{dataset}_archive"),
            self.settings.live,
            self.settings.reorder_delay,
        )

    def _topic(self, name: str, headers: StructType | None = None) -> Topic:
        if servers := self.settings.kafka_servers:
            return KafkaTopic(
                self.spark, servers, name, self.settings.kafka_client, headers
            )
        return FolderTopic(self.spark, f"{self.home}/topics", name, headers)

    def _table(self, spec: TableSpec, mirror: Mirror | None) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.home}/tables", spec, mirror).create()

    def _progress(self, job_name: str) -> str:
        return f"{self.home}/progress/{job_name}"
