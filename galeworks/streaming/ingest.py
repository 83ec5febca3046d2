"""Streaming jobs that ingest raw responses from the weather service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from galeworks.ingest.messages import (
    ALERT_MESSAGE_ORDER,
    alert_messages,
    flatten_observations,
    observation_messages,
)
from galeworks.ingest.stations import (
    HAS_STATION,
    POINT_COLUMNS,
    require_cities_with_station,
)
from galeworks.observations.readings import with_observed_at
from galeworks.operators.ranking import latest
from galeworks.operators.skew import HotKeys
from galeworks.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import ParquetTable
from galeworks.sources.topics import Topic
from galeworks.streaming.runner import start_stream
from galeworks.streaming.state import upsert_if_newer

_CONDITIONS_SCHEMA = record(
    station_id=STRING,
    response_id=LONG,
    observed_at=TIMESTAMP,
    temperature_c=DOUBLE,
    wind_speed_kmh=DOUBLE,
    humidity_percent=DOUBLE,
    text_description=STRING,
)
CURRENT_CONDITIONS_SPEC = TableSpec(
    "current_conditions",
    record(record(city_key=STRING), _CONDITIONS_SCHEMA),
    keys=("city_key",),
)


def publish_observations(
    responses: DataFrame,
    station_map: DataFrame,
    topic: Topic,
    checkpoint: str,
    live: bool = False,
    zero_is_null: bool = True,
) -> StreamingQuery:
    """Publish each ingested observation once for every city mapped to its station.

    Raises ``NoStationError`` before starting the stream if no city has a station.
    """
    cities = require_cities_with_station(station_map)
    hot_keys = HotKeys.of(cities, ["station_id"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        topic.publish(
            observation_messages(batch_df, cities, zero_is_null, hot_keys), batch.label
        )

    return start_stream(responses, process_batch, checkpoint, live)


def publish_alerts(
    responses: DataFrame,
    locations: DataFrame,
    topic: Topic,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Publish each alert in a poll response once for every city at the polled coordinates."""
    hot_keys = HotKeys.of(locations, POINT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(alert_messages(batch_df, locations, hot_keys)) as messages:
            topic.publish(
                topic.arrange(messages, "msg_key", ALERT_MESSAGE_ORDER), batch.label
            )

    return start_stream(responses, process_batch, checkpoint, live)


def maintain_current_conditions(
    responses: DataFrame,
    station_map: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Upsert each city's latest reading into ``table``, regardless of arrival order."""
    order_by = ["observed_at", "response_id"]
    cities = station_map.filter(HAS_STATION).select("city_key", "station_id")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_readings = latest(batch_df, ["station_id"], order_by)
        upsert_if_newer(
            table, cities.join(latest_readings, "station_id"), order_by, batch
        )

    readings = with_observed_at(flatten_observations(responses))
    return start_stream(
        readings.select(*_CONDITIONS_SCHEMA.names), process_batch, checkpoint, live
    )
