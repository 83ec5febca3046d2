"""Ingestion queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.ingest import stations
from galeworks.ingest.decoding import (
    decode_alerts,
    decode_observations,
    with_event_time,
)
from galeworks.ingest.messages import count_alerts_per_poll
from galeworks.ingest.polling import build_cycle_requests
from galeworks.schemas import FLAT_OBSERVATION_COLUMNS, RAW_ALERT_SCHEMA
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets
from galeworks.sources.tables import ParquetTable

_ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "arrival_ts", "msg_key")


def station_map(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resolve each city to its weather station, and write the map for later polls to reuse."""
    table = ParquetTable(
        spark, out or new_scratch_path(spark, "stations"), stations.STATION_MAP
    )
    locations, responses = read_datasets(
        spark, data_dir, "locations", "station_responses"
    )
    stations.save_station_map(locations, responses, table)
    return table.read()


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities that have a station and report whether ingestion can start."""
    locations, responses = read_datasets(
        spark, data_dir, "locations", "station_responses"
    )
    return stations.summarize_coverage(
        locations, stations.resolve_stations(locations, responses)
    )


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's nearest station by distance, to cross-check the first listed station."""
    locations, responses = read_datasets(
        spark, data_dir, "locations", "station_responses"
    )
    return stations.find_nearest_stations(locations, responses)


def poll_requests(
    spark: SparkSession, data_dir: str, base_url: str = "https://weather.example"
) -> DataFrame:
    """List the requests for one polling cycle, deduplicated by station or point."""
    locations, responses = read_datasets(
        spark, data_dir, "locations", "station_responses"
    )
    return build_cycle_requests(
        locations, stations.resolve_stations(locations, responses), base_url
    )


def alert_counts_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per poll and city, before any severity filter."""
    return count_alerts_per_poll(
        *read_datasets(spark, data_dir, "alert_responses", "locations")
    )


def observations_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the observation topic into typed rows, tolerating malformed messages and fields."""
    decoded = decode_observations(read_dataset(spark, data_dir, "observation_messages"))
    return decoded.select(*_ENVELOPE_COLUMNS, *FLAT_OBSERVATION_COLUMNS)


def alerts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the alert topic into string columns and derive each message's event time."""
    decoded = decode_alerts(read_dataset(spark, data_dir, "alert_messages"))
    return with_event_time(decoded.select(*_ENVELOPE_COLUMNS, *RAW_ALERT_SCHEMA.names))
