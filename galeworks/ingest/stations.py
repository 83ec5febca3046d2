"""Map cities to weather stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, get, lit, rtrim, substring_index, when

from galeworks.functions.cities import display_name
from galeworks.functions.json_text import parse_json_object
from galeworks.ingest.responses import (
    COLLECTION_BODY,
    LOCATED_STATION_FEATURE,
    POINT_BODY,
    STATION_FEATURE,
    parse_successful_responses,
)
from galeworks.operators.nearest import find_nearest_sites
from galeworks.operators.ranking import latest
from galeworks.operators.rows import decode_json_objects
from galeworks.operators.skew import salted_join
from galeworks.schemas import DOUBLE, STRING, record
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import DELETED_COLUMN, ParquetTable

POINT_COLUMNS = ["lat", "lon"]
HAS_STATION = "station_id <> ''"

STATION_MAP = TableSpec(
    name="station_map",
    schema=record(
        city_key=STRING,
        city=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        stations_url=STRING,
        station_id=STRING,
    ),
    keys=("city_key",),
)


class NoStationError(RuntimeError):
    """Raised when no city has a station, so there is nothing to ingest."""


def enrich_locations(locations: DataFrame) -> DataFrame:
    """Add each city's display name and the number of cities at the same coordinates."""
    city_counts = locations.groupBy(*POINT_COLUMNS).agg(
        count("*").alias("cities_at_point")
    )
    return salted_join(
        locations, city_counts, POINT_COLUMNS, "city_key", "left"
    ).select(
        "city_key",
        display_name("city_key").alias("city"),
        *POINT_COLUMNS,
        "cities_at_point",
    )


def get_station_list_urls(responses: DataFrame) -> DataFrame:
    """Return the ``stations_url`` from each point's latest successful response.

    A point is omitted if that response has no properties.
    """
    points = parse_successful_responses(
        responses.filter("endpoint = 'point'"), POINT_BODY
    )
    latest_points = latest(
        points.select(*POINT_COLUMNS, "response_id", "properties"),
        POINT_COLUMNS,
        ["response_id"],
    )
    return latest_points.filter("properties IS NOT NULL").selectExpr(
        *POINT_COLUMNS, "properties.observationStations AS stations_url"
    )


def station_id(feature: Column) -> Column:
    """Return ``stationIdentifier`` if it is non-empty, otherwise the last path segment of ``id``."""
    identifier = feature["properties"]["stationIdentifier"]
    last_segment = substring_index(rtrim(feature["id"], lit("/")), "/", -1)
    return when(identifier != "", identifier).otherwise(last_segment)


def get_first_stations(responses: DataFrame) -> DataFrame:
    """Return the first station in the latest successful response for each ``stations_url``.

    There is no fallback to other stations in the list.
    """
    station_lists = parse_successful_responses(
        responses.filter("endpoint = 'stations'"), COLLECTION_BODY
    ).select(
        col("url").alias("stations_url"),
        "response_id",
        parse_json_object(get("features", 0), STATION_FEATURE, any_as_text=True).alias(
            "station"
        ),
    )
    latest_lists = latest(station_lists, ["stations_url"], ["response_id"])
    return latest_lists.select(
        "stations_url", station_id(col("station")).alias("station_id")
    )


def resolve_stations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the station map by joining each city to the first station listed for its point.

    Cities whose point lookup failed are omitted. A failed station list lookup gives a null station.
    """
    point_stations = get_station_list_urls(responses).join(
        get_first_stations(responses), "stations_url", "left"
    )
    resolved = salted_join(locations, point_stations, POINT_COLUMNS, "city_key")
    return resolved.withColumn("city", display_name("city_key")).select(
        *STATION_MAP.schema.names
    )


def save_station_map(
    locations: DataFrame, responses: DataFrame, table: ParquetTable
) -> None:
    """Upsert the resolved station map into ``table`` for later polls, deleting stale rows."""
    changes = resolve_stations(locations, responses)
    if not table.create().is_blank():
        tombstones = (
            table.read()
            .join(changes, "city_key", "left_anti")
            .withColumn(DELETED_COLUMN, lit(True))
        )
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    table.upsert(changes)


def require_cities_with_station(station_map: DataFrame) -> DataFrame:
    """Return the cities that have a station, or raise :class:`NoStationError` if there are none."""
    mapped_cities = station_map.filter(HAS_STATION)
    if mapped_cities.isEmpty():
        raise NoStationError(
            "no city has a weather station; check the point and list responses"
        )
    return mapped_cities


def summarize_coverage(locations: DataFrame, station_map: DataFrame) -> DataFrame:
    """Return one row with city counts per resolution stage and whether ingestion can start."""
    monitored = locations.selectExpr(
        "false AS resolved", "CAST(NULL AS STRING) AS station"
    )
    resolved = station_map.selectExpr(
        "true AS resolved", "nullif(station_id, '') AS station"
    )
    return monitored.union(resolved).selectExpr(
        "count_if(NOT resolved) AS city_count",
        "count_if(resolved) AS with_point",
        "count(station) AS with_station",
        "count(DISTINCT station) AS station_count",
        "count(station) > 0 AS can_start",
    )


def get_known_stations(responses: DataFrame) -> DataFrame:
    """Return every station with an identifier and coordinates in a successful list response.

    Stations are deduplicated by keeping the first entry in the latest response that lists them.
    """
    station_lists = parse_successful_responses(
        responses.filter("endpoint = 'stations'"), COLLECTION_BODY
    )
    features = station_lists.selectExpr(
        "response_id", "posexplode(features) AS (position, feature)"
    )
    stations = decode_json_objects(
        features, "feature", LOCATED_STATION_FEATURE, any_as_text=True
    )
    entries = stations.selectExpr(
        "properties.stationIdentifier AS station_id",
        "get(geometry.coordinates, 1) AS lat",
        "get(geometry.coordinates, 0) AS lon",
        "response_id",
        "-position AS precedence",
    )
    valid_entries = entries.filter(
        f"{HAS_STATION} AND lat IS NOT NULL AND lon IS NOT NULL"
    )
    return latest(valid_entries, ["station_id"], ["response_id", "precedence"]).select(
        "station_id", *POINT_COLUMNS
    )


def find_nearest_stations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each city's nearest known station by great-circle distance, with no distance limit."""
    nearest = find_nearest_sites(locations, get_known_stations(responses), "station_id")
    return salted_join(locations, nearest, POINT_COLUMNS, "city_key", "left").select(
        "city_key", "station_id", "distance_km"
    )
