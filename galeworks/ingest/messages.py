"""Flatten raw responses into records and serialize them as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    transform,
    when,
)

from galeworks.functions.json_text import to_json_object, parse_json_object
from galeworks.functions.times import fetch_text
from galeworks.functions.units import pressure_hpa, visibility_km
from galeworks.ingest.responses import (
    ALERT_FEATURE,
    IS_SUCCESS_STATUS,
    COLLECTION_BODY,
    OBSERVATION_BODY,
    QUANTITIES,
    parse_successful_responses,
)
from galeworks.ingest.stations import HAS_STATION, POINT_COLUMNS
from galeworks.operators.rows import decode_json_objects
from galeworks.operators.skew import HotKeys, skew_join
from galeworks.schemas import ALERT_PAYLOAD_SCHEMA, OBSERVATION_SCHEMA, STRING, record

# Publish order of alert messages, which determines the last write for each alert.
ALERT_MESSAGE_ORDER = ("arrival_ts", "response_id", "msg_key", "position")


def extract_weather_codes(elements: Column | str) -> Column:
    """Extract the ``raw`` code from each present-weather element.

    Null codes are preserved. A null array becomes an empty array.
    """
    codes = transform(
        elements, lambda element: from_json(element, record(raw=STRING))["raw"]
    )
    return coalesce(codes, array())


def flatten_observations(responses: DataFrame, zero_is_null: bool = True) -> DataFrame:
    """Flatten each successful observation response into one row, in the library's units."""
    measures = {
        name: col(f"properties.{api_field}.value")
        for name, api_field in QUANTITIES.items()
    }
    measures["pressure_hpa"] = pressure_hpa(measures["pressure_hpa"], zero_is_null)
    measures["visibility_km"] = visibility_km(measures["visibility_km"], zero_is_null)
    return parse_successful_responses(
        responses.filter("endpoint = 'observation'"), OBSERVATION_BODY
    ).select(
        "response_id",
        "fetched_at",
        "station_id",
        expr("properties.observationTime AS observation_time"),
        *(value.alias(name) for name, value in measures.items()),
        expr("properties.textDescription AS text_description"),
        expr("properties.icon AS icon"),
        extract_weather_codes("properties.presentWeather").alias("present_weather"),
    )


def observation_messages(
    responses: DataFrame,
    station_map: DataFrame,
    zero_is_null: bool = True,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build one message per successful observation response and city mapped to its station.

    ``hot_keys`` identifies the stations shared by many cities, if they are already known.
    """
    observation_responses = responses.filter("endpoint = 'observation'").filter(
        HAS_STATION
    )
    cities = station_map.filter(HAS_STATION).selectExpr(
        "station_id",
        "city_key AS msg_key",
        "struct(city, lat AS latitude, lon AS longitude) AS location",
    )
    readings = flatten_observations(
        observation_responses, zero_is_null
    ).withColumnRenamed("fetched_at", "arrival_ts")
    return (
        skew_join(
            readings,
            cities,
            ["station_id"],
            ("response_id", "msg_key"),
            observation_responses,
            hot_keys,
        )
        .withColumn("fetched_at", concat(fetch_text("arrival_ts"), lit("Z")))
        .withColumn("msg_value", to_json_object(struct(*OBSERVATION_SCHEMA.names)))
        .select("msg_key", "msg_value", "arrival_ts")
    )


def explode_alerts(responses: DataFrame) -> DataFrame:
    """Explode the features of successful alert responses, skipping those without properties."""
    response_columns = ["response_id", "fetched_at", *POINT_COLUMNS]
    features = parse_successful_responses(responses, COLLECTION_BODY).selectExpr(
        *response_columns, "posexplode(features) AS (position, feature)"
    )
    alerts = decode_json_objects(features, "feature", ALERT_FEATURE, any_as_text=True)
    return alerts.filter("properties IS NOT NULL").select(
        *response_columns, "position", "id", "properties.*"
    )


def alert_messages(
    responses: DataFrame, locations: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build one message per alert in a successful response and city at the exact polled point.

    ``hot_keys`` identifies the points shared by many cities, if they are already known.
    """
    alerts = explode_alerts(responses).withColumnRenamed("fetched_at", "arrival_ts")
    cities = locations.selectExpr(
        *POINT_COLUMNS, "city_key AS msg_key", "city_key AS city"
    )
    return (
        skew_join(
            alerts,
            cities,
            POINT_COLUMNS,
            ("response_id", "msg_key"),
            responses,
            hot_keys,
        )
        .withColumn("fetched_at", fetch_text("arrival_ts"))
        .withColumn("msg_value", to_json_object(struct(*ALERT_PAYLOAD_SCHEMA.names)))
        .select("msg_value", *ALERT_MESSAGE_ORDER)
    )


def count_alerts_per_poll(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count alert features per poll and city at the polled point; failed polls count as 0."""
    body = when(expr(IS_SUCCESS_STATUS), parse_json_object("body", COLLECTION_BODY))
    polls = responses.withColumn("body", body).selectExpr(
        *POINT_COLUMNS,
        "response_id",
        "fetched_at",
        "body IS NOT NULL AS succeeded",
        "coalesce(array_size(body.features), 0) AS alert_count",
    )
    counts = skew_join(
        polls, locations, POINT_COLUMNS, ("response_id", "city_key"), responses
    )
    return counts.select(
        "response_id", "city_key", "fetched_at", "succeeded", "alert_count"
    )
