"""Success criteria for weather service responses, and schemas for the GeoJSON fields in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from galeworks.functions.json_text import STRING_ARRAY
from galeworks.operators.rows import decode_json_objects
from galeworks.schemas import ALERT_PROPERTIES_SCHEMA, DOUBLE, STRING, record

IS_SUCCESS_STATUS = "status < 400"

# Maps each measure column to its API field name.
QUANTITIES = {
    "temperature_c": "temperature",
    "dewpoint_c": "dewpoint",
    "wind_speed_kmh": "windSpeed",
    "wind_direction_deg": "windDirection",
    "wind_gust_kmh": "windGust",
    "humidity_percent": "relativeHumidity",
    "pressure_hpa": "barometricPressure",
    "visibility_km": "visibility",
}

POINT_BODY = record(properties=record(observationStations=STRING))
OBSERVATION_BODY = record(
    properties=record(
        observationTime=STRING,
        textDescription=STRING,
        icon=STRING,
        presentWeather=STRING_ARRAY,
        **dict.fromkeys(QUANTITIES.values(), record(value=DOUBLE)),
    )
)
COLLECTION_BODY = record(features=STRING_ARRAY)
STATION_FEATURE = record(id=STRING, properties=record(stationIdentifier=STRING))
LOCATED_STATION_FEATURE = record(
    STATION_FEATURE, geometry=record(coordinates=ArrayType(DOUBLE))
)
ALERT_FEATURE = record(id=STRING, properties=ALERT_PROPERTIES_SCHEMA)


def parse_successful_responses(
    responses: DataFrame, body_schema: StructType
) -> DataFrame:
    """Keep responses with a status below 400 and a JSON object body, and parse it into columns."""
    successful = responses.filter(IS_SUCCESS_STATUS)
    return decode_json_objects(successful, "body", body_schema, any_as_text=True).drop(
        "body"
    )
