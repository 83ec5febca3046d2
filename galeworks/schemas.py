"""Explicit schemas for all records. The library never relies on schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def only(schema: StructType, names: Iterable[str]) -> StructType:
    """Select the named fields from ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


LOCATION_SCHEMA = record(city_key=STRING, lat=DOUBLE, lon=DOUBLE)

# The response to one HTTP request. The status is null if the service did not respond.
HTTP_RESPONSE_SCHEMA = record(
    status=INT, body=STRING, error=STRING, fetched_at=TIMESTAMP
)
STATION_RESPONSE_SCHEMA = record(
    record(response_id=LONG, endpoint=STRING, url=STRING),
    record(lat=DOUBLE, lon=DOUBLE, station_id=STRING),
    HTTP_RESPONSE_SCHEMA,
)
ALERT_RESPONSE_SCHEMA = record(
    record(response_id=LONG, url=STRING, lat=DOUBLE, lon=DOUBLE), HTTP_RESPONSE_SCHEMA
)

MESSAGE_SCHEMA = record(
    msg_key=STRING,
    msg_value=STRING,
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    arrival_ts=TIMESTAMP,
)
ARRIVAL_ORDER = ("arrival_ts", "msg_partition", "msg_offset")

MEASURES = (
    "temperature_c",
    "dewpoint_c",
    "wind_speed_kmh",
    "wind_direction_deg",
    "wind_gust_kmh",
    "humidity_percent",
    "pressure_hpa",
    "visibility_km",
)
OBSERVATION_SCHEMA = record(
    station_id=STRING,
    observation_time=STRING,
    **dict.fromkeys(MEASURES, DOUBLE),
    text_description=STRING,
    icon=STRING,
    present_weather=ArrayType(STRING),
    fetched_at=STRING,
    location=record(city=STRING, latitude=DOUBLE, longitude=DOUBLE),
)
FLAT_OBSERVATION_COLUMNS = (*OBSERVATION_SCHEMA.names[:-1], "location.*")

# Maps each of the four averaged measures to its output column.
AVG_COLUMN_BY_MEASURE = {
    "temperature_c": "avg_temperature_c",
    "humidity_percent": "avg_humidity",
    "wind_speed_kmh": "avg_wind_speed_kmh",
    "pressure_hpa": "avg_pressure_hpa",
}
CITY_WINDOW_SCHEMA = record(window_start=TIMESTAMP, window_end=TIMESTAMP, city=STRING)
MEANS_SCHEMA = record(**dict.fromkeys(AVG_COLUMN_BY_MEASURE.values(), DOUBLE))
WINDOW_AVERAGE_SCHEMA = record(CITY_WINDOW_SCHEMA, MEANS_SCHEMA)

# The alert properties returned by the service, with their original JSON field names.
ALERT_PROPERTIES_SCHEMA = record(
    event=STRING,
    headline=STRING,
    severity=STRING,
    urgency=STRING,
    certainty=STRING,
    sent=STRING,
    effective=STRING,
    expires=STRING,
    areaDesc=STRING,
    description=STRING,
    instruction=STRING,
    response=STRING,
)
ALERT_PAYLOAD_SCHEMA = record(
    record(city=STRING, fetched_at=STRING, id=STRING), ALERT_PROPERTIES_SCHEMA
)
RAW_ALERT_SCHEMA = record(
    **{
        "area_desc" if name == "areaDesc" else name: STRING
        for name in ALERT_PAYLOAD_SCHEMA.names
    }
)
ENRICHED_ALERT_SCHEMA = record(
    alert_id=STRING,
    city=STRING,
    event=STRING,
    headline=STRING,
    severity=STRING,
    severity_level=INT,
    urgency=STRING,
    certainty=STRING,
    sent=TIMESTAMP,
    effective=TIMESTAMP,
    expires=TIMESTAMP,
    is_active=BOOLEAN,
    alert_duration_hours=DOUBLE,
    area_desc=STRING,
    description=STRING,
    instruction=STRING,
    response=STRING,
)
ALERT_KEY = ("alert_id",)
ALERT_CITY_KEY = ("alert_id", "city")
STORED_ALERT_SCHEMA = record(ENRICHED_ALERT_SCHEMA, insert_time=TIMESTAMP)
ALERT_SNAPSHOT_SCHEMA = record(STORED_ALERT_SCHEMA, snapshot_pos=LONG)
LOG_ENTRY_SCHEMA = record(
    log_pos=LONG,
    committed_at=TIMESTAMP,
    op=STRING,
    alert_id=STRING,
    row_before=STORED_ALERT_SCHEMA,
    row_after=STORED_ALERT_SCHEMA,
)

# Archived rows are numbered in arrival order; rows with the same ``seq`` are duplicates.
_ARCHIVE_METADATA_SCHEMA = record(seq=LONG, arrival_ts=TIMESTAMP)
ARCHIVED_OBSERVATION_SCHEMA = record(_ARCHIVE_METADATA_SCHEMA, OBSERVATION_SCHEMA)
ARCHIVED_ALERT_SCHEMA = record(_ARCHIVE_METADATA_SCHEMA, RAW_ALERT_SCHEMA)
