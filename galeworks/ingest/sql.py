"""DuckDB reference SQL for the ingestion queries."""

from galeworks.functions.sql import (
    format_each,
    parse_fetched_at_sql,
    json_number,
    json_object,
    json_string,
    json_text,
    qualify_last_per_key,
    json_object_rows,
    to_utc,
)
from galeworks.schemas import ALERT_PAYLOAD_SCHEMA, MEASURES, RAW_ALERT_SCHEMA


def display_name_sql(key: str) -> str:
    """Return SQL that title-cases ``key`` and replaces underscores with spaces.

    A letter is uppercased unless it follows another letter.
    """
    return rf"""array_to_string([
        CASE WHEN regexp_full_match(substring(' ' || {key}, i, 1), '\pL') THEN lower({key}[i])
        ELSE upper({key}[i]) END FOR i IN range(1, length({key}) + 1)], '').replace('_', ' ')"""


def successful_station_responses_sql(endpoint: str) -> str:
    """Return a subquery of the successful responses from ``endpoint``."""
    return f"""(SELECT * FROM {json_object_rows("station_responses", "body")}
                WHERE status < 400 AND endpoint = '{endpoint}')"""


CITY_STATIONS = f"""
WITH points AS (FROM {successful_station_responses_sql("point")} {qualify_last_per_key("lat, lon", "response_id DESC")}),
lists AS (FROM {successful_station_responses_sql("stations")} {qualify_last_per_key("url", "response_id DESC")})
SELECT city_key, {display_name_sql("city_key")} AS city, c.lat, c.lon,
       {json_text("properties.observationStations", "p.doc")} AS stations_url,
       coalesce(nullif({json_text("features[0].properties.stationIdentifier", "l.doc")}, ''),
                string_split(rtrim({json_text("features[0].id", "l.doc")}, '/'), '/')[-1]
       ) AS station_id
FROM locations c JOIN points p ON c.lat = p.lat AND c.lon = p.lon
LEFT JOIN lists l ON l.url = {json_text("properties.observationStations", "p.doc")}
WHERE json_type(p.doc, '$.properties') = 'OBJECT'
"""

COVERAGE_COUNTS = f"""
SELECT (SELECT count(*) FROM locations) AS city_count, count(*) AS with_point,
       count(nullif(station_id, '')) AS with_station,
       count(DISTINCT nullif(station_id, '')) AS station_count, with_station > 0 AS can_start
FROM ({CITY_STATIONS})
"""

NEAREST_STATIONS = f"""
WITH mentions AS (
    SELECT response_id, place, {json_text("properties.stationIdentifier", "feature")} AS station_id,
           {json_number("geometry.coordinates[1]", "feature")} AS site_lat,
           {json_number("geometry.coordinates[0]", "feature")} AS site_lon
    FROM {successful_station_responses_sql("stations")},
         unnest(json_extract(doc, '$.features[*]')) WITH ORDINALITY AS listed(feature, place)
), known AS (
    FROM mentions WHERE station_id <> '' AND site_lat IS NOT NULL AND site_lon IS NOT NULL
    {qualify_last_per_key("station_id", "response_id DESC, place")}
)
SELECT city_key, station_id,
       2 * 6371 * asin(sqrt(pow(sin(radians(site_lat - lat) / 2), 2) + cos(radians(lat))
           * cos(radians(site_lat)) * pow(sin(radians(site_lon - lon) / 2), 2))) AS distance_km
FROM locations LEFT JOIN known ON true {qualify_last_per_key("city_key", "round(distance_km, 6), station_id")}
"""

CYCLE_REQUESTS = f"""
SELECT 'alerts' AS endpoint, min(city_key) AS first_city_key, lat, lon, NULL AS station_id,
       count(*) AS city_count,
       'https://weather.example/alerts/active?point=' || lat || ',' || lon AS url
FROM locations GROUP BY lat, lon
UNION ALL
SELECT 'observation', min(city_key), NULL, NULL, station_id, count(*),
       'https://weather.example/stations/' || station_id || '/observations/latest'
FROM ({CITY_STATIONS}) WHERE station_id <> '' GROUP BY station_id
"""

ALERTS_PER_POLL = f"""
SELECT response_id, city_key, {to_utc("fetched_at")} AS fetched_at, doc IS NOT NULL AS succeeded,
       coalesce(json_array_length(doc, '$.features'), 0)::INT AS alert_count
FROM (SELECT *, CASE WHEN status < 400 THEN {json_object("body")} END AS doc FROM alert_responses)
JOIN locations USING (lat, lon)
"""

DECODED_OBSERVATIONS = f"""
SELECT msg_partition, msg_offset, {to_utc("arrival_ts")} AS arrival_ts, msg_key,
       {format_each(json_string("{0}") + " AS {0}", ["station_id", "observation_time"])},
       {format_each(json_number("{0}") + " AS {0}", MEASURES)},
       {format_each(json_string("{0}") + " AS {0}", ["text_description", "icon"])},
       CASE WHEN json_type(doc, '$.present_weather') = 'ARRAY'
            THEN [IF(json_type(code) = 'VARCHAR', code ->> '$', NULL)
                  FOR code IN json_extract(doc, '$.present_weather[*]')] END AS present_weather,
       {json_string("fetched_at")} AS fetched_at, {json_string("location.city")} AS city,
       {format_each(json_number("location.{0}") + " AS {0}", ["latitude", "longitude"])}
FROM {json_object_rows("observation_messages", "msg_value")}
"""

_ALERT_FIELDS = ", ".join(
    f"{json_text(field)} AS {name}"
    for field, name in zip(ALERT_PAYLOAD_SCHEMA.names, RAW_ALERT_SCHEMA.names)
)
DECODED_ALERTS = f"""
SELECT msg_partition, msg_offset, {to_utc("arrival_ts")} AS arrival_ts, msg_key, {_ALERT_FIELDS},
       {parse_fetched_at_sql("fetched_at")} AS event_time
FROM {json_object_rows("alert_messages", "msg_value")}
"""
