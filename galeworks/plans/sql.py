"""DuckDB SQL equivalents of the end-to-end plans and table maintenance jobs."""

from galeworks.alerts.sql import AS_OF
from galeworks.changes.sql import VERSION_DIFFERENCES
from galeworks.functions.sql import (
    alert_columns,
    json_number,
    json_text,
    json_object_rows,
    to_utc,
)
from galeworks.ingest.sql import CITY_STATIONS, successful_station_responses_sql
from galeworks.observations.sql import ARRIVALS, window_means
from galeworks.schemas import ALERT_PROPERTIES_SCHEMA, RAW_ALERT_SCHEMA
from galeworks.streaming.sql import (
    alert_states,
    final_alerts,
    merged_averages,
    published_changes,
)

_FETCHED_AT_TEXT = f"strftime({to_utc('r.fetched_at')}, '%Y-%m-%dT%H:%M:%S.%f')"


def _quantity(name: str) -> str:
    return json_number(f"properties.{name}.value")


_OBSERVATION_ARRIVALS = f"""(
SELECT city_key AS msg_key, station_id,
       {json_text("properties.observationTime")} AS observation_time,
       {_quantity("temperature")} AS temperature_c, {_quantity("dewpoint")} AS dewpoint_c,
       {_quantity("windSpeed")} AS wind_speed_kmh,
       {_quantity("windDirection")} AS wind_direction_deg,
       {_quantity("windGust")} AS wind_gust_kmh,
       {_quantity("relativeHumidity")} AS humidity_percent,
       nullif({_quantity("barometricPressure")}, 0) / 100 AS pressure_hpa,
       nullif({_quantity("visibility")}, 0) / 1000 AS visibility_km,
       {json_text("properties.textDescription")} AS text_description,
       {json_text("properties.icon")} AS icon,
       [{json_text("raw", "code")} FOR code IN json_extract(doc, '$.properties.presentWeather[*]')]
           AS present_weather,
       {_FETCHED_AT_TEXT} || 'Z' AS fetched_at, city, c.lat AS latitude, c.lon AS longitude,
       {to_utc("r.fetched_at")} AS arrival_ts
FROM ({CITY_STATIONS}) c JOIN {successful_station_responses_sql("observation")} r USING (station_id)
WHERE station_id <> '')"""

_PROPERTIES = ", ".join(
    f"{json_text(f'properties.{field}', 'feature')} AS {name}"
    for field, name in zip(ALERT_PROPERTIES_SCHEMA.names, RAW_ALERT_SCHEMA.names[3:])
)
_ALERT_ARRIVALS = f"""(
SELECT city_key AS msg_key, city_key AS city, {_FETCHED_AT_TEXT} AS fetched_at,
       {json_text("id", "feature")} AS id, {_PROPERTIES},
       {to_utc("r.fetched_at")} AS arrival_ts, response_id, place
FROM {json_object_rows("alert_responses", "body")} r JOIN locations USING (lat, lon),
     unnest(json_extract(doc, '$.features[*]')) WITH ORDINALITY AS listed(feature, place)
WHERE status < 400 AND json_type(feature, '$.properties') = 'OBJECT')"""

_FRESH_STATES = alert_states(
    _ALERT_ARRIVALS,
    "arrival_ts, response_id, msg_key, place",
    "(FROM stored_alerts WHERE false)",
)

OBSERVATION_MESSAGES = f"SELECT * EXCLUDE (arrival_ts) FROM {_OBSERVATION_ARRIVALS}"

ALERT_MESSAGES = (
    f"SELECT * EXCLUDE (arrival_ts, response_id, place) FROM {_ALERT_ARRIVALS}"
)

FRESH_AVERAGES_TABLE = f"""
SELECT * FROM ({window_means(_OBSERVATION_ARRIVALS, "day")}) WHERE length(city) <= 100
"""

FRESH_ALERT_TABLE = final_alerts(_FRESH_STATES)

OUTPUT_COUNTS = f"""
SELECT 'weather-data' AS output_name, count(*) AS row_count FROM {_OBSERVATION_ARRIVALS}
UNION ALL SELECT 'weather-alerts', count(*) FROM {_ALERT_ARRIVALS}
UNION ALL SELECT 'weather_avg_per_minute', count(*) FROM ({FRESH_AVERAGES_TABLE})
UNION ALL SELECT 'weather_active_alerts', count(*) FROM ({FRESH_ALERT_TABLE})
UNION ALL SELECT 'weather-alerts-changelog', count(*) FROM ({published_changes(_FRESH_STATES)})
"""

BACKFILLED_AVERAGES = merged_averages(ARRIVALS)

_ARCHIVE_NOW = (
    "(SELECT * REPLACE (TIMESTAMP '2024-01-22' AS arrival_ts) FROM alert_records)"
)
BACKFILLED_ALERTS = final_alerts(alert_states(_ARCHIVE_NOW, "seq"))

SWEEP_ACTIONS = f"""
WITH swept AS (
    SELECT *, IF(expires <= {AS_OF}, NULL, coalesce(effective <= {AS_OF}, true)) AS now_active
    FROM (SELECT {alert_columns()} FROM stored_alerts)
)
SELECT alert_id, CASE WHEN now_active IS NULL THEN 'deleted' WHEN now_active = is_active THEN 'kept'
                      ELSE 'refreshed' END AS action,
       is_active AS was_active, now_active AS is_active, expires
FROM swept
"""

POLLED_TABLE_CHANGES = f"""
SELECT row_number() OVER (PARTITION BY alert_id ORDER BY turn) AS change_no, * EXCLUDE (turn)
FROM (SELECT 0 AS turn, 'c' AS op, {alert_columns()} FROM alert_snapshot
      UNION ALL
      SELECT IF(image = 'before', 1, 2), IF(image = 'before', 'd', 'c'), * EXCLUDE (op, image)
      FROM ({VERSION_DIFFERENCES}))
"""
