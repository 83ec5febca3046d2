"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from galeworks.alerts.sql import IS_STORABLE, WALL_CLOCK, enriched_columns_sql
from galeworks.changes.sql import (
    ALERT_ROW,
    SNAPSHOT_POSITION,
    IMAGE_FIELDS,
    POST_SNAPSHOT_ENTRIES,
    VALID_MESSAGES,
    replayed_table_sql,
)
from galeworks.functions.sql import (
    AVERAGE_COLUMNS,
    LAST_ARRIVAL_FIRST,
    SEVERITY_LEVEL,
    IS_SERIOUS,
    alert_columns,
    parse_fetched_at_sql,
    parse_timestamp_sql,
    json_number,
    json_string,
    json_text,
    qualify_last_per_key,
    json_object_rows,
    to_utc,
)
from galeworks.ingest.sql import (
    CITY_STATIONS,
    DECODED_ALERTS,
    DECODED_OBSERVATIONS,
    successful_station_responses_sql,
)
from galeworks.observations.sql import ARRIVALS, STORED_AVERAGES, window_means
from galeworks.schemas import MEASURES


def merged_averages(source: str) -> str:
    """Return SQL for the stored averages after upserting the daily averages of ``source``.

    The ``outcome`` column shows whether each row was inserted, replaced or kept.
    """
    return f"""
        WITH fresh AS (FROM ({window_means(source, "day")}) WHERE length(city) <= 100)
        SELECT fresh.*, IF(s.city IS NULL, 'inserted', 'replaced') AS outcome FROM fresh
        LEFT JOIN {STORED_AVERAGES} s ON s.window_start = fresh.window_start AND s.city = fresh.city
        UNION ALL SELECT *, 'kept' FROM {STORED_AVERAGES}
        ANTI JOIN fresh USING (window_start, city)"""


def alert_states(
    alerts: str, order_by: str, stored_table: str = "stored_alerts"
) -> str:
    """Return SQL for every row version when raw ``alerts`` are upserted in order.

    Versions are numbered by the ``turn`` column.
    """
    return f"""(
        SELECT * REPLACE (
            first(insert_time) OVER (PARTITION BY alert_id ORDER BY turn) AS insert_time)
        FROM (SELECT 0 AS turn, {alert_columns()} FROM {stored_table}
              UNION ALL
              SELECT row_number() OVER (ORDER BY {order_by}), {enriched_columns_sql("arrival_ts")},
                     date_trunc('second', arrival_ts)
              FROM {alerts} r WHERE {IS_STORABLE}))"""


def final_alerts(states: str) -> str:
    """Return SQL for the latest version of each alert in :func:`alert_states`."""
    return f"SELECT * EXCLUDE (turn) FROM {states} {qualify_last_per_key('alert_id', 'turn DESC')}"


def published_changes(states: str) -> str:
    """Return SQL for the numbered changelog messages derived from :func:`alert_states`."""
    return f"""
        WITH changes AS (
            SELECT turn, {ALERT_ROW} AS new,
                   lag({ALERT_ROW}) OVER (PARTITION BY alert_id ORDER BY turn) AS old
            FROM {states} QUALIFY old IS DISTINCT FROM new
        ), messages AS (
            SELECT turn, 'c' AS op, new AS image FROM changes
            UNION ALL SELECT turn, 'd', old FROM changes WHERE old IS NOT NULL
        )
        SELECT row_number() OVER (PARTITION BY image.alert_id ORDER BY turn, op DESC) AS change_no,
               op, image.*
        FROM messages"""


AVERAGES_TABLE = f"""
SELECT * EXCLUDE (outcome) FROM ({merged_averages(f"({DECODED_OBSERVATIONS})")})
"""

MINUTE_MEANS = window_means(ARRIVALS, "minute")

SLIDING_MEANS = f"""
SELECT time_bucket(INTERVAL 6 HOUR, arrival_ts) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, city, count(*) AS row_count, {AVERAGE_COLUMNS}
FROM {ARRIVALS}, unnest([0, 6, 12, 18]) AS starts(back)
WHERE city IS NOT NULL GROUP BY window_start, city
"""

_STREAMED_STATES = alert_states(
    f"({DECODED_ALERTS})", "arrival_ts, msg_partition, msg_offset"
)
ALERT_TABLE = final_alerts(_STREAMED_STATES)
ALERT_TABLE_CHANGES = published_changes(_STREAMED_STATES)

_CUTOVER_TIMESTAMP = "TIMESTAMP '2024-01-25 00:00:00'"
WALL_CLOCK_ALERT_TABLE = f"""
WITH written AS (
    SELECT {enriched_columns_sql(_CUTOVER_TIMESTAMP, WALL_CLOCK)} FROM ({DECODED_ALERTS}) r WHERE {IS_STORABLE}
    {qualify_last_per_key("id", LAST_ARRIVAL_FIRST)}
)
SELECT written.*, IF(s.alert_id IS NULL, {_CUTOVER_TIMESTAMP}, {to_utc("s.insert_time")}) AS insert_time
FROM written LEFT JOIN stored_alerts s ON s.alert_id = written.alert_id
UNION ALL SELECT {alert_columns()} FROM stored_alerts ANTI JOIN written USING (alert_id)
"""

PUBLISHED_LOG = f"""
SELECT {SNAPSHOT_POSITION} AS log_pos, 0 AS step, alert_id AS msg_key, 'c' AS op, {alert_columns()}
FROM alert_snapshot
UNION ALL SELECT log_pos, 0, alert_id, 'd', {alert_columns("row_before.")}
FROM {POST_SNAPSHOT_ENTRIES} WHERE op <> 'c'
UNION ALL SELECT log_pos, IF(op = 'u', 1, 0), alert_id, 'c', {alert_columns("row_after.")}
FROM {POST_SNAPSHOT_ENTRIES} WHERE op <> 'd'
"""

CURRENT_CONDITIONS = f"""
SELECT city_key, station_id, response_id,
       {parse_timestamp_sql(json_text("properties.observationTime"))} AS observed_at,
       {json_number("properties.temperature.value")} AS temperature_c,
       {json_number("properties.windSpeed.value")} AS wind_speed_kmh,
       {json_number("properties.relativeHumidity.value")} AS humidity_percent,
       {json_text("properties.textDescription")} AS text_description
FROM ({CITY_STATIONS}) JOIN {successful_station_responses_sql("observation")} USING (station_id)
WHERE station_id <> '' AND observed_at IS NOT NULL
{qualify_last_per_key("city_key", "observed_at DESC, response_id DESC")}
"""

DISTINCT_OBSERVATIONS = f"""
SELECT DISTINCT station_id, {parse_timestamp_sql("observation_time")} AS observed_at, {", ".join(MEASURES)}
FROM ({DECODED_OBSERVATIONS}) WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
"""

ALERT_OBSERVATION_PAIRS = f"""
WITH notices AS (
    SELECT DISTINCT {json_string("id")} AS alert_id, {json_string("city")} AS city,
           {parse_timestamp_sql(json_string("sent"))} AS sent
    FROM {json_object_rows("alert_messages", "msg_value")}
    WHERE {json_string("severity")} IN ('Severe', 'Extreme') AND alert_id IS NOT NULL
), readings AS (
    SELECT DISTINCT replace(lower(city), ' ', '_') AS city,
           {parse_timestamp_sql("observation_time")} AS observed_at, temperature_c, wind_speed_kmh,
           wind_gust_kmh
    FROM ({DECODED_OBSERVATIONS})
)
FROM notices JOIN readings USING (city)
WHERE observed_at BETWEEN sent - INTERVAL 3 HOUR AND sent + INTERVAL 3 HOUR
"""

# Assumes a single micro-batch, so no row is behind the watermark.
MINUTE_COUNTS = f"""
SELECT date_trunc('minute', {parse_fetched_at_sql("fetched_at")}) AS window_start,
       {SEVERITY_LEVEL} AS severity_level, count(*) AS row_count
FROM alert_records WHERE window_start IS NOT NULL GROUP BY ALL
"""

CITY_ALERTS = f"""
SELECT id AS alert_id, city, seq, event, severity, {SEVERITY_LEVEL} AS severity_level,
       {parse_timestamp_sql("effective")} AS effective, {parse_timestamp_sql("expires")} AS expires
FROM (FROM alert_records {qualify_last_per_key("id, city")})
WHERE id IS NOT NULL AND city IS NOT NULL AND {IS_SERIOUS}
"""

ESCALATIONS = f"""
SELECT seq, {to_utc("arrival_ts")} AS arrival_ts, id AS alert_id, city, event,
       {SEVERITY_LEVEL} AS severity_level, max({SEVERITY_LEVEL}) OVER earlier AS previous_level
FROM (SELECT DISTINCT * FROM alert_records) WHERE id IS NOT NULL AND city IS NOT NULL
WINDOW earlier AS (PARTITION BY id, city ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY severity_level >= 2 AND severity_level > coalesce(previous_level, 0)
"""

EPISODES = f"""
WITH sightings AS (
    SELECT city, {parse_fetched_at_sql("fetched_at")} AS seen, count(*) AS records, max({SEVERITY_LEVEL}) AS level
    FROM alert_records WHERE city IS NOT NULL AND {IS_SERIOUS} AND seen IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY city ORDER BY seen) + INTERVAL 2 HOUR AS opens
    FROM sightings
)
SELECT city, min(seen) AS first_seen, max(seen) AS last_seen, sum(records)::BIGINT AS record_count,
       max(level) AS peak_level
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY seen) AS episode
      FROM marked)
GROUP BY city, episode
"""

REPLICA = f"""
SELECT {IMAGE_FIELDS}
FROM (SELECT op, doc -> 'after' AS fields FROM {VALID_MESSAGES}
      {qualify_last_per_key("alert_id", LAST_ARRIVAL_FIRST)})
WHERE op <> 'd'
"""

SEVERITY_TOTALS = f"""
SELECT city, severity, count(*) AS alert_count, count(*) FILTER (is_active) AS active_count
FROM ({replayed_table_sql()}) WHERE city IS NOT NULL AND severity IS NOT NULL GROUP BY ALL
"""
