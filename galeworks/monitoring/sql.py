"""DuckDB SQL reference implementations of the health queries."""

from galeworks.functions.sql import (
    format_each,
    great_circle_km,
    parse_timestamp_sql,
    json_object,
    qualify_last_per_key,
    to_utc,
)
from galeworks.ingest.sql import DECODED_ALERTS
from galeworks.observations.sql import STATION_READINGS, STATION_TEMPERATURES
from galeworks.schemas import MEASURES

_MESSAGES = format_each(
    "SELECT '{0}' AS source_table, * FROM {0}",
    ["observation_messages", "alert_messages", "changelog_messages"],
    " UNION ALL ",
)

UNREADABLE_MESSAGES = rf"""
SELECT source_table, msg_partition, msg_offset, {to_utc("arrival_ts")} AS arrival_ts, msg_key,
       msg_value,
       CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(msg_value) THEN 'not_object' ELSE 'malformed' END AS reason
FROM ({_MESSAGES}) WHERE {json_object("msg_value")} IS NULL
"""

PARTITION_HEALTH = f"""
WITH messages AS ({_MESSAGES}),
busiest AS (
    SELECT source_table, msg_partition, msg_key AS top_key, count(*) AS sent FROM messages
    WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
    {qualify_last_per_key("source_table, msg_partition", "sent DESC, top_key")}
)
SELECT source_table, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(DISTINCT [msg_key, msg_value]) AS repeated_messages,
       count(DISTINCT msg_key) AS key_count, max(top_key) AS top_key,
       coalesce(max(sent), 0) AS top_key_messages
FROM messages LEFT JOIN busiest USING (source_table, msg_partition) GROUP BY 1, 2
"""

SERVICE_HEALTH = f"""
SELECT endpoint, date_trunc('hour', {to_utc("fetched_at")}) AS hour_start, count(*) AS request_count,
       count(*) FILTER (status < 400 AND {json_object("body")} IS NOT NULL) AS good,
       count(*) FILTER (status IS NULL) AS unanswered,
       count(*) FILTER (status >= 400) AS http_errors,
       request_count - good - unanswered - http_errors AS bad_bodies,
       (request_count - good) / request_count AS failure_rate
FROM (FROM station_responses UNION ALL BY NAME SELECT 'alerts' AS endpoint, * FROM alert_responses)
GROUP BY 1, 2
"""

LATE_ALERTS = f"""
SELECT msg_partition, msg_offset, id AS alert_id, city, event_time,
       max(event_time) OVER earlier - INTERVAL 10 SECOND AS watermark_ts,
       (epoch_us(watermark_ts) - epoch_us(event_time)) / 1e6 AS seconds_late
FROM ({DECODED_ALERTS})
WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_late > 0
"""

OUTAGES = f"""
SELECT station_id, observed_at AS gap_start,
       lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS gap_end,
       epoch(coalesce(gap_end, max(observed_at) OVER ()) - observed_at) / 60 AS gap_minutes
FROM {STATION_READINGS} QUALIFY gap_minutes > 724
"""

STATION_QUALITY = f"""
WITH polls AS (
    SELECT *, count(DISTINCT temperature_c) OVER (PARTITION BY station_id, observed_at) AS versions
    FROM (SELECT DISTINCT *, {parse_timestamp_sql("observation_time")} AS observed_at FROM observations)
)
SELECT station_id, count(*) AS row_count, count(*) - count(observed_at) AS bad_time_rows,
       count(DISTINCT observed_at) AS reading_count,
       count(DISTINCT observed_at) FILTER (versions > 1) AS corrected_readings,
       count(*) - count(temperature_c) AS no_temperature_rows,
       count(*) - count(pressure_hpa) AS no_pressure_rows,
       count(*) FILTER ({format_each("{0} IS NULL", MEASURES, " AND ")}) AS empty_rows,
       count(*) FILTER (temperature_c NOT BETWEEN -90 AND 60 OR wind_speed_kmh < 0
                        OR humidity_percent NOT BETWEEN 0 AND 100) AS implausible_rows
FROM polls WHERE station_id IS NOT NULL GROUP BY station_id
"""

STUCK_THERMOMETERS = f"""
SELECT station_id, min(observed_at) AS run_start, max(observed_at) AS run_end,
       count(*) AS reading_count, temperature_c
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
          - row_number() OVER (PARTITION BY station_id, temperature_c ORDER BY observed_at) AS run
      FROM {STATION_TEMPERATURES})
GROUP BY station_id, temperature_c, run
HAVING reading_count >= 4 AND run_end >= run_start + INTERVAL 24 HOUR
"""

SCREENED_TEMPERATURES = f"""
WITH checked AS (
    SELECT station_id, observed_at, temperature_c, date_trunc('hour', observed_at) AS hour,
           location.latitude AS lat, location.longitude AS lon,
           CASE WHEN temperature_c IS NULL THEN 'missing'
                WHEN temperature_c NOT BETWEEN -90 AND 60 THEN 'implausible'
                WHEN EXISTS (FROM ({STUCK_THERMOMETERS}) run WHERE run.station_id = r.station_id
                             AND r.observed_at BETWEEN run_start AND run_end) THEN 'stuck'
           END AS fault
    FROM {STATION_READINGS} r
), candidates AS (
    FROM checked WHERE fault IS NULL AND lat IS NOT NULL AND lon IS NOT NULL
), neighbours AS (
    SELECT c.station_id, c.observed_at, n.temperature_c AS nearby,
           round({great_circle_km("c", "n")}, 6) AS km
    FROM candidates c
    JOIN (FROM candidates {qualify_last_per_key("station_id, hour", "observed_at DESC")}) n USING (hour)
    WHERE n.station_id <> c.station_id AND km <= 100
    QUALIFY row_number()
        OVER (PARTITION BY c.station_id, c.observed_at ORDER BY km, n.station_id) <= 5
)
SELECT station_id, observed_at, temperature_c,
       coalesce(fault, CASE WHEN count(nearby) < 3 THEN 'unchecked'
                            WHEN abs(temperature_c - median(nearby)) > 5 THEN 'contradicted'
                            ELSE 'confirmed' END) AS verdict,
       count(nearby)::INT AS neighbour_count, median(nearby) AS neighbour_median_c
FROM checked LEFT JOIN neighbours USING (station_id, observed_at)
GROUP BY station_id, observed_at, temperature_c, fault
"""
