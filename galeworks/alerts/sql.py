"""Reference implementations of the alert queries in DuckDB SQL."""

from galeworks.functions.sql import (
    SEVERITY_LEVEL,
    IS_SERIOUS,
    alert_columns,
    format_each,
    parse_timestamp_sql,
    qualify_last_per_key,
    to_utc,
)
from galeworks.observations.sql import readings

AS_OF = "TIMESTAMP '2024-01-15 12:00:00'"

_MAX_LENGTHS = {
    "id": 255,
    "event": 100,
    "city": 50,
    "urgency": 50,
    "certainty": 50,
    "response": 50,
}
_LENGTH_CHECKS = ", ".join(
    f"IF(length({name}) > {limit}, '{name}_too_long', NULL)"
    for name, limit in _MAX_LENGTHS.items()
)
_REJECTION_REASONS = (
    f"[r FOR r IN [IF(id IS NULL, 'id_null', NULL), {_LENGTH_CHECKS}] IF r IS NOT NULL]"
)
IS_STORABLE = f"{IS_SERIOUS} AND len({_REJECTION_REASONS}) = 0"


def enriched_columns_sql(
    as_of: str, parse_template: str = parse_timestamp_sql("r.{0}")
) -> str:
    """Build the SELECT list of the 17 enriched columns for raw alerts aliased as ``r``."""
    sent, effective, expires = (
        format_each(parse_template, [name]) for name in ("sent", "effective", "expires")
    )
    return f"""id AS alert_id, city, event, headline, severity, {SEVERITY_LEVEL} AS severity_level, urgency,
        certainty, {sent} AS sent, {effective} AS effective, {expires} AS expires,
        (r.effective IS NULL OR {effective} <= {as_of})
            AND (r.expires IS NULL OR {as_of} < {expires}) AS is_active,
        (epoch({expires}) - epoch({effective})) / 3600 AS alert_duration_hours,
        area_desc, description, instruction, response"""


def _deduplicated_records_sql(keys: str, order_by: str = "seq DESC") -> str:
    not_null_filter = format_each("{0} IS NOT NULL", keys.split(", "), " AND ")
    return f"(FROM alert_records WHERE {not_null_filter} {qualify_last_per_key(keys, order_by)})"


def _effective_periods_sql(keys: str) -> str:
    return f"(FROM (SELECT {enriched_columns_sql(AS_OF)} FROM {_deduplicated_records_sql(keys)} r) WHERE effective < expires)"


_CITY_KEY = "replace(lower(location.city), ' ', '_')"
_READINGS = readings(_CITY_KEY, "city")

ENRICHED_ALERTS = f"SELECT seq, {enriched_columns_sql(AS_OF)} FROM alert_records r"

WALL_CLOCK = f"IF({parse_timestamp_sql('r.{0}')} IS NULL, NULL, try_cast(r.{{0}}[:19] AS TIMESTAMP))"
WALL_CLOCK_ALERTS = f"""
SELECT w.seq, w.alert_id, w.city, w.sent, w.effective, w.expires, w.is_active,
       w.alert_duration_hours, w.is_active IS DISTINCT FROM e.is_active AS status_differs
FROM (SELECT seq, {enriched_columns_sql(AS_OF, WALL_CLOCK)} FROM alert_records r WHERE {IS_SERIOUS}) w
JOIN (SELECT DISTINCT seq, is_active FROM ({ENRICHED_ALERTS})) e USING (seq)
"""

REJECTED_ALERTS = f"""
SELECT DISTINCT seq, id AS alert_id, city, event, {_REJECTION_REASONS} AS reasons
FROM alert_records WHERE {IS_SERIOUS} AND len({_REJECTION_REASONS}) > 0
"""

FIRST_ALERTS = f"""
SELECT row_number() OVER (ORDER BY alert_id)::INT AS row_no, {alert_columns()}
FROM stored_alerts QUALIFY row_no <= 10
"""

LIFECYCLES = f"""
SELECT id AS alert_id, count(DISTINCT seq) AS record_count, {to_utc("min(arrival_ts)")} AS first_seen,
       {to_utc("max(arrival_ts)")} AS last_seen, count(DISTINCT city) AS city_count,
       count(DISTINCT [severity, sent, effective, expires]) AS revision_count,
       first(severity ORDER BY seq) AS first_severity, last(severity ORDER BY seq) AS last_severity,
       max({SEVERITY_LEVEL}) AS peak_level
FROM alert_records WHERE id IS NOT NULL GROUP BY id
"""

MASKED_DOWNGRADES = f"""
SELECT id AS alert_id, stored.severity AS stored_severity, stored.seq AS stored_seq,
       last(later.severity ORDER BY later.seq) AS latest_severity,
       {to_utc("first(later.arrival_ts ORDER BY later.seq)")} AS downgraded_at
FROM (FROM alert_records WHERE {IS_SERIOUS} {qualify_last_per_key("id")}) stored
JOIN alert_records later USING (id) WHERE later.seq > stored.seq GROUP BY 1, 2, 3
"""

DETECTION_LAGS = f"""
WITH lags AS (
    SELECT event, (epoch_us(arrival_ts) - epoch_us({parse_timestamp_sql("sent")})) / 1e6 AS lag
    FROM {_deduplicated_records_sql("id", "seq")} WHERE event IS NOT NULL AND lag IS NOT NULL
)
SELECT event, count(*) AS alert_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_seconds,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(lag) AS max_seconds, count(*) FILTER (lag > 3600) AS over_one_hour
FROM lags GROUP BY event
"""

DAILY_SUMMARY = f"""
SELECT grain, {to_utc("arrival_ts")}::DATE AS utc_day,
       IF(grain = 'day', '(all)', r.severity) AS severity,
       IF(grain = 'event', coalesce(r.event, '(none)'), '(all)') AS event,
       count(DISTINCT id) AS alert_count, count(DISTINCT city) AS city_count
FROM alert_records r, unnest(['event', 'severity', 'day']) AS grains(grain)
WHERE id IS NOT NULL AND r.{IS_SERIOUS} GROUP BY 1, 2, 3, 4
"""

AREA_COUNTS = f"""
SELECT area, count(*) AS alert_count, count(*) FILTER ({IS_SERIOUS}) AS serious_count,
       max({SEVERITY_LEVEL}) AS peak_level
FROM (SELECT DISTINCT id, severity, lower(trim(piece, ' ')) AS area
      FROM {_deduplicated_records_sql("id")}, unnest(string_split(area_desc, ';')) AS pieces(piece))
WHERE area <> '' GROUP BY area
"""

TIME_UNDER_ALERT = f"""
WITH covers AS (FROM {_effective_periods_sql("id, city")} WHERE {IS_SERIOUS}),
starts AS (
    SELECT DISTINCT city, effective FROM covers a WHERE NOT EXISTS (
        FROM covers b WHERE a.city = b.city AND b.effective < a.effective
         AND a.effective <= b.expires)
), spells AS (
    SELECT c.city, count(*) AS alerts, epoch(max(expires) - s.effective) / 3600 AS hours
    FROM covers c ASOF JOIN starts s ON c.city = s.city AND c.effective >= s.effective
    GROUP BY c.city, s.effective
)
SELECT city, sum(alerts)::BIGINT AS alert_count, count(*) AS spell_count,
       sum(hours) AS total_hours, max(hours) AS longest_hours
FROM spells GROUP BY city
"""

IN_FORCE_TIMELINE = f"""
WITH covers AS (FROM {_effective_periods_sql("id")} WHERE {IS_SERIOUS})
SELECT severity, changed_at, count(*) FILTER (effective = changed_at) AS started,
       count(*) FILTER (expires = changed_at) AS ended,
       count(*) FILTER (effective <= changed_at AND changed_at < expires) AS in_force
FROM (SELECT DISTINCT severity, unnest([effective, expires]) AS changed_at FROM covers)
JOIN covers USING (severity) GROUP BY ALL
"""

WEATHER_SYSTEMS = f"""
WITH RECURSIVE covers AS (FROM {_effective_periods_sql("id, city")}),
links AS (
    SELECT DISTINCT a.alert_id AS one, b.alert_id AS other FROM covers a JOIN covers b
        ON a.city = b.city AND a.effective < b.expires AND b.effective < a.expires
), reached AS (
    FROM links UNION SELECT reached.one, links.other FROM reached JOIN links
        ON reached.other = links.one
), members AS (SELECT one AS alert_id, min(other) AS system_id FROM reached GROUP BY one)
FROM members JOIN (
    SELECT system_id, count(DISTINCT alert_id) AS system_alerts,
           count(DISTINCT city) AS system_cities, min(effective) AS system_start,
           max(expires) AS system_end
    FROM members JOIN covers USING (alert_id) GROUP BY system_id
) USING (system_id)
"""

STATUS_BOARD = f"""
WITH conditions AS (
    SELECT {_CITY_KEY} AS city_key, {parse_timestamp_sql("observation_time")} AS observed_at, temperature_c,
           wind_speed_kmh, text_description
    FROM observations WHERE {to_utc("arrival_ts")} <= {AS_OF} AND observed_at IS NOT NULL
    {qualify_last_per_key("city_key", "observed_at DESC, seq DESC")}
), known AS (
    SELECT {enriched_columns_sql(AS_OF)} FROM alert_records r
    WHERE {to_utc("arrival_ts")} <= {AS_OF} AND id IS NOT NULL {qualify_last_per_key("id, city")}
), active AS (
    SELECT city AS city_key, count(*) OVER (PARTITION BY city) AS alerts, alert_id, severity
    FROM known WHERE is_active AND {IS_SERIOUS} {qualify_last_per_key("city", "severity_level DESC, alert_id")}
)
SELECT city_key, observed_at, temperature_c, wind_speed_kmh, text_description,
       coalesce(alerts, 0) AS active_alerts, alert_id AS top_alert_id, severity AS top_severity
FROM locations LEFT JOIN conditions USING (city_key) LEFT JOIN active USING (city_key)
"""

CONDITIONS_DURING_ALERTS = f"""
SELECT alert_id, a.city, severity, count(observed_at) AS reading_count,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       max(wind_gust_kmh) AS max_gust_kmh, min(visibility_km) AS min_visibility_km,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM {_effective_periods_sql("id, city")} a LEFT JOIN {_READINGS} o
  ON a.city = o.city AND effective <= observed_at AND observed_at < expires
WHERE {IS_SERIOUS} GROUP BY ALL
"""

READINGS_BEFORE_ALERTS = f"""
SELECT alert_id, a.city, sent, observed_at, epoch(sent - observed_at) / 60 AS age_minutes,
       temperature_c, wind_speed_kmh, pressure_hpa
FROM (SELECT {enriched_columns_sql(AS_OF)} FROM {_deduplicated_records_sql("id, city", "seq")} r) a
ASOF LEFT JOIN {_READINGS} o ON a.city = o.city AND sent >= observed_at WHERE sent IS NOT NULL
"""

GUSTS_WITHOUT_WARNING = f"""
SELECT city, observed_at, reporting_station AS station_id, wind_gust_kmh
FROM {_READINGS} o WHERE wind_gust_kmh >= 60 AND NOT EXISTS (
    FROM (SELECT DISTINCT city, effective, expires FROM alert_records WHERE {IS_SERIOUS}) a
    WHERE a.city = o.city AND (effective IS NULL OR {parse_timestamp_sql("effective")} <= observed_at)
      AND (expires IS NULL OR observed_at < {parse_timestamp_sql("expires")}))
"""
