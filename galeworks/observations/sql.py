"""DuckDB SQL reference implementations of the observation queries."""

from galeworks.functions.sql import (
    AVERAGE_COLUMNS,
    great_circle_km,
    parse_timestamp_sql,
    qualify_last_per_key,
    to_utc,
)
from galeworks.ingest.sql import display_name_sql
from galeworks.schemas import MEANS_SCHEMA, MEASURES


def readings(key_expr: str, key_name: str) -> str:
    """Build a subquery that keeps the latest row per ``key_expr`` and observation timestamp."""
    return f"""(
        FROM (SELECT {key_expr} AS owner, {parse_timestamp_sql("observation_time")} AS observed_at, *
              FROM observations)
        SELECT * RENAME (owner AS {key_name}, station_id AS reporting_station)
        WHERE owner IS NOT NULL AND observed_at IS NOT NULL {qualify_last_per_key("owner, observed_at")})"""


def window_means(relation: str, unit: str, time_col: str = "arrival_ts") -> str:
    """Build a query that averages the four measures per city and calendar ``unit``."""
    return f"""
        SELECT date_trunc('{unit}', {time_col})::TIMESTAMP AS window_start,
               window_start + INTERVAL 1 {unit} AS window_end, city, {AVERAGE_COLUMNS}
        FROM {relation} WHERE city IS NOT NULL GROUP BY window_start, city"""


ARRIVALS = f"""(SELECT * REPLACE ({to_utc("arrival_ts")} AS arrival_ts), location.city
    FROM observations)"""
STORED_AVERAGES = f"""(SELECT * REPLACE ({to_utc("window_start")} AS window_start,
    {to_utc("window_end")} AS window_end) FROM stored_averages)"""
CITY_READINGS = readings("location.city", "city")
STATION_READINGS = readings("station_id", "station_id")
STATION_TEMPERATURES = f"""(SELECT station_id, observed_at, temperature_c FROM {STATION_READINGS}
    WHERE temperature_c IS NOT NULL)"""

NEWEST_READINGS = f"""
SELECT station_id, seq, {parse_timestamp_sql("observation_time")} AS observed_at, {", ".join(MEASURES)},
       text_description, location.city
FROM observations WHERE station_id IS NOT NULL
{qualify_last_per_key("station_id", "observed_at DESC NULLS LAST, seq DESC")}
"""

CITY_MEANS = f"""
SELECT city, count(*) AS row_count, {AVERAGE_COLUMNS} FROM {ARRIVALS} WHERE city IS NOT NULL GROUP BY ALL
"""

HOURLY_MEANS = window_means(ARRIVALS, "hour")

DAILY_RANKINGS = f"""
WITH daily AS (
    SELECT arrival_ts::DATE AS utc_day, city, avg(temperature_c) AS avg_temperature_c
    FROM {ARRIVALS} WHERE city IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL
)
SELECT utc_day, side,
       row_number() OVER (PARTITION BY utc_day, side
                          ORDER BY direction * round(avg_temperature_c, 9), city)::INT AS rank_no,
       city, avg_temperature_c
FROM daily, (VALUES ('warmest', -1), ('coldest', 1)) AS sides(side, direction)
QUALIFY rank_no <= 10
"""

DAILY_READING_MEANS = f"""
SELECT observed_at::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end,
       city, count(*) AS reading_count, {AVERAGE_COLUMNS}
FROM {CITY_READINGS} GROUP BY window_start, city
"""

DAILY_EXTREMES = f"""
SELECT observed_at::DATE AS utc_day, city, min(temperature_c) AS min_temperature_c,
       first(observed_at ORDER BY temperature_c, observed_at)
           FILTER (temperature_c IS NOT NULL) AS coldest_at,
       max(temperature_c) AS max_temperature_c,
       first(observed_at ORDER BY temperature_c DESC, observed_at)
           FILTER (temperature_c IS NOT NULL) AS warmest_at,
       max(wind_gust_kmh) AS max_gust_kmh, min(visibility_km) AS min_visibility_km,
       min(pressure_hpa) AS min_pressure_hpa
FROM {CITY_READINGS} GROUP BY ALL
"""

DAILY_WINDS = f"""
WITH vectors AS (
    SELECT observed_at::DATE AS utc_day, station_id, count(*) AS reading_count,
           avg(wind_speed_kmh) AS mean_speed_kmh,
           avg(wind_speed_kmh * sin(radians(wind_direction_deg))) AS east,
           avg(wind_speed_kmh * cos(radians(wind_direction_deg))) AS north,
           sqrt(east * east + north * north) AS speed
    FROM {STATION_READINGS} WHERE wind_speed_kmh + wind_direction_deg IS NOT NULL
    GROUP BY utc_day, station_id
)
SELECT * EXCLUDE (east, north, speed), IF(speed < 1e-6, 0, speed) AS resultant_speed_kmh,
       IF(speed < 1e-6, NULL, round(degrees(atan2(east, north)) + 360)::INT % 360) AS direction_deg
FROM vectors
"""

WEATHER_CODE_COUNTS = f"""
SELECT city, weather_code, count(*) AS reading_count, count(*) / max(readings) AS reading_share,
       max(observed_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY city) AS readings FROM {CITY_READINGS}),
     unnest(list_distinct(present_weather)) AS codes(weather_code)
GROUP BY ALL
"""

TRAILING_MEANS = f"""
SELECT r.city, r.observed_at, count(*) AS reading_count, {AVERAGE_COLUMNS}
FROM (SELECT city, observed_at FROM {CITY_READINGS}) r JOIN {CITY_READINGS} s ON r.city = s.city
 AND s.observed_at > r.observed_at - INTERVAL 24 HOUR AND s.observed_at <= r.observed_at
GROUP BY ALL
"""

ANOMALIES = f"""
SELECT r.*, count(*) AS baseline_count, avg(b.temperature_c) AS baseline_mean,
       stddev_samp(b.temperature_c) AS baseline_stddev,
       (r.temperature_c - baseline_mean) / baseline_stddev AS z_score
FROM {STATION_TEMPERATURES} r JOIN {STATION_TEMPERATURES} b ON r.station_id = b.station_id
 AND b.observed_at >= r.observed_at - INTERVAL 7 DAY AND b.observed_at < r.observed_at
GROUP BY r.station_id, r.observed_at, r.temperature_c
HAVING baseline_count >= 10 AND count(DISTINCT b.temperature_c) > 1 AND abs(z_score) > 3
"""

HOURLY_TEMPERATURES = f"""
WITH series AS (FROM {STATION_TEMPERATURES}),
grid AS (
    SELECT station_id, unnest(generate_series(
        date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR)) AS hour_ts
    FROM series GROUP BY station_id
)
SELECT g.station_id, hour_ts,
       IF(a.observed_at = hour_ts, a.temperature_c,
          round(a.temperature_c + (b.temperature_c - a.temperature_c)
                * epoch(hour_ts - a.observed_at) / epoch(b.observed_at - a.observed_at), 9)
       ) AS temperature_c,
       a.observed_at <> hour_ts AS interpolated
FROM grid g
ASOF JOIN series a ON g.station_id = a.station_id AND hour_ts >= a.observed_at
ASOF JOIN series b ON g.station_id = b.station_id AND hour_ts <= b.observed_at
WHERE b.observed_at <= a.observed_at + INTERVAL 724 MINUTE
"""

FIRST_AVERAGES = f"""
SELECT row_number() OVER (ORDER BY window_start, city)::INT AS row_no, *
FROM {STORED_AVERAGES} QUALIFY row_no <= 10
"""

COMPLETED_AVERAGES = f"""
WITH own AS (
    FROM (
        FROM (SELECT *, {display_name_sql("city_key")} AS city FROM locations)
        CROSS JOIN (SELECT DISTINCT window_start FROM {STORED_AVERAGES})
        LEFT JOIN {STORED_AVERAGES} USING (window_start, city)
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEANS_SCHEMA.names)}))
), donors AS (
    SELECT window_start, measure, gap.city_key, donor.value AS given,
           {great_circle_km("gap", "donor")} AS km, pow(greatest(round(km, 6), 1), -2) AS weight
    FROM own gap JOIN own donor USING (window_start, measure)
    WHERE gap.value IS NULL AND donor.value IS NOT NULL AND round(km, 6) <= 100
    QUALIFY row_number() OVER (PARTITION BY window_start, measure, gap.city_key
                               ORDER BY round(km, 6), donor.city_key) <= 5
)
SELECT window_start, city_key, measure,
       coalesce(value, sum(weight * given) / sum(weight)) AS filled_value,
       IF(value IS NOT NULL, 'stored', IF(count(given) > 0, 'estimated', 'missing')) AS origin,
       count(given)::INT AS donor_count
FROM own LEFT JOIN donors USING (window_start, measure, city_key)
GROUP BY window_start, city_key, measure, value
"""
