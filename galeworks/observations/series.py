"""Time series operations on readings: rolling averages, anomaly detection and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from galeworks.functions.times import DAY, HOUR
from galeworks.ingest.polling import OBSERVATION_POLL_INTERVAL
from galeworks.observations.readings import get_city_readings, get_station_temperatures
from galeworks.operators.intervals import with_next_point
from galeworks.operators.trailing import with_preceding_stats, with_trailing_means
from galeworks.schemas import AVG_COLUMN_BY_MEASURE


def compute_rolling_averages(
    observations: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Compute the count and averages per city over a trailing window ending at each reading."""
    readings = get_city_readings(observations, *AVG_COLUMN_BY_MEASURE)
    return with_trailing_means(
        readings, ["city"], "observed_at", window_seconds, AVG_COLUMN_BY_MEASURE
    ).selectExpr(
        "city",
        "observed_at",
        "span_count AS reading_count",
        *AVG_COLUMN_BY_MEASURE.values(),
    )


def find_temperature_anomalies(
    observations: DataFrame,
    window_seconds: int = 7 * DAY,
    min_readings: int = 10,
    max_z: float = 3,
) -> DataFrame:
    """Return the temperature readings whose absolute z-score exceeds ``max_z``.

    The baseline is the station's readings in the preceding ``window_seconds``. A reading is never
    flagged if its baseline has fewer than ``min_readings`` readings or zero variance.
    """
    temperatures = get_station_temperatures(observations)
    stats_df = with_preceding_stats(
        temperatures, ["station_id"], "observed_at", window_seconds, "temperature_c"
    )
    return (
        stats_df.filter(col("span_count") >= min_readings)
        .selectExpr(
            *temperatures.columns,
            "span_count AS baseline_count",
            "span_mean AS baseline_mean",
            "span_stddev AS baseline_stddev",
            "try_divide(temperature_c - span_mean, span_stddev) AS z_score",
        )
        .filter(F.abs("z_score") > max_z)
    )


def interpolate_hourly_temperatures(
    observations: DataFrame, max_gap: int = 2 * OBSERVATION_POLL_INTERVAL
) -> DataFrame:
    """Resample each station's temperatures to whole UTC hours.

    Hours between two readings at most ``max_gap`` seconds apart are linearly interpolated. Longer
    gaps are not filled. Each reading generates the hours from its own timestamp (inclusive) to the
    next reading's (exclusive).
    """
    readings = get_station_temperatures(observations).withColumn(
        "at", unix_seconds("observed_at")
    )
    hour_ranges = with_next_point(
        readings, ["station_id"], "observed_at", max_gap
    ).selectExpr(
        "*",
        f"ceil(at / {HOUR}) AS first_hour",
        f"floor(coalesce(next.at - 1, at) / {HOUR}) AS last_hour",
    )
    hourly_df = hour_ranges.filter("first_hour <= last_hour").selectExpr(
        "*",
        f"explode(sequence(first_hour * {HOUR}, last_hour * {HOUR}, {HOUR})) AS tick",
    )
    interpolation_sql = "temperature_c + (next.temperature_c - temperature_c) * (tick - at) / (next.at - at)"
    return hourly_df.selectExpr(
        "station_id",
        "timestamp_seconds(tick) AS hour_ts",
        f"IF(tick = at, temperature_c, round({interpolation_sql}, 9)) AS temperature_c",
        "tick <> at AS interpolated",
    )
