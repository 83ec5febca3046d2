"""Daily and overall climate summaries of deduplicated readings, dated by observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hypot, struct, when

from galeworks.functions.times import utc_day
from galeworks.observations.averages import compute_window_averages
from galeworks.observations.readings import get_city_readings, get_station_readings
from galeworks.schemas import AVG_COLUMN_BY_MEASURE

# Direction is undefined when the mean wind vector's magnitude is below this value, in km/h.
_CALM_WIND_THRESHOLD = 1e-6


def compute_daily_reading_averages(observations: DataFrame) -> DataFrame:
    """Compute the reading count and the mean of each measure per city and UTC observation date."""
    readings_df = get_city_readings(observations, *AVG_COLUMN_BY_MEASURE)
    return compute_window_averages(
        readings_df, "1 day", "observed_at", count("*").alias("reading_count")
    )


def compute_daily_extremes(observations: DataFrame) -> DataFrame:
    """Compute daily extremes per city, with the earliest timestamp of each temperature extreme."""
    measures = ("temperature_c", "wind_gust_kmh", "visibility_km", "pressure_hpa")
    has_temperature = col("temperature_c").isNotNull()
    coldest_sort_key = when(has_temperature, struct("temperature_c", "observed_at"))
    warmest_sort_key = when(
        has_temperature, struct(-col("temperature_c"), "observed_at")
    )
    return (
        get_city_readings(observations, *measures)
        .groupBy(utc_day("observed_at").alias("utc_day"), "city")
        .agg(
            F.min("temperature_c").alias("min_temperature_c"),
            F.min(coldest_sort_key)["observed_at"].alias("coldest_at"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.min(warmest_sort_key)["observed_at"].alias("warmest_at"),
            F.max("wind_gust_kmh").alias("max_gust_kmh"),
            F.min("visibility_km").alias("min_visibility_km"),
            F.min("pressure_hpa").alias("min_pressure_hpa"),
        )
    )


def compute_daily_winds(observations: DataFrame) -> DataFrame:
    """Compute daily vector mean wind per station, so 350 and 10 degrees average to 0, not 180."""
    vectors_df = (
        get_station_readings(observations, "wind_speed_kmh", "wind_direction_deg")
        .dropna()
        .groupBy(utc_day("observed_at").alias("utc_day"), "station_id")
        .agg(
            count("*").alias("reading_count"),
            avg("wind_speed_kmh").alias("mean_speed_kmh"),
            expr("avg(wind_speed_kmh * sin(radians(wind_direction_deg))) AS east"),
            expr("avg(wind_speed_kmh * cos(radians(wind_direction_deg))) AS north"),
        )
    )
    magnitude = hypot("east", "north")
    bearing = expr("CAST(round(pmod(degrees(atan2(east, north)), 360)) AS INT) % 360")
    return vectors_df.withColumns(
        {
            "resultant_speed_kmh": when(
                magnitude >= _CALM_WIND_THRESHOLD, magnitude
            ).otherwise(0.0),
            "direction_deg": when(magnitude >= _CALM_WIND_THRESHOLD, bearing),
        }
    ).drop("east", "north")


def count_weather_codes(observations: DataFrame) -> DataFrame:
    """Compute the count and share of each city's readings that report each weather code."""
    # Append a null code to every reading to get the city's total in the same pass.
    codes_expr = "array_append(array_distinct(array_compact(coalesce(present_weather, array()))), NULL)"
    counts_df = (
        get_city_readings(observations, "present_weather")
        .selectExpr("city", "observed_at", f"explode({codes_expr}) AS weather_code")
        .groupBy("city", "weather_code")
        .agg(count("*").alias("reading_count"), F.max("observed_at").alias("last_seen"))
    )
    share_expr = (
        "reading_count / max(reading_count) OVER (PARTITION BY city) AS reading_share"
    )
    return counts_df.selectExpr(
        "city", "weather_code", "reading_count", share_expr, "last_seen"
    ).filter("weather_code IS NOT NULL")
