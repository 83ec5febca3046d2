"""Queries on the observation archive and the averages table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.observations import averages, climate, gaps, readings, series, sketches
from galeworks.operators.ranking import preview
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets, materialize_parquet
from galeworks.sources.specs import AVERAGES_SPEC


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "observations")


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    return readings.get_latest_readings(_archive(spark, data_dir))


def city_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature, humidity, wind speed and pressure per city over the whole archive."""
    return averages.compute_city_averages(_archive(spark, data_dir))


def hourly_averages(
    spark: SparkSession, data_dir: str, length: str = "1 hour", time: str = "arrival_ts"
) -> DataFrame:
    """Average the four measures per city in tumbling windows, one hour long by default."""
    known_city_df = averages.filter_known_cities(_archive(spark, data_dir))
    return averages.compute_window_averages(known_city_df, length, time)


def warmest_and_coldest_cities(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's warmest and coldest cities, ten of each by default."""
    return averages.rank_cities_by_temperature(_archive(spark, data_dir), places)


def daily_averages_by_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the deduplicated readings per city and observation date."""
    return climate.compute_daily_reading_averages(_archive(spark, data_dir))


def daily_city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's daily temperature range, peak gust, lowest visibility and pressure."""
    return climate.compute_daily_extremes(_archive(spark, data_dir))


def daily_wind_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily prevailing wind as a vector average."""
    return climate.compute_daily_winds(_archive(spark, data_dir))


def present_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each city reports each weather code, such as rain, snow or fog."""
    return climate.count_weather_codes(_archive(spark, data_dir))


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's trailing 24-hour averages at every reading."""
    return series.compute_rolling_averages(_archive(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to each station's preceding week."""
    return series.find_temperature_anomalies(_archive(spark, data_dir))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to an hourly grid, interpolating short gaps."""
    return series.interpolate_hourly_temperatures(_archive(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the four measures across all cities."""
    return sketches.estimate_measure_quantiles(_archive(spark, data_dir))


def approx_hot_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume cities that cause partition skew in the observation feed."""
    return sketches.find_hot_cities(_archive(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first rows of the averages table in key order."""
    return preview(
        read_dataset(spark, data_dir, "stored_averages"), AVERAGES_SPEC.keys, count
    )


def averages_gap_fill_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    donors: int = 5,
    max_km: float = 100.0,
) -> DataFrame:
    """Write a gap-filled table of daily averages, imputing missing values from nearby cities."""
    locations, stored_averages = read_datasets(
        spark, data_dir, "locations", "stored_averages"
    )
    filled_df = gaps.fill_gaps(locations, stored_averages, donors, max_km)
    return materialize_parquet(
        filled_df, out or new_scratch_path(spark, "completed-averages")
    )
