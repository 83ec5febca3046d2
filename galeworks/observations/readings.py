"""Deduplicate archived poll results into readings.

Every poll fetches a station's current reading again until a new one is available, and readings are
sometimes corrected. For each observation timestamp, the row that arrived last is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from galeworks.functions.cities import city_key
from galeworks.functions.times import instant
from galeworks.operators.ranking import latest
from galeworks.operators.rows import with_required_columns
from galeworks.schemas import MEASURES


def with_observed_at(observations: DataFrame) -> DataFrame:
    """Replace ``observation_time`` with a parsed ``observed_at``, dropping rows without one."""
    parsed_df = with_required_columns(
        observations, observed_at=instant("observation_time")
    )
    return parsed_df.drop("observation_time")


def _deduplicate_readings(
    observations: DataFrame, key_name: str, key_expr: Column, columns: tuple[str, ...]
) -> DataFrame:
    keyed_df = observations.select(
        key_expr.alias(key_name), "seq", "observation_time", *columns
    )
    return latest(with_observed_at(keyed_df), [key_name, "observed_at"], ["seq"]).drop(
        "seq"
    )


def get_station_readings(observations: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` deduplicated by ``station_id`` and ``observed_at``."""
    valid_df = observations.filter("station_id IS NOT NULL")
    return _deduplicate_readings(valid_df, "station_id", col("station_id"), columns)


def get_city_readings(observations: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` deduplicated by ``city`` (exact display name) and ``observed_at``."""
    valid_df = observations.filter("location.city IS NOT NULL")
    return _deduplicate_readings(valid_df, "city", col("location.city"), columns)


def get_city_key_readings(observations: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` deduplicated by ``city`` (the key used in alerts) and ``observed_at``."""
    valid_df = observations.filter("location.city IS NOT NULL")
    return _deduplicate_readings(valid_df, "city", city_key("location.city"), columns)


def get_station_temperatures(observations: DataFrame) -> DataFrame:
    """Return the deduplicated station readings with a non-null ``temperature_c``."""
    return get_station_readings(observations, "temperature_c").filter(
        "temperature_c IS NOT NULL"
    )


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the latest row per station by observation time, ranking null timestamps last."""
    readings = observations.filter("station_id IS NOT NULL").select(
        "station_id",
        "seq",
        instant("observation_time").alias("observed_at"),
        *MEASURES,
        "text_description",
        "location.city",
    )
    return latest(readings, ["station_id"], ["observed_at", "seq"])
