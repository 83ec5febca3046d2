"""Impute missing window averages from nearby cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    try_divide,
)

from galeworks.functions.cities import display_name
from galeworks.operators.nearest import TIE_DECIMALS, find_nearest_sites
from galeworks.schemas import LOCATION_SCHEMA, MEANS_SCHEMA
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import materialize_parquet

_SERIES_KEY = ["window_start", "measure"]


def _get_stored_values(locations: DataFrame, averages: DataFrame) -> DataFrame:
    """Return the stored ``value`` for every city, window and measure, or null if it is missing."""
    # Safe to collect: the number of windows grows with the time range, not the row count.
    window_starts = averages.select(collect_set("window_start")).scalar()
    cities_df = locations.withColumn("city", display_name("city_key"))
    grid_df = cities_df.withColumn("windows", window_starts).withColumn(
        "window_start", explode("windows")
    )
    joined_df = grid_df.join(averages, ["window_start", "city"], "left")
    return joined_df.unpivot(
        ["window_start", *LOCATION_SCHEMA.names], MEANS_SCHEMA.names, "measure", "value"
    )


def _impute_from_donors(donors: Column) -> dict[str, Column]:
    """Return the inverse distance weighted mean of ``donors`` (null if empty) and their count."""

    def accumulate(acc: Column, donor: Column) -> Column:
        weight = greatest(F.round(donor["distance_km"], TIE_DECIMALS), lit(1.0)) ** -2
        return array(acc[0] + weight * donor["value"], acc[1] + weight)

    mean = aggregate(
        donors, lit([0.0, 0.0]), accumulate, lambda acc: try_divide(acc[0], acc[1])
    )
    # Clamp the mean so floating-point error cannot push it outside the range of donor values.
    clamped_mean = least(
        greatest(mean, array_min(donors["value"])), array_max(donors["value"])
    )
    return {"value": clamped_mean, "donor_count": array_size(donors)}


def fill_gaps(
    locations: DataFrame, averages: DataFrame, donors: int = 5, max_km: float = 100.0
) -> DataFrame:
    """Return a ``filled_value`` for every monitored city, measure and window in ``averages``.

    ``origin`` is stored, estimated or missing. Gaps are imputed from the stored values of the
    nearest ``donors`` cities within ``max_km`` by inverse squared distance weighting, with
    distances floored at 1 km. Imputed values are never used as donors.
    """
    stored_df = materialize_parquet(
        _get_stored_values(locations, averages),
        new_scratch_path(averages.sparkSession, "own-values"),
    )
    known_df = stored_df.filter("value IS NOT NULL")
    missing_df = stored_df.filter("value IS NULL").drop("value")
    imputed_df = find_nearest_sites(
        missing_df,
        known_df,
        "city_key",
        donors,
        max_km,
        _SERIES_KEY,
        _impute_from_donors,
    )
    return imputed_df.unionByName(known_df, allowMissingColumns=True).selectExpr(
        "window_start",
        "city_key",
        "measure",
        "value AS filled_value",
        "IF(value IS NULL, 'missing', IF(donor_count IS NULL, 'stored', 'estimated')) AS origin",
        "coalesce(donor_count, 0) AS donor_count",
    )
