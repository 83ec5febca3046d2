"""Unweighted means of temperature, humidity, wind speed and pressure per city.

Rows are not deduplicated. Nulls are ignored per measure, and city names are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, row_number

from galeworks.functions.times import utc_day
from galeworks.schemas import AVG_COLUMN_BY_MEASURE, CITY_WINDOW_SCHEMA

TOTAL_COLUMNS = (
    "row_count",
    *(
        f"{agg_func}_{name}"
        for agg_func in ("sum", "count")
        for name in AVG_COLUMN_BY_MEASURE
    ),
)


def mean_aggregates() -> list[Column]:
    """Return an aggregate expression for the mean of each measure."""
    return [
        expr(f"avg({measure}) AS {name}")
        for measure, name in AVG_COLUMN_BY_MEASURE.items()
    ]


def with_city(observations: DataFrame) -> DataFrame:
    """Add a ``city`` column with the display name from ``location.city``."""
    return observations.withColumn("city", col("location.city"))


def filter_known_cities(observations: DataFrame) -> DataFrame:
    """Add a ``city`` column and drop observations where it is null."""
    return with_city(observations).filter("city IS NOT NULL")


def compute_city_averages(observations: DataFrame) -> DataFrame:
    """Compute the row count and the mean of each measure per city."""
    grouped_by_city = filter_known_cities(observations).groupBy("city")
    return grouped_by_city.agg(count("*").alias("row_count"), *mean_aggregates())


def _aggregate_by_window(
    df: DataFrame, window: Column, aggregates: list[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(window, "city").agg(*aggregates)
    window_bounds = ("window.start AS window_start", "window.end AS window_end")
    return aggregated_df.selectExpr(*window_bounds, "* EXCEPT (window)")


def compute_window_averages(
    df: DataFrame,
    window_duration: str = "1 day",
    time_col: str = "arrival_ts",
    *extra_aggregates: Column,
) -> DataFrame:
    """Compute the means and any ``extra_aggregates`` per ``city`` and tumbling window.

    Supports batch and streaming input. Windows are UTC-aligned, start-inclusive and end-exclusive.
    """
    return _aggregate_by_window(
        df, F.window(time_col, window_duration), [*extra_aggregates, *mean_aggregates()]
    )


def compute_window_totals(
    df: DataFrame,
    window_duration: str,
    slide_duration: str | None = None,
    time_col: str = "arrival_ts",
) -> DataFrame:
    """Compute sums and counts per ``city`` and window. Unlike means, these merge across batches."""
    aggregates = [expr("count(*) AS row_count")]
    for agg_func in ("sum", "count"):
        aggregates += [
            expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in AVG_COLUMN_BY_MEASURE
        ]
    return _aggregate_by_window(
        df, F.window(time_col, window_duration, slide_duration), aggregates
    )


def merge_totals(totals_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Merge two :func:`compute_window_totals` results by summing per city and window."""
    combined_df = totals_df.unionByName(other_df.select(*totals_df.columns))
    return combined_df.groupBy(*CITY_WINDOW_SCHEMA.names).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def with_means(totals_df: DataFrame) -> DataFrame:
    """Add the mean of each measure to the output of :func:`compute_window_totals`."""
    mean_exprs = (
        f"try_divide(sum_{name}, count_{name}) AS {AVG_COLUMN_BY_MEASURE[name]}"
        for name in AVG_COLUMN_BY_MEASURE
    )
    return totals_df.selectExpr("*", *mean_exprs)


def rank_cities_by_temperature(observations: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` warmest and coldest cities by mean temperature.

    Means are compared at 9 decimal places so summation order cannot affect the ranking. Both lists
    break ties by ascending city name. Each task shuffles only its local top rows.
    """
    daily_df = (
        filter_known_cities(observations)
        .filter("temperature_c IS NOT NULL")
        .groupBy(utc_day("arrival_ts").alias("utc_day"), "city")
        .agg(avg("temperature_c").alias("avg_temperature_c"))
    )
    stacked_df = daily_df.selectExpr(
        "*", "stack(2, 'warmest', -1, 'coldest', 1) AS (side, sign)"
    )
    rank_window = Window.partitionBy("utc_day", "side").orderBy(
        expr("sign * round(avg_temperature_c, 9) + 0D"), "city"
    )
    return (
        stacked_df.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= places)
        .select("utc_day", "side", "rank_no", "city", "avg_temperature_c")
    )
