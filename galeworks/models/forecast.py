"""Forecast each city's next-day mean temperature.

The day-over-day change is regressed on how today's mean differs from the city's rolling average
and from today's last reading. Sensor spikes are excluded from the features and training target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lag, max_by, struct, unix_date, when

from galeworks.functions.times import utc_day
from galeworks.functions.units import PLAUSIBLE_TEMPERATURE_C
from galeworks.models.linear import fit_linear_regression
from galeworks.observations.averages import filter_known_cities
from galeworks.session import checkpoint_dataframe

_BASELINE_DAYS = 14
_FEATURES = ("below_normal", "closing_warmth")


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build an example per city and day with a previous-day temperature, using lagged features."""
    is_plausible = col("temperature_c").between(*PLAUSIBLE_TEMPERATURE_C)
    daily_temps = (
        filter_known_cities(observations)
        .filter("temperature_c IS NOT NULL")
        .groupBy("city", utc_day("arrival_ts").alias("utc_day"))
        .agg(
            avg("temperature_c").alias("actual_c"),
            avg(when(is_plausible, col("temperature_c"))).alias("clean_c"),
            max_by("temperature_c", when(is_plausible, col("seq"))).alias("closing_c"),
        )
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("utc_day"))
    previous_day = lag(struct("utc_day", "actual_c", "clean_c", "closing_c")).over(
        city_window
    )
    rolling_avg = avg("clean_c").over(city_window.rangeBetween(-_BASELINE_DAYS, -1))
    return (
        daily_temps.withColumns({"eve": previous_day, "normal_c": rolling_avg})
        .filter("date_add(eve.utc_day, 1) = utc_day")
        .selectExpr(
            "city",
            "utc_day",
            "actual_c",
            "eve.actual_c AS previous_c",
            "coalesce(eve.clean_c, normal_c, eve.actual_c) AS base_c",
            "clean_c - eve.clean_c AS change",
            "coalesce(normal_c - eve.clean_c, 0) AS below_normal",
            "coalesce(eve.closing_c - eve.clean_c, 0) AS closing_warmth",
        )
    )


def forecast_temperatures(observations: DataFrame, split_ts: Column) -> DataFrame:
    """Train on the days before the UTC date of ``split_ts`` and forecast from that date onward."""
    examples = checkpoint_dataframe(_build_examples(observations))
    is_training = col("utc_day") < utc_day(split_ts)
    predicted_change = fit_linear_regression(
        examples.filter(is_training), _FEATURES, col("change")
    )
    return examples.filter(~is_training).select(
        "city",
        "utc_day",
        "actual_c",
        "previous_c",
        (col("base_c") + predicted_change).alias("forecast_c"),
    )
