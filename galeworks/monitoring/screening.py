"""Temperature quality control using range, stuck-sensor and spatial consistency checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from galeworks.functions.times import DAY, HOUR, instant, time_bucket
from galeworks.functions.units import PLAUSIBLE_TEMPERATURE_C
from galeworks.monitoring.stations import find_stuck_thermometers
from galeworks.operators.nearest import find_nearest_sites
from galeworks.operators.ranking import latest
from galeworks.operators.rows import with_expensive_columns
from galeworks.session import scratch, new_scratch_path
from galeworks.sources.datasets import materialize_parquet

USABLE_FILTER = "verdict IN ('confirmed', 'unchecked')"
RESULT_COLUMNS = (
    "station_id",
    "observed_at",
    "temperature_c",
    "verdict",
    "neighbour_count",
    "neighbour_median_c",
)

_READING_KEY = ["station_id", "observed_at"]
# Deduplication key: rows that match on these columns are duplicates.
_ROW_KEY = [*_READING_KEY, "_arrival"]


@dataclass(frozen=True)
class ScreeningRules:
    """Thresholds for validating temperature readings.

    Attributes:
        lowest_c, highest_c: Bounds of the physically plausible range.
        max_km: Maximum distance to a neighbouring station.
        min_neighbours, max_neighbours: Minimum neighbours required for a check, and maximum used.
        max_difference_c: Maximum allowed deviation from the neighbours' median.
    """

    lowest_c: float = PLAUSIBLE_TEMPERATURE_C[0]
    highest_c: float = PLAUSIBLE_TEMPERATURE_C[1]
    max_km: float = 100.0
    min_neighbours: int = 3
    max_neighbours: int = 5
    max_difference_c: float = 5.0


def get_unidentified_rows(observations: DataFrame) -> DataFrame:
    """Return rows that lack a station ID or valid timestamp, with a rejection ``reason``."""
    reason = when(isnull("station_id"), "no_station")
    reason = reason.when(instant("observation_time").isNull(), "invalid_time")
    return with_expensive_columns(observations, reason=reason).filter(
        "reason IS NOT NULL"
    )


def _get_identified_rows(observations: DataFrame) -> DataFrame:
    """Return rows with a valid key, adding ``observed_at`` and a non-null ``_arrival`` sequence."""
    timestamped_df = with_expensive_columns(
        observations, observed_at=instant("observation_time")
    )
    return timestamped_df.dropna(subset=_READING_KEY).withColumn(
        "_arrival", coalesce("seq", lit(-(2**63)))
    )


def _with_faults(observations: DataFrame, rules: ScreeningRules) -> DataFrame:
    """Return each reading's temperature, location and any ``fault`` from single-station checks."""
    # Stuck runs last at least a day, so at most two overlap any given day.
    days = explode(sequence(time_bucket("run_start", DAY), time_bucket("run_end", DAY)))
    stuck_runs_df = find_stuck_thermometers(observations).withColumn("day", days)
    daily_runs_df = stuck_runs_df.groupBy("station_id", "day").agg(
        collect_list(struct("run_start", "run_end")).alias("runs")
    )
    daily_runs_df = materialize_parquet(
        daily_runs_df, new_scratch_path(observations.sparkSession, "stuck-days")
    )
    observed_at = col("observed_at")
    temperature = col("temperature_c")
    fault = (
        when(temperature.isNull(), "missing")
        .when(~temperature.between(rules.lowest_c, rules.highest_c), "implausible")
        .when(
            exists(
                "runs",
                lambda run: observed_at.between(run["run_start"], run["run_end"]),
            ),
            "stuck",
        )
    )
    readings_df = _get_identified_rows(observations).selectExpr(
        *_ROW_KEY,
        "temperature_c",
        "location.latitude AS lat",
        "location.longitude AS lon",
    )
    latest_df = latest(readings_df, _READING_KEY, ["_arrival"]).withColumn(
        "day", time_bucket(observed_at, DAY)
    )
    return latest_df.join(daily_runs_df, ["station_id", "day"], "left").select(
        *readings_df.columns,
        time_bucket(observed_at, HOUR).alias("hour"),
        fault.alias("fault"),
    )


def _median(sorted_values: Column, count: Column) -> Column:
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return (lower + upper) / 2


def _assign_verdicts(checked_df: DataFrame, rules: ScreeningRules) -> DataFrame:
    """Assign each reading a verdict from its fault, or by comparison with same-hour neighbours."""

    def summarize_neighbours(sites: Column) -> dict[str, Column]:
        neighbours = F.filter(
            sites, lambda site: site["station_id"] != col("station_id")
        )
        temperatures = sort_array(
            F.slice(neighbours, 1, rules.max_neighbours)["temperature_c"]
        )
        count = least(array_size(neighbours), lit(rules.max_neighbours))
        return {
            "neighbour_count": count,
            "neighbour_median_c": _median(temperatures, count),
        }

    valid_df = checked_df.filter("fault IS NULL").drop("fault")
    candidates_df = valid_df.dropna(subset=["lat", "lon"]).drop("_arrival")
    hourly_df = latest(candidates_df, ["station_id", "hour"], ["observed_at"]).drop(
        "observed_at"
    )
    # Request one extra site, since the results may include the station itself.
    neighbour_stats_df = find_nearest_sites(
        valid_df,
        hourly_df,
        "station_id",
        rules.max_neighbours + 1,
        rules.max_km,
        ["hour"],
        summarize_neighbours,
    )
    count = coalesce("neighbour_count", lit(0))
    median = col("neighbour_median_c")
    neighbour_verdict = (
        when(count < rules.min_neighbours, "unchecked")
        .when(
            F.abs(col("temperature_c") - median) > rules.max_difference_c,
            "contradicted",
        )
        .otherwise("confirmed")
    )
    verdict = coalesce("fault", neighbour_verdict).alias("verdict")
    combined_df = neighbour_stats_df.unionByName(
        checked_df.filter("fault IS NOT NULL"), allowMissingColumns=True
    )
    return combined_df.select(
        *_ROW_KEY, verdict, count.alias("neighbour_count"), median
    )


def screen_temperatures(
    observations: DataFrame, rules: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Return deduplicated readings with all their columns, a ``verdict`` and neighbour statistics.

    The verdict is the first match among missing, implausible, stuck, unchecked (too few
    neighbours), contradicted and confirmed. Each neighbouring station contributes its latest
    reading in the same UTC hour that is not missing, implausible or stuck.
    """
    spark = observations.sparkSession
    verdicts_path = new_scratch_path(spark, "verdicts")
    with scratch(spark):
        checked_df = materialize_parquet(
            _with_faults(observations, rules), new_scratch_path(spark, "checked")
        )
        verdicts_df = materialize_parquet(
            _assign_verdicts(checked_df, rules), verdicts_path
        )
    # The remaining columns are shuffled only by this join, which also co-locates duplicate rows.
    screened_df = _get_identified_rows(observations).join(verdicts_df, _ROW_KEY)
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("_arrival"))
    return (
        screened_df.withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_arrival", "_copy")
    )
