"""Weather station fault detection: outages, invalid values and stuck thermometers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
)

from galeworks.functions.times import DAY, MINUTE, elapsed_time, instant, time_bucket
from galeworks.functions.units import (
    PLAUSIBLE_HUMIDITY_PERCENT,
    PLAUSIBLE_TEMPERATURE_C,
)
from galeworks.ingest.polling import OBSERVATION_POLL_INTERVAL
from galeworks.observations.readings import get_station_temperatures, with_observed_at
from galeworks.schemas import MEASURES
from galeworks.session import checkpoint_dataframe


def find_outages(
    observations: DataFrame, max_gap: int = 2 * OBSERVATION_POLL_INTERVAL
) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds between a station's readings.

    An ongoing outage has a null ``gap_end`` and is measured up to the latest reading of any
    station. No outage fits within a time bucket of ``max_gap``, so only each bucket's first and
    last timestamps are sorted: about two buckets a day by default, regardless of reporting rate.
    """
    timestamped_df = with_observed_at(observations.filter("station_id IS NOT NULL"))
    buckets_df = checkpoint_dataframe(
        timestamped_df.groupBy(
            "station_id", time_bucket("observed_at", max_gap).alias("slot")
        ).agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("gap_start"),
        )
    )
    gap_end = lead("first_seen").over(Window.partitionBy("station_id").orderBy("slot"))
    effective_end = coalesce("gap_end", buckets_df.select(F.max("gap_start")).scalar())
    return (
        buckets_df.select("station_id", "gap_start", gap_end.alias("gap_end"))
        .withColumn("gap_minutes", elapsed_time("gap_start", effective_end, MINUTE))
        .filter(col("gap_minutes") > max_gap / MINUTE)
    )


def _quality_checks() -> dict[str, Column]:
    """Return the row-level failure conditions counted by :func:`quality`."""
    is_implausible = (
        ~col("temperature_c").between(*PLAUSIBLE_TEMPERATURE_C)
        | ~col("humidity_percent").between(*PLAUSIBLE_HUMIDITY_PERCENT)
        | (col("wind_speed_kmh") < 0)
    )
    return {
        "no_temperature_rows": isnull("temperature_c"),
        "no_pressure_rows": isnull("pressure_hpa"),
        "empty_rows": coalesce(*MEASURES).isNull(),
        "implausible_rows": is_implausible,
    }


def quality(observations: DataFrame) -> DataFrame:
    """Compute data quality metrics per station.

    Counts rows, distinct readings, corrections, invalid timestamps, nulls and implausible values.
    """
    checks = _quality_checks()
    flagged_df = observations.filter("station_id IS NOT NULL").select(
        "station_id",
        "seq",
        instant("observation_time").alias("observed_at"),
        "temperature_c",
        *(condition.alias(name) for name, condition in checks.items()),
    )
    reading_stats_df = (
        flagged_df.distinct()
        .groupBy("station_id", "observed_at")
        .agg(
            count("*").alias("row_count"),
            expr("min(temperature_c) < max(temperature_c) AS corrected"),
            *(count_if(name).alias(name) for name in checks),
        )
    )
    return reading_stats_df.groupBy("station_id").agg(
        F.sum("row_count").alias("row_count"),
        expr("sum(IF(observed_at IS NULL, row_count, 0)) AS bad_time_rows"),
        count("observed_at").alias("reading_count"),
        expr("count_if(corrected AND observed_at IS NOT NULL) AS corrected_readings"),
        *(F.sum(name).alias(name) for name in checks),
    )


def _merge_runs(runs_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge consecutive runs with the same temperature, grouped by ``partition_cols``."""
    run_window = Window.partitionBy(*partition_cols).orderBy("run_start")
    has_changed = (
        ~lag("temperature_c").over(run_window).eqNullSafe(col("temperature_c"))
    )
    return (
        runs_df.withColumn("changed", has_changed)
        .withColumn("run_no", count_if("changed").over(run_window))
        .groupBy(*partition_cols, "run_no", "temperature_c")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def find_stuck_thermometers(
    observations: DataFrame, min_seconds: int = DAY, min_readings: int = 4
) -> DataFrame:
    """Find long runs of distinct readings with a constant temperature.

    Runs are first detected within time buckets of ``min_seconds``. A bucket's interior runs are too
    short to qualify, so only its first and last runs are merged across the station's buckets, with
    one null placeholder standing in for any runs between them.
    """
    readings_df = get_station_temperatures(observations).select(
        "station_id",
        "temperature_c",
        time_bucket("observed_at", min_seconds).alias("slot"),
        col("observed_at").alias("run_start"),
        col("observed_at").alias("run_end"),
        lit(1).alias("reading_count"),
    )
    last_run = F.max("run_no").over(Window.partitionBy("station_id", "slot"))
    boundary_runs_df = (
        _merge_runs(readings_df, "station_id", "slot")
        .withColumn("last_run", last_run)
        .filter("run_no IN (1, 2, last_run)")
        .withColumn(
            "temperature_c", expr("IF(run_no IN (1, last_run), temperature_c, NULL)")
        )
    )
    return (
        _merge_runs(boundary_runs_df, "station_id")
        .filter(col("reading_count") >= min_readings)
        .filter(elapsed_time("run_start", "run_end") >= min_seconds)
        .select("station_id", "run_start", "run_end", "reading_count", "temperature_c")
    )
