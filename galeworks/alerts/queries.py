"""Queries on the alert archive and the alert table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.alerts import enrichment, exposure, history, sketches, verification
from galeworks.alerts.writes import validate_alerts
from galeworks.functions.times import timestamp_literal
from galeworks.operators.ranking import preview
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets, materialize_parquet
from galeworks.sources.specs import ALERTS_SPEC

# Default timestamp for point-in-time queries.
DEFAULT_AS_OF = "2024-01-15T12:00:00Z"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "alert_records")


def alerts_enrich(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Add severity level, parsed timestamps, active status and duration to every alert record."""
    return enrichment.enrich_alerts(
        _archive(spark, data_dir), timestamp_literal(as_of), ["seq"]
    )


def alerts_wall_clock(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich serious alerts ignoring UTC offsets, and flag those whose active status changes."""
    return enrichment.enrich_wall_clock_alerts(
        _archive(spark, data_dir), timestamp_literal(as_of)
    )


def alert_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write accepted and rejected serious alerts separately; return the rejects with reasons."""
    out = out or new_scratch_path(spark, "validation")
    accepted, rejected = validate_alerts(_archive(spark, data_dir))
    accepted.write.parquet(f"{out}/accepted")
    rejects = materialize_parquet(rejected, f"{out}/rejected")
    return rejects.selectExpr(
        "seq", "id AS alert_id", "city", "event", "reasons"
    ).distinct()


def alert_table_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first rows of the alert table in key order."""
    return preview(
        read_dataset(spark, data_dir, "stored_alerts"), ALERTS_SPEC.keys, count
    )


def alert_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alert's first and last arrival, city and revision counts, and severity."""
    return history.summarize_lifecycles(_archive(spark, data_dir))


def hidden_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts whose stored row is stale because the severity filter dropped their downgrade."""
    return history.find_masked_downgrades(_archive(spark, data_dir))


def alert_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between an alert being sent and first polled, per event type."""
    return history.compute_detection_lags(_archive(spark, data_dir))


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct alerts and affected cities per day, severity and event, with subtotals."""
    return history.build_daily_summary(_archive(spark, data_dir))


def alert_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts per named area."""
    return history.count_alerts_by_area(_archive(spark, data_dir))


def approx_distinct_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate distinct alerts and cities from them."""
    daily = sketches.daily_sketches(_archive(spark, data_dir))
    return sketches.estimate_distinct_counts(
        materialize_parquet(daily, out or new_scratch_path(spark, "daily-sketches"))
    )


def hours_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time each city spent under at least one serious alert."""
    return exposure.compute_time_under_alert(_archive(spark, data_dir))


def alerts_in_force_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active serious alerts over time, per severity."""
    return exposure.build_active_alert_timeline(_archive(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts that share a city and overlap in time into weather systems."""
    return exposure.cluster_overlapping_alerts(_archive(spark, data_dir))


def city_status_board(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Return each monitored city's latest conditions and active serious alerts at a given time."""
    inputs = read_datasets(
        spark, data_dir, "locations", "observations", "alert_records"
    )
    return verification.build_status_board(*inputs, timestamp_literal(as_of))


def conditions_during_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's station readings while each serious alert was active."""
    records, observations = read_datasets(
        spark, data_dir, "alert_records", "observations"
    )
    return verification.summarize_conditions_during_alerts(records, observations)


def reading_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert and city to the latest reading as of the time the alert was first sent."""
    records, observations = read_datasets(
        spark, data_dir, "alert_records", "observations"
    )
    return verification.get_latest_readings_before_alerts(records, observations)


def unwarned_gusts(
    spark: SparkSession, data_dir: str, min_gust_kmh: float = 60.0
) -> DataFrame:
    """Find strong gusts observed while the city had no active serious alert."""
    records, observations = read_datasets(
        spark, data_dir, "alert_records", "observations"
    )
    return verification.find_gusts_without_warning(observations, records, min_gust_kmh)
