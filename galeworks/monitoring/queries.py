"""Health queries over the datasets in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from galeworks.ingest.decoding import find_malformed_messages
from galeworks.monitoring import feeds, screening, stations
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import read_dataset, read_datasets, materialize_parquet

_TOPIC_DATASETS = ("observation_messages", "alert_messages", "changelog_messages")


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topic_dfs = (
        read_dataset(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in _TOPIC_DATASETS
    )
    return reduce(DataFrame.union, topic_dfs)


def message_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine malformed messages with a rejection reason for inspection and replay."""
    malformed_df = find_malformed_messages(_read_all_messages(spark, data_dir))
    return materialize_parquet(
        malformed_df, out or new_scratch_path(spark, "quarantine"), "source_table"
    ).select(
        "source_table",
        "msg_partition",
        "msg_offset",
        "arrival_ts",
        "msg_key",
        "msg_value",
        "reason",
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three topics per partition for volume, missing offsets, duplicates and key skew."""
    return feeds.compute_partition_health(
        _read_all_messages(spark, data_dir), "source_table"
    )


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather service's successes and failures per endpoint and hour."""
    response_dfs = read_datasets(
        spark, data_dir, "station_responses", "alert_responses"
    )
    return feeds.compute_service_health(*response_dfs)


def late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alert messages that fall behind the ten-second watermark."""
    return feeds.find_late_alerts(read_dataset(spark, data_dir, "alert_messages"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station reported no new readings."""
    return stations.find_outages(read_dataset(spark, data_dir, "observations"))


def station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stations for duplicates, corrections, bad timestamps, nulls and implausible values."""
    return stations.quality(read_dataset(spark, data_dir, "observations"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thermometers that reported a constant value for a day or more."""
    return stations.find_stuck_thermometers(
        read_dataset(spark, data_dir, "observations")
    )


def temperature_screening_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    lowest_c: float = -90.0,
    highest_c: float = 60.0,
    max_km: float = 100.0,
    min_neighbours: int = 3,
    max_neighbours: int = 5,
    max_difference_c: float = 5.0,
) -> DataFrame:
    """Validate archived temperatures and write usable and rejected rows to separate partitions."""
    out = out or new_scratch_path(spark, "screening")
    rules = screening.ScreeningRules(
        lowest_c, highest_c, max_km, min_neighbours, max_neighbours, max_difference_c
    )
    observations = read_dataset(spark, data_dir, "observations")
    screened_df = screening.screen_temperatures(observations, rules).selectExpr(
        "*", f"IF({screening.USABLE_FILTER}, NULL, verdict) AS reason"
    )
    combined_df = screened_df.unionByName(
        screening.get_unidentified_rows(observations), allowMissingColumns=True
    )
    output_df = combined_df.selectExpr(
        "*", "IF(reason IS NULL, 'usable', 'rejected') AS outcome"
    )
    return (
        materialize_parquet(output_df, out, "outcome")
        .filter("verdict IS NOT NULL")
        .select(*screening.RESULT_COLUMNS)
    )
