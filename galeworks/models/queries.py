"""Queries that train and apply models on the archived datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.functions.times import timestamp_literal
from galeworks.models.clusters import cluster_cities_by_climate
from galeworks.models.forecast import forecast_temperatures
from galeworks.models.risk import predict_alert_risks
from galeworks.models.severity import predict_alert_severity
from galeworks.sources.datasets import read_dataset, read_datasets

# Train/test split: models train on data that arrived before this timestamp and score the rest.
DEFAULT_SPLIT = "2024-01-18T00:00:00Z"


def city_climate_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster cities by their four average weather measures, into five clusters by default."""
    return cluster_cities_by_climate(
        read_dataset(spark, data_dir, "observations"), clusters
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast each city's next daily mean temperature on held-out days."""
    return forecast_temperatures(
        read_dataset(spark, data_dir, "observations"), timestamp_literal(split)
    )


def alert_severity_model(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Predict severity from alert text, including for alerts with missing or unknown severity."""
    return predict_alert_severity(
        read_dataset(spark, data_dir, "alert_records"), timestamp_literal(split)
    )


def alert_risk_model(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each city's probability of a new serious alert in the next six hours."""
    observations, records = read_datasets(
        spark, data_dir, "observations", "alert_records"
    )
    return predict_alert_risks(observations, records, timestamp_literal(split))
