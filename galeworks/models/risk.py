"""Predict a city's near-term risk of a new serious alert from wind, pressure and humidity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, struct

from galeworks.alerts.records import drop_null_keys
from galeworks.functions.cities import city_key
from galeworks.functions.severity import is_serious
from galeworks.functions.times import HOUR, add_seconds, time_bucket_start
from galeworks.models.linear import fit_logistic_regression
from galeworks.observations.averages import filter_known_cities
from galeworks.schemas import ALERT_CITY_KEY
from galeworks.session import checkpoint_dataframe

_STANDARD_PRESSURE_HPA = 1013.25

# Nulls are imputed with a neutral value; indicator features let the model learn from missingness.
_FEATURES = {
    "wind_level": "coalesce(wind, 0)",
    "wind_missing": "IF(wind IS NULL, 1D, 0D)",
    "wind_rise": "coalesce(wind - earlier.wind, 0)",
    "gust_level": "coalesce(gust, 0)",
    "pressure_level": f"coalesce(pressure - {_STANDARD_PRESSURE_HPA}D, 0)",
    "pressure_missing": "IF(pressure IS NULL, 1D, 0D)",
    "pressure_rise": "coalesce(pressure - earlier.pressure, 0)",
    "humidity_level": "coalesce(humidity, 0)",
    "humidity_missing": "IF(humidity IS NULL, 1D, 0D)",
}


def _build_features(observations: DataFrame, bucket_seconds: int) -> DataFrame:
    """Build features per city and arrival-time bucket, lagging over the city's previous bucket."""
    buckets_df = (
        filter_known_cities(observations)
        .groupBy(
            city_key("city").alias("city"),
            time_bucket_start("arrival_ts", bucket_seconds).alias("block_start"),
        )
        .agg(
            avg("wind_speed_kmh").alias("wind"),
            F.max("wind_gust_kmh").alias("gust"),
            avg("pressure_hpa").alias("pressure"),
            avg("humidity_percent").alias("humidity"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("block_start")
    lagged_df = buckets_df.withColumn(
        "earlier", lag(struct("wind", "pressure")).over(city_window)
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return lagged_df.selectExpr("city", "block_start", *feature_exprs)


def _blocks_before_onsets(records: DataFrame, bucket_seconds: int) -> DataFrame:
    """Label the time bucket preceding each serious alert's first arrival in a city as positive."""
    onsets_df = (
        drop_null_keys(records.filter(is_serious()), ALERT_CITY_KEY)
        .groupBy(*ALERT_CITY_KEY)
        .agg(F.min("arrival_ts").alias("onset"))
    )
    previous_bucket = add_seconds(
        time_bucket_start("onset", bucket_seconds), -bucket_seconds
    ).alias("block_start")
    return onsets_df.select(
        "city", previous_bucket, lit(True).alias("alerted")
    ).distinct()


def predict_alert_risks(
    observations: DataFrame,
    records: DataFrame,
    split_ts: Column,
    bucket_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Train on the labels known at ``split_ts`` and score buckets starting at or after it."""
    labels_df = _blocks_before_onsets(records, bucket_seconds)
    joined_df = _build_features(observations, bucket_seconds).join(
        labels_df, ["city", "block_start"], "left"
    )
    labelled_df = checkpoint_dataframe(joined_df.fillna({"alerted": False}))
    train_df = labelled_df.filter(
        add_seconds("block_start", 2 * bucket_seconds) <= split_ts
    )
    risk = fit_logistic_regression(train_df, list(_FEATURES), col("alerted"))
    return labelled_df.filter(col("block_start") >= split_ts).select(
        "city", "block_start", "alerted", risk.alias("risk")
    )
