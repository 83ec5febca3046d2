"""Compare alerts with station observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from galeworks.alerts.enrichment import is_active
from galeworks.alerts.records import (
    get_first_records,
    get_latest_records,
    get_effective_periods,
)
from galeworks.functions.cities import city_key
from galeworks.functions.severity import is_serious, severity_level
from galeworks.functions.times import MINUTE, elapsed_time, instant
from galeworks.observations.readings import get_city_key_readings, with_observed_at
from galeworks.operators.intervals import (
    aggregate_over_periods,
    as_of_join,
    find_uncovered_points,
)
from galeworks.operators.ordered import MAX, MIN, SUM
from galeworks.operators.ranking import earliest, latest
from galeworks.operators.rows import with_expensive_columns, with_required_columns
from galeworks.operators.skew import salted_join
from galeworks.schemas import ALERT_CITY_KEY
from galeworks.session import checkpoint_dataframe


def build_status_board(
    locations: DataFrame, observations: DataFrame, records: DataFrame, as_of: Column
) -> DataFrame:
    """Return each city's latest conditions and active serious alerts received by ``as_of``."""
    has_arrived = col("arrival_ts") <= as_of
    reading_cols = (
        "observed_at",
        "temperature_c",
        "wind_speed_kmh",
        "text_description",
    )
    received = observations.filter(has_arrived).withColumn(
        "city_key", city_key("location.city")
    )
    readings = with_observed_at(received).select("city_key", "seq", *reading_cols)
    active = (
        get_latest_records(
            records.filter(has_arrived),
            ALERT_CITY_KEY,
            "severity",
            "effective",
            "expires",
        )
        .filter(is_serious() & is_active(as_of))
        .select("city", "alert_id", "severity", -severity_level())
        .toDF("city_key", "top_alert_id", "top_severity", "mildness")
    )
    top_alerts = earliest(
        active, ["city_key"], ["mildness", "top_alert_id"], expr("count(*) AS n")
    )
    return (
        locations.join(
            latest(readings, ["city_key"], ["observed_at", "seq"]), "city_key", "left"
        )
        .join(top_alerts, "city_key", "left")
        .selectExpr(
            "city_key",
            *reading_cols,
            "coalesce(n, 0) AS active_alerts",
            "top_alert_id",
            "top_severity",
        )
    )


def summarize_conditions_during_alerts(
    records: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate readings over the effective period of each serious alert and city."""
    periods = checkpoint_dataframe(
        get_effective_periods(records, ALERT_CITY_KEY).filter(is_serious())
    )
    measure_cols = ("temperature_c", "wind_gust_kmh", "visibility_km", "wind_speed_kmh")
    min_max_aggs = {
        "min_temperature_c": (MIN, "temperature_c"),
        "max_temperature_c": (MAX, "temperature_c"),
        "max_gust_kmh": (MAX, "wind_gust_kmh"),
        "min_visibility_km": (MIN, "visibility_km"),
    }
    sum_aggs = {
        "readings": (SUM, lit(1)),
        "wind_total": (SUM, "wind_speed_kmh"),
        "wind_readings": (SUM, expr("IF(wind_speed_kmh IS NULL, 0, 1)")),
    }
    join_keys = ["city", "effective", "expires"]
    summaries = aggregate_over_periods(
        periods.select(*join_keys).distinct(),
        get_city_key_readings(observations, *measure_cols),
        keys=["city"],
        time="observed_at",
        start="effective",
        end="expires",
        aggregates=min_max_aggs | sum_aggs,
    )
    return salted_join(periods, summaries, join_keys, "alert_id", "left").selectExpr(
        *ALERT_CITY_KEY,
        "severity",
        "coalesce(readings, 0) AS reading_count",
        *min_max_aggs,
        "try_divide(wind_total, wind_readings) AS avg_wind_speed_kmh",
    )


def get_latest_readings_before_alerts(
    records: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join each alert and city to the latest reading as of the time the alert was first sent."""
    first_records = get_first_records(records, ALERT_CITY_KEY, "sent").drop("seq")
    alerts = checkpoint_dataframe(
        with_required_columns(first_records, sent=instant("sent"))
    )
    measure_cols = ("temperature_c", "wind_speed_kmh", "pressure_hpa")
    readings = get_city_key_readings(observations, *measure_cols)
    return as_of_join(
        alerts, readings, ["city"], "sent", "observed_at", "alert_id"
    ).select(
        *ALERT_CITY_KEY,
        "sent",
        "observed_at",
        elapsed_time("observed_at", "sent", MINUTE).alias("age_minutes"),
        *measure_cols,
    )


def find_gusts_without_warning(
    observations: DataFrame, records: DataFrame, min_gust_kmh: float = 60
) -> DataFrame:
    """Find strong gusts not covered by any revision of a serious alert for the same city."""
    readings = get_city_key_readings(observations, "station_id", "wind_gust_kmh")
    raw_periods = records.filter(is_serious() & isnotnull("city")).select(
        "city", "effective", "expires"
    )
    periods = with_expensive_columns(
        raw_periods.distinct(), since=instant("effective"), until=instant("expires")
    ).filter("isnull(effective) = isnull(since) AND isnull(expires) = isnull(until)")
    strong_gusts = readings.filter(col("wind_gust_kmh") >= min_gust_kmh)
    return find_uncovered_points(
        strong_gusts, periods, ["city"], "observed_at", "since", "until"
    )
