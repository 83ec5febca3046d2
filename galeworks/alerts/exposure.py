"""Interval analysis of alerts: duration, concurrency and clustering by overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, struct

from galeworks.alerts.records import get_effective_periods
from galeworks.functions.severity import is_serious
from galeworks.functions.times import HOUR, elapsed_time
from galeworks.operators.components import connected_components
from galeworks.operators.intervals import merge_periods
from galeworks.operators.ordered import (
    MAX,
    SUM,
    SlicedWindow,
    before,
    running_aggregate,
)
from galeworks.operators.skew import salted_join
from galeworks.schemas import ALERT_CITY_KEY, ALERT_KEY
from galeworks.session import checkpoint_dataframe


def compute_time_under_alert(records: DataFrame) -> DataFrame:
    """Compute each city's periods and hours under a serious alert, merging overlapping periods."""
    periods = get_effective_periods(records, ALERT_CITY_KEY).filter(is_serious())
    duration_seconds = elapsed_time("effective", "expires")
    return (
        merge_periods(periods, ["city"], "effective", "expires")
        .groupBy("city")
        .agg(
            F.sum("period_count").alias("alert_count"),
            count("*").alias("spell_count"),
            (F.sum(duration_seconds) / HOUR).alias("total_hours"),
            (F.max(duration_seconds) / HOUR).alias("longest_hours"),
        )
    )


def build_active_alert_timeline(records: DataFrame) -> DataFrame:
    """Return the running count of active serious alerts per severity at each start or expiry."""
    deltas = (
        get_effective_periods(records, ALERT_KEY)
        .filter(is_serious())
        .selectExpr(
            "severity", "stack(2, effective, 1, expires, -1) AS (changed_at, step)"
        )
        .groupBy("severity", "changed_at")
        .agg(expr("count_if(step > 0) AS started"), expr("count_if(step < 0) AS ended"))
    )
    window = SlicedWindow.by_day(["severity"], ["changed_at"])
    return window.scan(deltas, in_force=running_aggregate(SUM, expr("started - ended")))


def _build_overlap_edges(periods: DataFrame) -> DataFrame:
    """Build one edge per period, preserving the connected components of the full overlap graph.

    A period overlaps an earlier one in its city only if it overlaps the one that expires last.
    Otherwise, it is linked to the longest period with the same start time.
    """
    longest_by_start = periods.groupBy("city", "effective").agg(
        F.max(struct("expires", "alert_id")).alias("longest")
    )
    window = SlicedWindow.by_day(["city"], ["effective"])
    anchors = window.scan(longest_by_start, reach=before(MAX, "longest")).selectExpr(
        "city",
        "effective",
        "IF(reach.expires > effective, reach, longest).alert_id AS anchor",
    )
    edges = salted_join(periods, anchors, ["city", "effective"], "alert_id")
    return edges.select("alert_id", "anchor")


def cluster_overlapping_alerts(records: DataFrame) -> DataFrame:
    """Cluster alerts into weather systems: connected components of time overlaps within cities."""
    periods = checkpoint_dataframe(
        get_effective_periods(records, ALERT_CITY_KEY).drop("severity")
    )
    components = connected_components(_build_overlap_edges(periods)).toDF(
        "alert_id", "component"
    )
    members = checkpoint_dataframe(
        salted_join(periods, components, ALERT_KEY, "city", "left").withColumn(
            "component", coalesce("component", "alert_id")
        )
    )
    systems = members.groupBy("component").agg(
        F.min("alert_id").alias("system_id"),
        count_distinct("alert_id").alias("system_alerts"),
        count_distinct("city").alias("system_cities"),
        F.min("effective").alias("system_start"),
        F.max("expires").alias("system_end"),
    )
    alerts = members.select("component", "alert_id").distinct()
    return salted_join(alerts, systems, ["component"], "alert_id").drop("component")
