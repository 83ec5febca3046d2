"""Enrich raw alerts with severity level, parsed timestamps, active status and duration."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from galeworks.functions.severity import is_serious, severity_level
from galeworks.functions.times import (
    HOUR,
    elapsed_time,
    instant,
    utc_clock,
    wall_clock_as_utc,
)
from galeworks.schemas import ENRICHED_ALERT_SCHEMA

TimeParser = Callable[[str], Column]

_TIMESTAMP_COLUMNS = ("sent", "effective", "expires")


def is_active(as_of: Column, parse_time: TimeParser = instant) -> Column:
    """Evaluate ``effective <= as_of < expires`` on a raw alert, using three-valued logic.

    A null bound is open-ended, so its comparison is true. An unparseable bound makes it null.
    """
    has_started = isnull("effective") | (parse_time("effective") <= as_of)
    not_expired = isnull("expires") | (as_of < parse_time("expires"))
    return has_started & not_expired


def enrich_alerts(
    alerts: DataFrame,
    as_of: Column,
    keep_cols: Sequence[str] = (),
    parse_time: TimeParser = instant,
) -> DataFrame:
    """Return ``keep_cols`` and the 17 enriched columns, with active status at ``as_of``."""
    parsed = alerts.withColumns(
        {
            "alert_id": col("id"),
            "severity_level": severity_level(),
            "is_active": is_active(as_of, parse_time),
            **{name: parse_time(name) for name in _TIMESTAMP_COLUMNS},
        }
    )
    enriched = parsed.withColumn(
        "alert_duration_hours", elapsed_time("effective", "expires", HOUR)
    )
    return enriched.selectExpr(*keep_cols, *ENRICHED_ALERT_SCHEMA.names)


def enrich_wall_clock_alerts(records: DataFrame, as_of: Column) -> DataFrame:
    """Enrich serious alerts ignoring UTC offsets, and flag those whose active status changes.

    This mimics a timezone-naive store, which keeps only wall-clock times and so shifts an alert
    by hours.
    """
    serious = records.filter(is_serious()).withColumn("truly_active", is_active(as_of))
    return enrich_alerts(
        serious, as_of, ["seq", "truly_active"], wall_clock_as_utc
    ).select(
        "seq",
        "alert_id",
        "city",
        *(utc_clock(name).alias(name) for name in _TIMESTAMP_COLUMNS),
        "is_active",
        "alert_duration_hours",
        expr("is_active IS DISTINCT FROM truly_active AS status_differs"),
    )
