"""Reports over the full polling history of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from galeworks.alerts.records import (
    get_first_records,
    drop_null_keys,
    get_latest_records,
)
from galeworks.functions.severity import MIN_SERIOUS_LEVEL, is_serious, severity_level
from galeworks.functions.times import elapsed_time, instant, utc_day
from galeworks.ingest.polling import ALERT_POLL_INTERVAL
from galeworks.operators.ordered import (
    SUM,
    SlicedWindow,
    total_aggregate,
    running_aggregate,
)
from galeworks.operators.skew import salted_join
from galeworks.schemas import ALERT_KEY
from galeworks.session import checkpoint_dataframe

_REVISION_COLUMNS = ("severity", "sent", "effective", "expires")


def summarize_lifecycles(records: DataFrame) -> DataFrame:
    """Summarize each alert's first and last arrival, city and revision counts, and severity."""
    polls = drop_null_keys(records)
    # Duplicates affect only this count, so only alert_id and seq need a row-level shuffle.
    record_counts = polls.groupBy("alert_id").agg(
        count_distinct("seq").alias("record_count")
    )
    city_revisions = polls.groupBy("alert_id", "city", *_REVISION_COLUMNS).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    summaries = city_revisions.groupBy("alert_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_distinct("city").alias("city_count"),
        count_distinct(struct(*_REVISION_COLUMNS)).alias("revision_count"),
        min_by("severity", "first_seq").alias("first_severity"),
        max_by("severity", "last_seq").alias("last_severity"),
        F.max(severity_level()).alias("peak_level"),
    )
    return record_counts.join(summaries, "alert_id")


def find_masked_downgrades(records: DataFrame) -> DataFrame:
    """Find alerts whose stored row is stale because the severity filter drops their last record."""
    polls = drop_null_keys(records).select("alert_id", "seq", "arrival_ts", "severity")
    serious_seq = when(is_serious(), col("seq"))
    stale_alerts = (
        polls.groupBy("alert_id")
        .agg(
            max_by("severity", serious_seq).alias("stored_severity"),
            F.max(serious_seq).alias("stored_seq"),
            max_by("severity", "seq").alias("latest_severity"),
            F.max("seq").alias("latest_seq"),
        )
        .filter("stored_seq < latest_seq")
        .drop("latest_seq")
    )
    below_threshold = polls.filter(isnull("severity") | ~is_serious())
    discarded = checkpoint_dataframe(below_threshold.drop("severity").distinct())
    return (
        salted_join(discarded, stale_alerts, ALERT_KEY, "seq")
        .filter("seq > stored_seq")
        .groupBy(*stale_alerts.columns)
        .agg(min_by("arrival_ts", "seq").alias("downgraded_at"))
    )


def compute_detection_lags(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from ``sent`` to first poll, per event type."""
    first_records = get_first_records(records, ALERT_KEY, "event", "sent", "arrival_ts")
    lags = first_records.select(
        "event", elapsed_time(instant("sent"), "arrival_ts").alias("lag")
    ).dropna()
    counts = checkpoint_dataframe(
        lags.groupBy("event", "lag").agg(count("*").alias("alerts"))
    )
    cumulative_counts = SlicedWindow.measured(counts, ["event"], ["lag"]).scan(
        counts,
        reached=running_aggregate(SUM, "alerts"),
        total=total_aggregate(SUM, "alerts"),
    )
    return cumulative_counts.groupBy("event").agg(
        F.sum("alerts").alias("alert_count"),
        expr("min(lag) FILTER (WHERE 100 * reached >= 50 * total) AS median_seconds"),
        expr("min(lag) FILTER (WHERE 100 * reached >= 95 * total) AS p95_seconds"),
        F.max("lag").alias("max_seconds"),
        expr(f"sum(IF(lag > {ALERT_POLL_INTERVAL}, alerts, 0)) AS over_one_hour"),
    )


def build_daily_summary(records: DataFrame) -> DataFrame:
    """Count distinct serious alerts and cities by day, severity and event, with exact subtotals."""
    serious_records = drop_null_keys(records.filter(is_serious())).select(
        utc_day("arrival_ts").alias("utc_day"),
        "severity",
        expr("coalesce(event, '(none)') AS event"),
        "alert_id",
        "city",
    )
    group_cols = ["utc_day", "severity", "event"]
    return (
        serious_records.distinct()
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count_distinct("alert_id").alias("alert_count"),
            count_distinct("city").alias("city_count"),
        )
        .selectExpr(
            "IF(severity IS NULL, 'day', IF(event IS NULL, 'severity', 'event')) AS grain",
            "utc_day",
            "coalesce(severity, '(all)') AS severity",
            "coalesce(event, '(all)') AS event",
            "alert_count",
            "city_count",
        )
    )


def count_alerts_by_area(records: DataFrame) -> DataFrame:
    """Count alerts per area in their latest revision, trimming and lowercasing area names."""
    areas_expr = (
        "array_distinct(transform(split(area_desc, ';'), piece -> lower(trim(piece))))"
    )
    return (
        get_latest_records(records, ALERT_KEY, "severity", "area_desc")
        .select(severity_level().alias("level"), expr(f"explode({areas_expr}) AS area"))
        .filter("area <> ''")
        .groupBy("area")
        .agg(
            count("*").alias("alert_count"),
            count_if(col("level") >= MIN_SERIOUS_LEVEL).alias("serious_count"),
            F.max("level").alias("peak_level"),
        )
    )
