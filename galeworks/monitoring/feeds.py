"""Health metrics for the weather service and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnull, when

from galeworks.functions.json_text import is_json_object
from galeworks.functions.times import HOUR, elapsed_time, add_seconds, time_bucket_start
from galeworks.ingest.decoding import (
    ALERT_WATERMARK_DELAY,
    decode_alerts,
    with_event_time,
)
from galeworks.ingest.responses import IS_SUCCESS_STATUS
from galeworks.operators.ordered import MAX, SlicedWindow, before
from galeworks.session import checkpoint_dataframe

_OUTCOMES = ("good", "unanswered", "http_errors", "bad_bodies")


def compute_service_health(
    station_responses: DataFrame, alert_responses: DataFrame
) -> DataFrame:
    """Compute request counts by outcome and the failure rate per endpoint and UTC hour."""
    columns = ("fetched_at", "status", "body")
    responses_df = station_responses.select("endpoint", *columns).union(
        alert_responses.selectExpr("'alerts' AS endpoint", *columns)
    )
    outcome = (
        when(isnull("status"), "unanswered")
        .when(~expr(IS_SUCCESS_STATUS), "http_errors")
        .when(is_json_object("body"), "good")
        .otherwise("bad_bodies")
    )
    return (
        responses_df.withColumn("outcome", outcome)
        .groupBy("endpoint", time_bucket_start("fetched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in _OUTCOMES),
        )
        .selectExpr("*", "(request_count - good) / request_count AS failure_rate")
    )


def compute_partition_health(
    messages: DataFrame, source_col: str = "topic"
) -> DataFrame:
    """Report volume, missing offsets, duplicates and the top key per ``source_col`` and partition.

    Values are compared by SHA-256 digest to avoid shuffling message payloads.
    """
    key_stats_df = (
        messages.selectExpr(
            "* EXCEPT (msg_value)",
            "coalesce(unhex(sha2(msg_value, 256)), X'') AS digest",
            "coalesce(octet_length(msg_value), 0) AS bytes",
        )
        .groupBy(source_col, "msg_partition", "msg_key")
        .agg(
            count("*").alias("messages"),
            count_distinct("digest").alias("distinct_values"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("bytes").alias("bytes"),
        )
    )
    non_null_key_filter = "FILTER (WHERE msg_key IS NOT NULL)"
    return key_stats_df.groupBy(source_col, "msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        expr(
            "max(last_offset) - min(first_offset) + 1 - sum(messages) AS missing_offsets"
        ),
        F.sum("bytes").alias("value_bytes"),
        expr("sum(messages - distinct_values) AS repeated_messages"),
        count("msg_key").alias("key_count"),
        expr(
            f"min_by(msg_key, struct(-messages, msg_key)) {non_null_key_filter} AS top_key"
        ),
        expr(f"coalesce(max(messages) {non_null_key_filter}, 0) AS top_key_messages"),
    )


def find_late_alerts(
    messages: DataFrame, watermark_delay: int = ALERT_WATERMARK_DELAY
) -> DataFrame:
    """Find alert messages behind their partition's watermark, which stateful operators may drop."""
    alerts_df = with_event_time(decode_alerts(messages, ["id", "city", "fetched_at"]))
    timestamped_df = checkpoint_dataframe(
        alerts_df.filter("event_time IS NOT NULL").selectExpr(
            "msg_partition", "msg_offset", "id AS alert_id", "city", "event_time"
        )
    )
    return (
        SlicedWindow.measured(timestamped_df, ["msg_partition"], ["msg_offset"])
        .scan(
            timestamped_df,
            watermark_ts=before(MAX, add_seconds("event_time", -watermark_delay)),
        )
        .filter("event_time < watermark_ts")
        .withColumn("seconds_late", elapsed_time("event_time", "watermark_ts"))
    )
