"""Decode the observation and alert topics in batch or streaming mode.

Messages that are not JSON objects are skipped. Missing fields and type mismatches become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from galeworks.functions.json_text import is_blank, is_json, is_json_object
from galeworks.functions.times import fetch_instant
from galeworks.operators.rows import decode_json_objects, with_expensive_columns
from galeworks.schemas import ALERT_PAYLOAD_SCHEMA, OBSERVATION_SCHEMA, only

# Event-time watermark delay for the alert stream, in seconds.
ALERT_WATERMARK_DELAY = 10


def decode_observations(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode observation payloads into columns. Pass ``fields`` to parse only those needed."""
    schema = only(OBSERVATION_SCHEMA, fields or OBSERVATION_SCHEMA.names)
    return decode_json_objects(messages, "msg_value", schema).drop("msg_value", "topic")


def decode_alerts(
    messages: DataFrame, fields: Sequence[str] | None = None, any_as_text: bool = True
) -> DataFrame:
    """Decode alert payloads into string columns. Pass ``fields`` to parse only those needed.

    Non-string values are returned as JSON text, or as null if ``any_as_text`` is false.
    """
    schema = only(ALERT_PAYLOAD_SCHEMA, fields or ALERT_PAYLOAD_SCHEMA.names)
    decoded = decode_json_objects(messages, "msg_value", schema, any_as_text).drop(
        "msg_value", "topic"
    )
    return decoded.withColumnRenamed("areaDesc", "area_desc")


def with_event_time(alerts: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from ``fetched_at``; null if parsing fails."""
    return with_expensive_columns(alerts, event_time=fetch_instant("fetched_at"))


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return exactly the messages that decoding skips, with a ``reason`` column."""
    reason = (
        when(is_blank("msg_value"), "empty")
        .when(is_json("msg_value"), "not_object")
        .otherwise("malformed")
    )
    return messages.filter(~is_json_object("msg_value")).withColumn("reason", reason)
