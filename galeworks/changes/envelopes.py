"""Encode and decode changelog messages: Debezium-style JSON with ``before``, ``after`` and ``op``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from galeworks.changes.capture import IS_VALID_OP
from galeworks.functions.json_text import to_json_object
from galeworks.functions.times import parse_database_timestamp
from galeworks.operators.ordered import SlicedWindow, following, previous, row_number
from galeworks.operators.ranking import latest
from galeworks.operators.rows import decode_json_objects
from galeworks.schemas import (
    ALERT_KEY,
    ARRIVAL_ORDER,
    STORED_ALERT_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from galeworks.session import checkpoint_dataframe

_TIMESTAMP_COLUMNS = [
    field.name for field in STORED_ALERT_SCHEMA if field.dataType == TIMESTAMP
]


def encode_changes(changes: DataFrame, split_updates: bool = True) -> DataFrame:
    """Encode changes as messages keyed by alert ID, ordered within each change by ``step``.

    With ``split_updates``, an update becomes a delete (step 0) followed by an insert (step 1).
    Otherwise it is a single message with both row images.
    """
    if split_updates:
        split_expr = (
            "posexplode(IF(op = 'u', array('d', 'c'), array(op))) AS (step, sent_op)"
        )
        events = changes.selectExpr("* EXCEPT (op)", split_expr).withColumnRenamed(
            "sent_op", "op"
        )
    else:
        events = changes.withColumn("step", lit(0))
    envelope = struct(
        expr("IF(op = 'c', NULL, row_before) AS before"),
        expr("IF(op = 'd', NULL, row_after) AS after"),
        "op",
    )
    encoded = events.withColumn("msg_value", to_json_object(envelope)).drop(
        "row_before", "row_after"
    )
    return encoded.withColumnRenamed("alert_id", "msg_key")


def _cast_row_image(name: str, fields: Sequence[str]) -> Column:
    image = col(name)
    for field in _TIMESTAMP_COLUMNS:
        if field in fields:
            image = image.withField(field, parse_database_timestamp(f"{name}.{field}"))
    return image


def decode_changes(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse both row images into typed structs, keeping only envelopes with a valid ``op``.

    Missing or unparseable fields are null. Pass only the required ``fields`` to reduce parsing.
    """
    fields = fields or STORED_ALERT_SCHEMA.names
    image_schema = record(
        **{
            name: (
                STRING
                if name in _TIMESTAMP_COLUMNS
                else STORED_ALERT_SCHEMA[name].dataType
            )
            for name in fields
        }
    )
    envelopes = decode_json_objects(
        messages,
        "msg_value",
        record(before=image_schema, after=image_schema, op=STRING),
    )
    typed_images = {
        f"row_{name}": _cast_row_image(name, fields) for name in ("before", "after")
    }
    return (
        envelopes.filter(IS_VALID_OP).withColumns(typed_images).drop("before", "after")
    )


def decode_valid_changes(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode messages and keep those whose row image has an ``alert_id``, ignoring the message key."""
    alert_id_expr = "IF(op = 'd', row_before.alert_id, row_after.alert_id) AS alert_id"
    return (
        decode_changes(messages, fields)
        .selectExpr("*", alert_id_expr)
        .filter("alert_id IS NOT NULL")
    )


def decode_published_rows(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten a split-update changelog to ``passthrough_cols``, ``op`` and each message's row image."""
    rows = decode_changes(messages).selectExpr(
        *passthrough_cols, "op", "nvl(row_after, row_before) AS row"
    )
    return rows.select(*passthrough_cols, "op", "row.*")


def add_change_numbers(messages: DataFrame) -> DataFrame:
    """Add ``change_no``, a 1-based sequence number per message key in arrival order."""
    window = SlicedWindow.measured(messages, ["msg_key"], ARRIVAL_ORDER)
    return window.scan(messages, change_no=row_number())


def compact_changelog(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per alert, including deletes, with a ``superseded`` count."""
    valid_messages = decode_valid_changes(messages, ALERT_KEY).select(
        *ALERT_KEY, "op", "msg_partition", "msg_offset", "arrival_ts", "msg_value"
    )
    latest_messages = latest(
        valid_messages, ALERT_KEY, ARRIVAL_ORDER, expr("count(*) - 1 AS superseded")
    )
    return latest_messages.select(*valid_messages.columns, "superseded")


def rejoin_updates(messages: DataFrame) -> DataFrame:
    """Return one row per change, merging the delete and insert of each split update.

    An update preserves the row's insert_time, whereas a real delete and insert do not.
    """
    valid_messages = decode_valid_changes(
        messages, ["alert_id", "city", "severity", "insert_time"]
    )
    events = checkpoint_dataframe(
        valid_messages.selectExpr(
            *ALERT_KEY,
            *ARRIVAL_ORDER,
            "op",
            "struct(row_before.city, row_before.severity) AS old",
            "struct(row_after.city, row_after.severity) AS new",
            "IF(op = 'd', row_before.insert_time, NULL) AS removes",
            "IF(op = 'c', row_after.insert_time, NULL) AS restores",
        )
    )
    window = SlicedWindow.measured(events, ALERT_KEY, ARRIVAL_ORDER)
    merged_changes = (
        window.scan(
            events,
            prior=previous(struct("removes", "old")),
            restored=following("restores"),
        )
        .filter("(removes = restored) IS NOT TRUE")
        .selectExpr("*", "(prior.removes = restores) IS TRUE AS joined")
    )
    return window.scan(merged_changes, change_no=row_number()).selectExpr(
        "alert_id",
        "change_no",
        "IF(joined, 'u', op) AS op",
        "msg_partition",
        "msg_offset",
        "IF(joined, 2, 1) AS message_count",
        "IF(joined, prior.old, old).city AS old_city",
        "new.city AS new_city",
        "IF(joined, prior.old, old).severity AS old_severity",
        "new.severity AS new_severity",
    )
