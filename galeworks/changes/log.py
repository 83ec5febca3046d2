"""Replay and audit the alert table from a snapshot and its change log.

The snapshot includes every change up to the log position ``cut``. Entries may be delivered twice or
out of order; those with the same ``log_pos`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, posexplode, struct

from galeworks.changes.capture import IS_VALID_OP
from galeworks.operators.ordered import (
    SUM,
    SlicedWindow,
    following,
    previous,
    running_aggregate,
)
from galeworks.operators.ranking import latest
from galeworks.schemas import ALERT_KEY, STORED_ALERT_SCHEMA

LOG_ORDER = ("log_pos",)

# The columns of an entry's after image, with alert_id taken from the entry itself.
ROW_AFTER_COLUMNS = (
    "alert_id",
    *(f"row_after.{name}" for name in STORED_ALERT_SCHEMA.names[1:]),
)


def get_snapshot_position(snapshot: DataFrame) -> int | None:
    """Return the last log position included in the snapshot, or ``None`` if it is empty."""
    return snapshot.agg(F.max("snapshot_pos")).first()[0]


def snapshot_to_inserts(snapshot: DataFrame, cut: int | None) -> DataFrame:
    """Convert each snapshot row to an insert at log position ``cut`` with a null commit time."""
    inserts = snapshot.select(
        lit(cut).cast("long").alias("log_pos"),
        expr("CAST(NULL AS TIMESTAMP) AS committed_at"),
        expr("'c' AS op"),
        "alert_id",
        expr(f"struct({', '.join(STORED_ALERT_SCHEMA.names)}) AS row_after"),
    )
    return inserts.withColumn("row_before", lit(None).cast(STORED_ALERT_SCHEMA))


def get_entries_after(entries: DataFrame, cut: int | None) -> DataFrame:
    """Return the inserts, updates and deletes after position ``cut``, or all if it is ``None``."""
    changes = entries.filter(IS_VALID_OP)
    return changes if cut is None else changes.filter(col("log_pos") > cut)


def build_change_feed(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the snapshot rows, as inserts, with the later log entries, with no gap or overlap."""
    cut = get_snapshot_position(snapshot)
    return get_entries_after(entries, cut).unionByName(
        snapshot_to_inserts(snapshot, cut)
    )


def get_table_as_of(
    snapshot: DataFrame, entries: DataFrame, as_of: Column
) -> DataFrame:
    """Reconstruct the alert table from the snapshot and the entries committed by ``as_of``."""
    feed = build_change_feed(snapshot, entries.filter(col("committed_at") <= as_of))
    return (
        latest(feed, ALERT_KEY, LOG_ORDER)
        .filter("op <> 'd'")
        .selectExpr(*ROW_AFTER_COLUMNS)
    )


def build_version_history(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the alert's next entry."""
    feed = build_change_feed(snapshot, entries).drop("row_before")
    window = SlicedWindow.measured(feed, ALERT_KEY, LOG_ORDER)
    versions = window.scan(
        window.without_copies(feed),
        version_no=running_aggregate(SUM, expr("IF(op = 'd', 0, 1)")),
        next=following(struct("committed_at", "op")),
    )
    return versions.filter("op <> 'd'").selectExpr(
        "version_no",
        "committed_at AS valid_from",
        "next.committed_at AS valid_to",
        "next.op AS ended_by",
        "next IS NULL AS is_current",
        *ROW_AFTER_COLUMNS,
    )


def _is_distinct_sql(column: str, left: str, right: str) -> str:
    return f"{left}.{column} IS DISTINCT FROM {right}.{column}"


def find_continuity_errors(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Find entries inconsistent with the row's previous state, which indicates a missing entry."""
    feed = build_change_feed(snapshot, entries)
    window = SlicedWindow.measured(feed, ALERT_KEY, LOG_ORDER)
    state = expr(
        "struct(op, row_after, IF(committed_at IS NULL, NULL, log_pos) AS entry_pos)"
    )
    row_exists = "(prior.op <> 'd') IS TRUE"
    image_differs = " OR ".join(
        _is_distinct_sql(column, "row_before", "prior.row_after")
        for column in STORED_ALERT_SCHEMA.names
    )
    error_expr = f"""CASE WHEN op = 'c' THEN IF({row_exists}, 'row_exists', NULL)
                       WHEN NOT ({row_exists}) THEN 'row_missing'
                       WHEN {image_differs} THEN 'image_differs' END AS problem"""
    return (
        window.scan(window.without_copies(feed), prior=previous(state))
        .selectExpr(
            "log_pos", "alert_id", "op", error_expr, "prior.entry_pos AS previous_pos"
        )
        .filter("problem IS NOT NULL")
    )


def count_updates_by_column(entries: DataFrame) -> DataFrame:
    """Count, per column, updates that changed it, updates that changed only it, and alerts affected.

    Each update is reduced to a bitmask of changed columns before the shuffle.
    """
    columns = STORED_ALERT_SCHEMA.names
    bitmask_expr = " + ".join(
        f"IF({_is_distinct_sql(column, 'row_before', 'row_after')}, {1 << bit}, 0)"
        for bit, column in enumerate(columns)
    )
    bitmask_counts = (
        entries.filter("op = 'u' AND row_before IS NOT NULL AND row_after IS NOT NULL")
        .groupBy("alert_id", expr(f"{bitmask_expr} AS changed"))
        .agg(count_distinct("log_pos").alias("updates"))
    )
    # Add a zero-count row with every bit set so that columns that never changed still appear.
    placeholder_row = entries.sparkSession.sql(
        "SELECT NULL AS alert_id, -1 AS changed, 0L AS updates"
    )
    return (
        bitmask_counts.union(placeholder_row)
        .select("*", posexplode(lit(columns)).alias("bit", "column_name"))
        .filter("getbit(changed, bit) = 1")
        .groupBy("column_name")
        .agg(
            F.sum("updates").alias("update_count"),
            expr("sum(IF(bit_count(changed) = 1, updates, 0)) AS sole_count"),
            count_distinct("alert_id").alias("alert_count"),
        )
    )
