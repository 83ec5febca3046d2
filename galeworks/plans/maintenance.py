"""Batch maintenance jobs for the averages and alerts tables.

Each job commits once, so a failed run leaves the table unchanged. Changes are logged before that
commit: retry an interrupted run with the same timestamp before anything else writes to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from galeworks.alerts.writes import CaptureCallback, to_upsert_rows, validate_alerts
from galeworks.changes.capture import classify_row_changes
from galeworks.changes.journal import Journal
from galeworks.changes.outside import to_table_rows
from galeworks.observations.averages import compute_window_averages, with_city
from galeworks.operators.ranking import latest
from galeworks.schemas import ALERT_KEY, ARRIVAL_ORDER, STORED_ALERT_SCHEMA
from galeworks.session import cached
from galeworks.sources.tables import NOT_DELETED_FILTER, ParquetTable


def backfill_averages(
    observations_df: DataFrame, table: ParquetTable, window_duration: str = "1 day"
) -> DataFrame:
    """Recompute window averages from archived observations and upsert them into ``table``.

    The averages job's running totals are preserved, so a window stays complete if more messages
    arrive. Returns the merged table with each row's ``outcome``: inserted, replaced or kept.
    """
    keys = list(table.spec.keys)
    existing_df = table.read()
    with cached(
        compute_window_averages(with_city(observations_df), window_duration)
    ) as averages_df:
        valid_df, rejected_df = table.spec.validate(averages_df)
        table.reject(rejected_df, table.next_run("backfill").label)
        table.upsert(table.with_bookkeeping(valid_df))
    upserted_df = table.last_written()
    existing_keys_df = existing_df.selectExpr(*keys, "'replaced' AS outcome")
    unchanged_df = existing_df.join(upserted_df, keys, "left_anti").selectExpr(
        "*", "'kept' AS outcome"
    )
    merged_df = (
        upserted_df.join(existing_keys_df, keys, "left")
        .fillna({"outcome": "inserted"})
        .unionByName(unchanged_df)
    )
    return merged_df.select(*existing_df.columns, "outcome")


def backfill_alerts(
    records_df: DataFrame,
    table: ParquetTable,
    now: Column,
    capture: CaptureCallback | None = None,
) -> None:
    """Upsert the latest valid record of each archived alert, with ``now`` as the write time.

    The row's arrival position becomes the later of its own and the record's, so the alert job
    still applies messages that arrived after both, even if they arrived before ``now``.
    """
    run = table.next_run("backfill")
    valid_df, rejected_df = validate_alerts(records_df)
    table.reject(rejected_df, run.label)
    null_offset_columns = dict.fromkeys(
        ("msg_partition", "msg_offset"), lit(None).cast("long")
    )
    latest_df = latest(valid_df, ["id"], ["seq"]).withColumns(
        {"written_at": now, **null_offset_columns}
    )
    row = struct(*STORED_ALERT_SCHEMA.names)
    position = struct(*ARRIVAL_ORDER)
    upserts_df = to_upsert_rows(latest_df).select(
        *ALERT_KEY, row.alias("new"), position.alias("at")
    )
    with cached(upserts_df):
        existing_df = table.matching(upserts_df.select(*ALERT_KEY)).select(
            *ALERT_KEY,
            when(expr(NOT_DELETED_FILTER), row).alias("row_before"),
            position.alias("was_at"),
        )
        insert_time = coalesce("row_before", "new")["insert_time"]
        row_images_df = upserts_df.join(existing_df, list(ALERT_KEY), "left").select(
            *ALERT_KEY,
            "row_before",
            col("new").withField("insert_time", insert_time).alias("row_after"),
            greatest("at", "was_at").alias("at"),
        )
        if capture:
            capture(classify_row_changes(row_images_df), run.label, ALERT_KEY)
        table.upsert(row_images_df.select("row_after.*", "at.*"), run)


def build_sweep_row_images(alerts_df: DataFrame, as_of: Column) -> DataFrame:
    """Return each alert's ``row_before`` and refreshed ``row_after``, which is null if expired."""
    is_unexpired = isnull("expires") | (col("expires") > as_of)
    is_effective = isnull("effective") | (col("effective") <= as_of)
    row = struct(*alerts_df.columns)
    return alerts_df.select(
        *ALERT_KEY,
        row.alias("row_before"),
        when(is_unexpired, row.withField("is_active", is_effective)).alias("row_after"),
    )


def sweep_alerts(table: ParquetTable, journal: Journal, as_of: Column) -> DataFrame:
    """Delete expired alerts and refresh ``is_active``, which otherwise only a new message updates.

    The deletes and updates are logged in ``journal``. Returns the action taken for each alert.
    """
    row_images_df = build_sweep_row_images(table.read(), as_of)
    run = table.next_run("sweep")
    journal.record(classify_row_changes(row_images_df), run.label)
    # Apply the changes from the journal so that a retry can complete an interrupted run.
    table.upsert(table.with_bookkeeping(to_table_rows(journal.read(run.label))), run)
    return row_images_df.selectExpr(
        *ALERT_KEY,
        """CASE WHEN row_after IS NULL THEN 'deleted'
                WHEN row_after.is_active <=> row_before.is_active THEN 'kept'
                ELSE 'refreshed' END AS action""",
        "row_before.is_active AS was_active",
        "row_after.is_active",
        "row_before.expires",
    )
