"""Streaming jobs that maintain alert tables and alert counts."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from galeworks.alerts.records import get_latest_records
from galeworks.alerts.writes import (
    CaptureCallback,
    TimeSettings,
    apply_writes,
    to_upsert_rows,
    validate_alerts,
)
from galeworks.changes.outside import MirrorMonitor
from galeworks.functions.severity import MIN_SERIOUS_LEVEL, is_serious, severity_level
from galeworks.functions.times import instant
from galeworks.ingest.decoding import (
    ALERT_WATERMARK_DELAY,
    decode_alerts,
    with_event_time,
)
from galeworks.schemas import ALERT_CITY_KEY, INT, LONG, STRING, TIMESTAMP, record
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import DELETED_COLUMN, ParquetTable
from galeworks.streaming.reorder import start_ordered_stream
from galeworks.streaming.runner import Job, start_stream
from galeworks.streaming.state import upsert_if_newer, upsert_updates

CITY_ALERTS_SPEC = TableSpec(
    name="city_alerts",
    schema=record(
        alert_id=STRING,
        city=STRING,
        seq=LONG,
        event=STRING,
        severity=STRING,
        severity_level=INT,
        effective=TIMESTAMP,
        expires=TIMESTAMP,
    ),
    keys=ALERT_CITY_KEY,
)
MINUTE_COUNTS_SPEC = TableSpec(
    name="alert_minute_counts",
    schema=record(window_start=TIMESTAMP, severity_level=INT, row_count=LONG),
    keys=("window_start", "severity_level"),
)


def store_alerts(
    messages: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    on_change: CaptureCallback | None = None,
    live: bool = False,
    times: TimeSettings = TimeSettings(),
    reorder_delay: int = 0,
    monitor: MirrorMonitor | None = None,
) -> Job:
    """Start the alert job: enrich the latest serious message per alert and upsert it to ``table``.

    Alerts that fail validation are rejected. Late alerts are never dropped, and the result does
    not depend on micro-batch boundaries.

    If given, ``on_change`` receives each row change, and messages are reordered first (within
    ``reorder_delay`` seconds in live mode). ``monitor`` syncs changes made by external writers.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            return
        # Reordered alerts are read from files already decoded, so they do not need caching.
        cache_context = nullcontext() if on_change else cached(batch_df)
        with monitor.paused() if monitor else nullcontext(), cache_context:
            valid_df, rejected_df = validate_alerts(batch_df)
            table.reject(rejected_df, batch.label)
            apply_writes(
                table, to_upsert_rows(valid_df, times.drop_offsets), batch, on_change
            )

    write_ts = col("arrival_ts") if times.clock is None else times.clock
    serious_df = (
        decode_alerts(messages).filter(is_serious()).withColumn("written_at", write_ts)
    )
    if monitor:
        monitor.poll()
    if on_change:
        job = start_ordered_stream(
            serious_df, "arrival_ts", process_batch, checkpoint, live, reorder_delay
        )
    else:
        job = Job(start_stream(serious_df, process_batch, checkpoint, live))
    return replace(job, meanwhile=monitor.poll) if monitor and live else job


def maintain_city_alerts(
    records: DataFrame, table: ParquetTable, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Upsert the latest record per alert and city, deleting the row if it is not serious."""
    payload_cols = ("event", "severity", "effective", "expires")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = get_latest_records(
            batch_df, ALERT_CITY_KEY, *payload_cols
        ).withColumns(
            {
                "severity_level": severity_level(),
                "effective": instant("effective"),
                "expires": instant("expires"),
                DELETED_COLUMN: severity_level() < MIN_SERIOUS_LEVEL,
            }
        )
        upsert_if_newer(table, updates_df, ["seq"], batch)

    return start_stream(
        records.select("id", "city", "seq", *payload_cols),
        process_batch,
        checkpoint,
        live,
    )


def count_per_minute(
    records: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    watermark_delay: int = ALERT_WATERMARK_DELAY,
    live: bool = False,
) -> StreamingQuery:
    """Count alert records per one-minute event-time window and severity level.

    Once the watermark passes a window, its state is evicted and late rows for it are dropped.
    """
    counts_df = (
        with_event_time(records)
        .filter("event_time IS NOT NULL")
        .select("event_time", severity_level().alias("severity_level"))
        .withWatermark("event_time", f"{watermark_delay} seconds")
        .groupBy(window("event_time", "1 minute"), "severity_level")
        .agg(count("*").alias("row_count"))
        .selectExpr("window.start AS window_start", "severity_level", "row_count")
    )
    process_batch = partial(upsert_updates, table)
    return start_stream(
        counts_df, process_batch, checkpoint, live, output_mode="update"
    )
