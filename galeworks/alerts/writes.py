"""Last-write-wins upserts into the alert table, preserving the first write's ``insert_time``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from galeworks.alerts.enrichment import enrich_alerts
from galeworks.changes.capture import classify_row_changes
from galeworks.functions.severity import is_serious
from galeworks.functions.times import instant, time_bucket_start, wall_clock_as_utc
from galeworks.operators.ordered import (
    MAX,
    MIN,
    SlicedWindow,
    total_aggregate,
    previous,
)
from galeworks.operators.ranking import latest
from galeworks.operators.skew import salted_join
from galeworks.schemas import ALERT_KEY, ARRIVAL_ORDER, STORED_ALERT_SCHEMA
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.specs import ALERTS_SPEC
from galeworks.sources.tables import DELETED_COLUMN, NOT_DELETED_FILTER, ParquetTable

# Called with a batch's row changes, its label and the columns that order the changes.
CaptureCallback = Callable[[DataFrame, str, Sequence[str]], None]


@dataclass(frozen=True)
class TimeSettings:
    """Timestamp handling options for the alert job.

    Attributes:
        clock: Timestamp used for an alert's active status and ``insert_time``. Defaults to the
            message arrival time.
        drop_offsets: Ignore UTC offsets and treat wall-clock times as UTC, for compatibility with
            an existing table stored that way.
    """

    clock: Column | None = None
    drop_offsets: bool = False


def validate_alerts(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split serious raw alerts into rows valid for the table and rejects with ``reasons``."""
    return ALERTS_SPEC.validate(alerts.filter(is_serious()), {"alert_id": "id"})


def to_upsert_rows(alerts: DataFrame, drop_offsets: bool = False) -> DataFrame:
    """Convert raw alerts with arrival positions to table rows, each as of its ``written_at``."""
    parse_time = wall_clock_as_utc if drop_offsets else instant
    enriched = enrich_alerts(
        alerts, col("written_at"), [*ARRIVAL_ORDER, "written_at"], parse_time
    )
    return enriched.withColumns(
        {
            "insert_time": time_bucket_start("written_at", 1),
            "first_arrival": col("arrival_ts"),
            DELETED_COLUMN: lit(False),
        }
    ).drop("written_at")


def _insert_priority() -> Column:
    """Return a sort key whose minimum gives the ``insert_time`` to keep; null for deleted rows."""
    return expr(f"IF({NOT_DELETED_FILTER}, struct(first_arrival, insert_time), NULL)")


def compact_writes(writes: DataFrame) -> DataFrame:
    """Compact ``writes`` to one row per alert, independent of input order and batching."""
    compacted = latest(
        writes, ALERT_KEY, ARRIVAL_ORDER, F.min(_insert_priority()).alias("inserted")
    )
    return (
        compacted.drop("first_arrival", "insert_time")
        .select("*", "inserted.*")
        .drop("inserted")
    )


def derive_row_changes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Derive the row changes, with arrival positions, from applying ``writes`` sequentially.

    A write at or before the stored row's arrival position is stale and produces no change.
    """
    history = stored.withColumn("is_write", lit(False)).unionByName(
        writes.withColumn("is_write", lit(True))
    )
    versions = history.select(
        *ALERT_KEY,
        *ARRIVAL_ORDER,
        "is_write",
        _insert_priority().alias("insertion"),
        when(expr(NOT_DELETED_FILTER), struct(*STORED_ALERT_SCHEMA.names)).alias(
            "row_after"
        ),
    )
    position = struct(*ARRIVAL_ORDER)
    row_images = SlicedWindow.measured(writes, ALERT_KEY, ARRIVAL_ORDER).scan(
        versions,
        row_before=previous("row_after"),
        inserted=total_aggregate(MIN, "insertion"),
        stored_at=total_aggregate(MAX, when(~col("is_write"), position)),
    )
    new_writes = row_images.filter("is_write").filter(
        isnull("stored_at") | (position > col("stored_at"))
    )
    image_cols = {
        image: col(image).withField("insert_time", col("inserted.insert_time"))
        for image in ("row_before", "row_after")
    }
    return classify_row_changes(
        new_writes.withColumns(image_cols).select(
            *ALERT_KEY, *ARRIVAL_ORDER, *image_cols
        )
    )


def find_stale_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the ``writes`` that are no newer than the stored row, with rejection ``reasons``."""
    position = struct(*ARRIVAL_ORDER)
    stored_positions = stored.select(*ALERT_KEY, position.alias("stored_at"))
    joined = salted_join(writes, stored_positions, ALERT_KEY, "msg_offset")
    stale = joined.filter(position <= col("stored_at"))
    return stale.select(
        *ARRIVAL_ORDER, *STORED_ALERT_SCHEMA.names, lit(["overtaken"]).alias("reasons")
    )


def apply_writes(
    table: ParquetTable,
    writes: DataFrame,
    batch: Batch,
    capture: CaptureCallback | None = None,
) -> None:
    """Upsert one batch of ``writes`` into the alert table.

    ``capture`` receives every row change before the table commits it, so the changelog and table
    stay consistent if the job stops at any point. A captured ``insert_time`` is final, even if an
    earlier write arrives later. Such stale writes are saved to the table's rejects instead of
    being published.
    """
    stored = table.matching(writes.select(*ALERT_KEY).distinct())
    if capture is None:
        table.upsert(compact_writes(stored.unionByName(writes)), batch)
        return
    with cached(
        stored.withColumn("first_arrival", lit(None).cast("timestamp"))
    ) as committed:
        if table.has_batches():
            table.reject(find_stale_writes(committed, writes), f"{batch.label}-late")
        with cached(derive_row_changes(committed, writes)) as changes:
            capture(changes, batch.label, ARRIVAL_ORDER)
        table.upsert(compact_writes(committed.unionByName(writes)), batch)
