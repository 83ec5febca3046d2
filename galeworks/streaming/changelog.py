"""Change data capture (CDC) jobs that publish and consume the alert table's changelog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from galeworks.changes.envelopes import decode_valid_changes
from galeworks.changes.log import (
    LOG_ORDER,
    ROW_AFTER_COLUMNS,
    get_entries_after,
    get_snapshot_position,
    snapshot_to_inserts,
)
from galeworks.changes.publishing import LOG_HEADERS, Changelog
from galeworks.operators.ranking import latest
from galeworks.operators.skew import salted_join
from galeworks.schemas import (
    ALERT_KEY,
    ARRIVAL_ORDER,
    LONG,
    MESSAGE_SCHEMA,
    STORED_ALERT_SCHEMA,
    STRING,
    only,
    record,
)
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.files import Folder
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import DELETED_COLUMN, ParquetTable
from galeworks.streaming.alerts import store_alerts
from galeworks.streaming.reorder import start_ordered_stream
from galeworks.streaming.runner import Job, start_stream
from galeworks.streaming.state import upsert_if_newer

_MESSAGE_ORDER_SCHEMA = record(
    only(LOG_HEADERS, ["log_pos", "step"]), only(MESSAGE_SCHEMA, ARRIVAL_ORDER)
)
REPLICA_SPEC = TableSpec(
    "alert_replica", STORED_ALERT_SCHEMA, ALERT_KEY, bookkeeping=_MESSAGE_ORDER_SCHEMA
)
SEVERITY_TOTALS_SPEC = TableSpec(
    name="severity_totals",
    schema=record(city=STRING, severity=STRING, alert_count=LONG, active_count=LONG),
    keys=("city", "severity"),
)
PUBLISHED_SPEC = TableSpec(
    "published", record(log_pos=LONG, alert_id=STRING), arranged_by="log_pos"
)
_MAX_LOG_POS = 2**63 - 1
_COUNT_DIMENSIONS = ("city", "severity", "is_active")
_COUNTED_ALERTS_SPEC = TableSpec(
    "counted_alerts",
    record(only(STORED_ALERT_SCHEMA, ALERT_KEY + _COUNT_DIMENSIONS), log_pos=LONG),
    ALERT_KEY,
)


def _bootstrap_from_snapshot(
    snapshot: DataFrame, checkpoint: str, load_inserts: Callable[[DataFrame], None]
) -> int | None:
    """Pass the snapshot to ``load_inserts`` on the first run only and persist its log position.

    A restart may be given a newer snapshot, whose position would skip unprocessed log entries.
    """

    def run_initial_load() -> int | None:
        snapshot_pos = get_snapshot_position(snapshot)
        if snapshot_pos is not None:
            load_inserts(snapshot_to_inserts(snapshot, snapshot_pos))
        return snapshot_pos

    return Folder(snapshot.sparkSession, checkpoint).remember(
        "cut.json", run_initial_load
    )


def publish_snapshot(
    snapshot: DataFrame, changelog: Changelog, checkpoint: str
) -> int | None:
    """Publish the initial snapshot as inserts, if not yet done, and return its log position."""

    def publish_inserts(inserts: DataFrame) -> None:
        changelog.publish(inserts.withColumn("origin", lit("snapshot")), "snapshot")

    return _bootstrap_from_snapshot(snapshot, checkpoint, publish_inserts)


def _find_superseded_entries(entries: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return the ``entries`` superseded by a later published entry for the same alert."""
    max_pos_df = published_df.groupBy(*ALERT_KEY).agg(
        F.max("log_pos").alias("published_pos")
    )
    stale_df = salted_join(entries, max_pos_df, ALERT_KEY, "log_pos").filter(
        "log_pos < published_pos"
    )
    return stale_df.withColumn("reasons", lit(["overtaken"]))


def publish_changelog(
    snapshot: DataFrame,
    entries: DataFrame,
    changelog: Changelog,
    checkpoint: str,
    live: bool = False,
    reorder_delay: int = 0,
) -> Job:
    """Start the changelog job: publish the snapshot, then each subsequent log entry once.

    Entries are reordered first (within ``reorder_delay`` seconds in live mode). An entry that
    arrives after a later one for the same alert is still published, and its ``log_pos`` identifies
    it as stale. It is also recorded in the rejects of the :data:`PUBLISHED_SPEC` table in the
    checkpoint directory.
    """
    snapshot_pos = publish_snapshot(snapshot, changelog, checkpoint)
    published_table = ParquetTable(
        snapshot.sparkSession, checkpoint, PUBLISHED_SPEC
    ).create()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if published_table.has_applied(batch):
            return
        with cached(batch_df.dropDuplicates(["log_pos"])) as new_df:
            if not published_table.is_blank():
                range_bounds = explode(array("log_pos", lit(_MAX_LOG_POS))).alias(
                    "log_pos"
                )
                published_df = published_table.around(new_df.select(range_bounds))
                new_df = new_df.join(published_df, "log_pos", "left_anti")
                published_table.reject(
                    _find_superseded_entries(new_df, published_df), batch.label
                )
            changelog.publish(new_df, batch.label, LOG_ORDER)
            published_table.upsert(new_df, batch)

    incremental_df = get_entries_after(entries, snapshot_pos)
    return start_ordered_stream(
        incremental_df, "committed_at", process_batch, checkpoint, live, reorder_delay
    )


def store_and_publish(
    messages: DataFrame,
    table: ParquetTable,
    changelog: Changelog,
    checkpoint: str,
    live: bool = False,
    reorder_delay: int = 0,
) -> Job:
    """Run the alert and changelog jobs as a single stream, with no intermediate log."""
    # There is no log, so the snapshot position is arbitrary.
    snapshot = table.read().withColumn("snapshot_pos", lit(0))
    publish_snapshot(snapshot, changelog, checkpoint)
    return store_alerts(
        messages,
        table,
        checkpoint,
        changelog.publish,
        live,
        reorder_delay=reorder_delay,
    )


def maintain_replica(
    messages: DataFrame, table: ParquetTable, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Maintain a replica of the alert table by applying the latest changelog message per alert.

    Log position, when present, takes precedence over arrival order.
    """
    order_by = [
        name for name in _MESSAGE_ORDER_SCHEMA.names if name in messages.columns
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_df = latest(batch_df, ALERT_KEY, order_by)
        updates_df = latest_df.selectExpr(
            *ROW_AFTER_COLUMNS, *order_by, f"op = 'd' AS {DELETED_COLUMN}"
        )
        upsert_if_newer(table, updates_df, order_by, batch)

    valid_df = decode_valid_changes(messages).select(
        *ALERT_KEY, *order_by, "op", "row_after"
    )
    return start_stream(valid_df, process_batch, checkpoint, live)


def _extract_count_dimensions(changes: DataFrame) -> DataFrame:
    """Extract the count dimensions from each change's after image, using nulls for deletes."""
    dim_exprs = (
        f"IF(op = 'd', NULL, row_after.{name}) AS {name}" for name in _COUNT_DIMENSIONS
    )
    return changes.selectExpr(*ALERT_KEY, *dim_exprs, "log_pos")


def _to_count_deltas(alerts: DataFrame, sign: int) -> DataFrame:
    return alerts.filter("city IS NOT NULL AND severity IS NOT NULL").selectExpr(
        "city",
        "severity",
        f"{sign}L AS alert_count",
        f"IF(is_active, {sign}L, 0) AS active_count",
    )


def _sum_count_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(*SEVERITY_TOTALS_SPEC.keys).agg(
        F.sum("alert_count").alias("alert_count"),
        F.sum("active_count").alias("active_count"),
    )


def maintain_severity_totals(
    snapshot: DataFrame,
    entries: DataFrame,
    totals_table: ParquetTable,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Maintain counts of stored and active alerts per city and severity in ``totals_table``.

    Each change retracts the last counted state of its alert rather than its own ``row_before``, so
    the totals stay correct when entries are missing, duplicated or out of order.
    """
    state_table = ParquetTable(
        snapshot.sparkSession, checkpoint, _COUNTED_ALERTS_SPEC
    ).create()

    def load_inserts(inserts: DataFrame) -> None:
        totals_table.upsert(
            _sum_count_deltas(_to_count_deltas(_extract_count_dimensions(inserts), 1))
        )
        state_table.upsert(_extract_count_dimensions(inserts))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has_applied(batch):
            return
        with cached(latest(batch_df, ALERT_KEY, LOG_ORDER)) as latest_df:
            old_df = state_table.matching(latest_df.select(*ALERT_KEY)).select(
                *latest_df.columns
            )
            new_df = latest(old_df.union(latest_df), ALERT_KEY, LOG_ORDER)
            deltas_df = _sum_count_deltas(
                _to_count_deltas(new_df, 1).union(_to_count_deltas(old_df, -1))
            )
            with cached(deltas_df):
                stored_df = totals_table.matching(
                    deltas_df.select(*SEVERITY_TOTALS_SPEC.keys)
                )
                updates_df = _sum_count_deltas(
                    deltas_df.union(stored_df.select(*deltas_df.columns))
                )
                totals_table.upsert(
                    updates_df.withColumn(DELETED_COLUMN, col("alert_count") == 0),
                    batch,
                )
            state_table.upsert(new_df, batch)

    snapshot_pos = _bootstrap_from_snapshot(snapshot, checkpoint, load_inserts)
    return start_stream(
        _extract_count_dimensions(get_entries_after(entries, snapshot_pos)),
        process_batch,
        checkpoint,
        live,
    )
