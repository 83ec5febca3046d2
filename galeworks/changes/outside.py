"""Capture changes to the alert table from external writers, which emit no change events.

The job's own table holds the last logged state of each row, so any difference in the shared mirror
comes from an external writer. Only the net change between two polls can be detected.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from galeworks.changes.capture import diff_versions
from galeworks.changes.journal import Journal
from galeworks.changes.log import ROW_AFTER_COLUMNS
from galeworks.schemas import ALERT_KEY
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.tables import DELETED_COLUMN, ParquetTable


def to_table_rows(changes: DataFrame) -> DataFrame:
    """Convert row changes to the upserts and deletes that apply them."""
    return changes.selectExpr(*ROW_AFTER_COLUMNS, f"op = 'd' AS {DELETED_COLUMN}")


def capture_external_changes(
    current_rows: DataFrame, table: ParquetTable, journal: Journal
) -> None:
    """Sync ``table`` to ``current_rows`` and journal the diff, without writing to the mirror.

    Changes are applied from the journal, so a retry completes an interrupted call.
    """
    batch = table.next_run("capture")
    if journal.last_label() != batch.label:
        with cached(diff_versions(table.read(), current_rows, ALERT_KEY)) as changes:
            if changes.isEmpty():
                return
            journal.record(changes, batch.label, origin="other")
    rows = to_table_rows(journal.read(batch.label))
    table.upsert(table.with_bookkeeping(rows), batch, mirrored=False)


class MirrorMonitor:
    """Compares a table with its mirror every ``interval`` seconds, between the job's batches."""

    def __init__(self, table: ParquetTable, journal: Journal, interval: float) -> None:
        if table.mirror is None:
            raise ValueError("only a table with a shared copy can have other writers")
        self._table = table
        self._journal = journal
        self._interval = interval
        self._lock = threading.RLock()
        self._due = time.monotonic()

    def poll(self) -> None:
        """Capture external changes if the interval has elapsed and no batch is awaiting a retry."""
        with self._lock:
            if time.monotonic() >= self._due and not self._awaits_repeat():
                capture_external_changes(
                    self._table.mirror.read(), self._table, self._journal
                )
                self._due = time.monotonic() + self._interval

    @contextmanager
    def paused(self) -> Iterator[None]:
        """Poll once, then block further polling while the job writes its batch."""
        with self._lock:
            self.poll()
            yield

    def _awaits_repeat(self) -> bool:
        """Return whether an interrupted batch is awaiting a retry.

        Its rows may already be in the mirror, where they would be mistaken for external changes.
        """
        label = self._journal.last_label()
        if label is None or label == self._table.next_run("capture").label:
            return False
        return not self._table.has_applied(Batch.parse(label))
