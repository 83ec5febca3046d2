"""The alert table's change journal, consumed by the changelog job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from galeworks.functions.times import time_bucket_start
from galeworks.schemas import LOG_ENTRY_SCHEMA, STRING, record
from galeworks.sources.batches import BatchFolder


class Journal(BatchFolder):
    """A directory of :data:`galeworks.schemas.LOG_ENTRY_SCHEMA` rows.

    Log positions increase monotonically but are not consecutive. Each entry has an ``origin``:
    ``job`` for this deployment's writes, ``other`` for changes captured from external writers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, record(LOG_ENTRY_SCHEMA, origin=STRING), counter="log_pos"
        )

    def record(
        self,
        changes: DataFrame,
        label: str,
        order_by: Sequence[str] = (),
        origin: str = "job",
    ) -> None:
        """Append a batch of changes with log positions ordered by ``order_by``. Idempotent per label."""
        if order_by:
            changes = changes.orderBy(*order_by)
        entries = changes.withColumns(
            {
                "log_pos": monotonically_increasing_id(),
                "committed_at": time_bucket_start(current_timestamp(), 1),
                "origin": lit(origin),
            }
        )
        self.append(entries.select(*self.schema.names), label)

    def snapshot_of(self, table: DataFrame) -> DataFrame:
        """Return ``table`` as a snapshot, with ``snapshot_pos`` set to the latest log position."""
        return table.withColumn(
            "snapshot_pos", lit(self.next_position() - 1).cast("long")
        )
