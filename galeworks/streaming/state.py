"""Merge micro-batches into the tables that hold a job's results and state.

Most jobs must not drop late data, so a watermark could never evict entries from a state store. A
table can hold the full history, and each batch is pre-aggregated by key before the merge, which a
state store does not do for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galeworks.operators.ranking import latest
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.tables import ParquetTable


def upsert_if_newer(
    table: ParquetTable, df: DataFrame, order_by: Sequence[str], batch: Batch
) -> None:
    """Upsert each row unless the stored row or tombstone is newer according to ``order_by``.

    ``df`` must have one row per key.
    """
    if table.is_blank():
        table.upsert(df, batch)
        return
    keys = table.spec.keys
    with cached(df):
        existing_df = table.matching(df.select(*keys)).select(*df.columns)
        table.upsert(latest(existing_df.union(df), keys, order_by), batch)


def filter_new_rows(df: DataFrame, table: ParquetTable) -> DataFrame:
    """Return the rows of a deduplicated ``df`` not yet in a keyless table; nulls compare equal."""
    if table.is_blank():
        return df
    return df.subtract(table.around(df).select(*df.columns))


def upsert_updates(table: ParquetTable, updated: DataFrame, batch: Batch) -> None:
    """Upsert the valid updated groups of a watermarked aggregation and reject the invalid ones.

    Replayed batches must still be evaluated, or Spark's state store will not commit them.
    """
    with cached(updated):
        valid_df, rejected_df = table.spec.validate(updated)
        table.reject(rejected_df, batch.label)
        if not valid_df.isEmpty():
            table.upsert(valid_df, batch)
