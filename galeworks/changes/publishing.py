"""Publish row changes to the changelog topic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, xxhash64

from galeworks.changes.envelopes import encode_changes
from galeworks.schemas import INT, LONG, STRING, record
from galeworks.sources.topics import Topic

# Message headers: the log position and step, which let consumers detect stale messages,
# and the origin of the change.
LOG_HEADERS = record(log_pos=LONG, step=INT, origin=STRING)


@dataclass(frozen=True)
class Changelog:
    """A topic of row changes. By default, updates are published as a delete and an insert."""

    topic: Topic
    split_updates: bool = True

    def publish(
        self, changes: DataFrame, label: str, order_by: Sequence[str] = ()
    ) -> None:
        """Publish a batch of changes, sorted by ``order_by`` within each alert.

        ``order_by`` may be omitted only for an insert-only batch with one row per alert.
        """
        if order_by:
            changes = self.topic.arrange(
                changes, "alert_id", [xxhash64("alert_id"), *order_by]
            )
        messages = encode_changes(changes, self.split_updates)
        self.topic.publish(
            messages.withColumn("arrival_ts", current_timestamp()), label
        )
