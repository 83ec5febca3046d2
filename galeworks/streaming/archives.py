"""Typed archives of the observation and alert feeds for reporting, as topic retention is short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from galeworks.ingest.decoding import (
    decode_alerts,
    decode_observations,
    find_malformed_messages,
)
from galeworks.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, STRING, only, record
from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.datasets import DATASETS, dataset_path
from galeworks.streaming.reorder import start_ordered_stream
from galeworks.streaming.runner import Job

_DECODERS = {"observations": decode_observations, "alert_records": decode_alerts}
_TOPIC_POSITION_SCHEMA = only(MESSAGE_SCHEMA, ["msg_partition", "msg_offset"])


class Archive(BatchFolder):
    """An ``observations`` or ``alert_records`` archive, with a ``quarantine`` for malformed input.

    Rows ingested from a topic also retain their partition and offset.
    """

    def __init__(self, spark: SparkSession, data_dir: str, dataset: str) -> None:
        schema = record(DATASETS[dataset], _TOPIC_POSITION_SCHEMA)
        super().__init__(spark, dataset_path(data_dir, dataset), schema, counter="seq")
        self.dataset = dataset
        self.quarantine = BatchFolder(
            spark,
            f"{data_dir}/quarantine/{dataset}",
            record(MESSAGE_SCHEMA, reason=STRING),
        )

    def create(self, seed_df: DataFrame) -> Archive:
        """Seed the archive with unmodified rows from an earlier one, if it has no batches yet."""
        if self.last_label() is None:
            self.append(seed_df, "inherited")
        return self


def archive_messages(
    messages: DataFrame,
    archive: Archive,
    checkpoint: str,
    live: bool = False,
    reorder_delay: int = 0,
) -> Job:
    """Archive each message exactly once, or quarantine it if it is not a JSON object.

    ``seq`` increases monotonically and follows arrival order, except for a message received after
    later ones were archived (in live mode, one delayed by more than ``reorder_delay`` seconds).
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        archive.quarantine.append(find_malformed_messages(batch_df), batch.label)
        sorted_df = batch_df.orderBy(*ARRIVAL_ORDER)
        sequenced_df = sorted_df.withColumn("seq", monotonically_increasing_id())
        decoded_df = _DECODERS[archive.dataset](sequenced_df)
        archive.append(decoded_df.select(*archive.schema.names), batch.label)

    return start_ordered_stream(
        messages, "arrival_ts", process_batch, checkpoint, live, reorder_delay
    )
