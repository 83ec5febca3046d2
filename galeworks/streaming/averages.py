"""Streaming jobs that maintain windowed averages per city."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from galeworks.ingest.decoding import decode_observations
from galeworks.observations.averages import (
    merge_totals,
    compute_window_averages,
    compute_window_totals,
    with_city,
    with_means,
)
from galeworks.schemas import (
    AVG_COLUMN_BY_MEASURE,
    CITY_WINDOW_SCHEMA,
    LONG,
    MEANS_SCHEMA,
    record,
)
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.specs import AVERAGES_SPEC, WINDOW_TOTALS_SCHEMA
from galeworks.sources.tables import ParquetTable
from galeworks.streaming.runner import start_stream
from galeworks.streaming.state import upsert_updates

MINUTE_AVERAGES_SPEC = replace(AVERAGES_SPEC, name="minute_averages", limits={})
SLIDING_AVERAGES_SPEC = replace(
    MINUTE_AVERAGES_SPEC,
    name="sliding_averages",
    schema=record(CITY_WINDOW_SCHEMA, record(row_count=LONG), MEANS_SCHEMA),
    bookkeeping=WINDOW_TOTALS_SCHEMA,
)


def _decode_measures(messages: DataFrame) -> DataFrame:
    return with_city(
        decode_observations(messages, [*AVG_COLUMN_BY_MEASURE, "location"])
    )


def maintain_window_averages(
    df: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    length: str = "1 day",
    slide: str | None = None,
    live: bool = False,
) -> StreamingQuery:
    """Maintain averages per ``city`` and ``arrival_ts`` window in ``table``.

    Each window's sums and counts are stored with its averages. Every batch is merged into this
    stream's running totals, so late rows are always counted. Rows from any other writer are
    overwritten, never merged. Groups that fail the table's validation are rejected.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            return
        with cached(compute_window_totals(batch_df, length, slide)) as batch_totals_df:
            totals_df, rejected_df = table.spec.validate(batch_totals_df)
            table.reject(with_means(rejected_df), batch.label)
            if table.has_stream(batch.stream):
                stored_df = table.matching(totals_df.select(*table.spec.keys))
                totals_df = merge_totals(
                    totals_df, stored_df.filter(col("gathered_by") == batch.stream)
                )
            table.upsert(
                with_means(totals_df).withColumn("gathered_by", lit(batch.stream)),
                batch,
            )

    return start_stream(
        df.select("arrival_ts", "city", *AVG_COLUMN_BY_MEASURE),
        process_batch,
        checkpoint,
        live,
    )


def average_messages(
    messages: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    length: str = "1 day",
    live: bool = False,
) -> StreamingQuery:
    """Start the averages job: aggregate observation messages into ``table`` by arrival time."""
    return maintain_window_averages(
        _decode_measures(messages), table, checkpoint, length, live=live
    )


def average_on_wall_clock(
    messages: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    length: str = "1 day",
    live: bool = False,
) -> StreamingQuery:
    """Start the averages job, assigning messages to windows by processing time.

    Data is never late in processing time, so open windows are held in Spark's state store and
    evicted by the watermark once closed. Any backlog is counted entirely in the current window.
    """
    timestamped_df = _decode_measures(messages).withColumn(
        "processed_at", current_timestamp()
    )
    averages_df = compute_window_averages(
        timestamped_df.withWatermark("processed_at", "1 minute"), length, "processed_at"
    )
    process_batch = partial(upsert_updates, table)
    return start_stream(
        averages_df, process_batch, checkpoint, live, output_mode="update"
    )
