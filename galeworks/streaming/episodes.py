"""Sessionization of serious alerts into per-city episodes, allowing arbitrarily late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from galeworks.functions.severity import is_serious, severity_level
from galeworks.functions.times import HOUR, add_seconds, time_bucket
from galeworks.ingest.decoding import with_event_time
from galeworks.schemas import INT, LONG, STRING, TIMESTAMP, record
from galeworks.session import cached
from galeworks.sources.batches import Batch
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import DELETED_COLUMN, NOT_DELETED_FILTER, ParquetTable
from galeworks.streaming.runner import start_stream

EPISODES_SPEC = TableSpec(
    name="alert_episodes",
    schema=record(
        city=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        record_count=LONG,
        peak_level=INT,
    ),
    keys=("city", "first_seen"),
)


def _aggregate_episodes(
    intervals_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate partial episodes into one interval per city and ``group_cols``."""
    aggregated_df = intervals_df.groupBy("city", *group_cols).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("record_count").alias("record_count"),
        F.max("peak_level").alias("peak_level"),
    )
    return aggregated_df.select(*EPISODES_SPEC.schema.names)


def _merge_episodes(intervals_df: DataFrame, gap: int) -> DataFrame:
    """Merge each city's intervals that are at most ``gap`` seconds apart."""
    window = Window.partitionBy("city").orderBy("first_seen")
    prev_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", col("first_seen") > add_seconds(prev_end, gap)
    )
    return _aggregate_episodes(
        flagged_df.withColumn("episode", count_if("opens").over(window)), "episode"
    )


def maintain_episodes(
    records: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    gap: int = 2 * HOUR,
    live: bool = False,
) -> StreamingQuery:
    """Maintain per-city episodes of serious alerts, split by over ``gap`` seconds of inactivity.

    Records in the same ``gap``-second time bucket always share an episode, so each batch is
    pre-aggregated to one interval per city and bucket. A late record may extend an episode or merge
    two, in which case the superseded rows are deleted.
    """
    keys = list(EPISODES_SPEC.keys)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals_df = _aggregate_episodes(batch_df, time_bucket("first_seen", gap))
        if table.is_blank():
            table.upsert(_merge_episodes(intervals_df, gap), batch)
            return
        with cached(intervals_df):
            cutoffs_df = intervals_df.groupBy("city").agg(
                add_seconds(F.min("first_seen"), -gap).alias("since")
            )
            stored_df = table.matching(cutoffs_df.select("city")).filter(
                NOT_DELETED_FILTER
            )
            candidates_df = (
                stored_df.join(cutoffs_df, "city")
                .filter("last_seen >= since")
                .select(*intervals_df.columns)
            )
            episodes_df = _merge_episodes(intervals_df.union(candidates_df), gap)
            tombstones_df = candidates_df.join(
                episodes_df, keys, "left_anti"
            ).withColumn(DELETED_COLUMN, lit(True))
            table.upsert(
                episodes_df.unionByName(tombstones_df, allowMissingColumns=True), batch
            )

    serious_df = with_event_time(records.filter(is_serious() & isnotnull("city")))
    point_intervals_df = serious_df.filter("event_time IS NOT NULL").select(
        "city", "event_time", "event_time", lit(1), severity_level()
    )
    return start_stream(
        point_intervals_df.toDF(*EPISODES_SPEC.schema.names),
        process_batch,
        checkpoint,
        live,
    )
