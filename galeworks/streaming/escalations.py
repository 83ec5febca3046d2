"""Per-city notifications, emitted only for new or escalated alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from galeworks.alerts.records import drop_null_keys
from galeworks.functions.severity import MIN_SERIOUS_LEVEL, severity_level
from galeworks.operators.ranking import earliest
from galeworks.schemas import ALERT_CITY_KEY, INT, LONG, STRING, TIMESTAMP, record
from galeworks.session import cached
from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import ParquetTable
from galeworks.streaming.runner import start_stream

_ALERT_CITY_SCHEMA = record(alert_id=STRING, city=STRING)
NOTIFICATION_SCHEMA = record(
    record(seq=LONG, arrival_ts=TIMESTAMP),
    _ALERT_CITY_SCHEMA,
    event=STRING,
    severity_level=INT,
    previous_level=INT,
)
_PEAK_LEVELS_SPEC = TableSpec(
    "peak_levels", record(_ALERT_CITY_SCHEMA, severity_level=INT), ALERT_CITY_KEY
)


def _find_new_peaks(levels_df: DataFrame, stored_peaks_df: DataFrame) -> DataFrame:
    """Return rows that exceed the previous peak severity, with that peak as ``previous_level``.

    Each (alert, city) key has one row per level and one stored peak, so a window partition holds
    at most six rows.
    """
    window = Window.partitionBy(*ALERT_CITY_KEY).orderBy("seq")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        levels_df.unionByName(
            stored_peaks_df.select(*_PEAK_LEVELS_SPEC.schema.names),
            allowMissingColumns=True,
        )
        .withColumn("previous_level", F.max("severity_level").over(window))
        .filter("seq IS NOT NULL AND severity_level > coalesce(previous_level, -1)")
        .select(*NOTIFICATION_SCHEMA.names)
    )


def notify_escalations(
    records: DataFrame, notifications: BatchFolder, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Emit a notification when a serious alert is new to a city or exceeds its peak severity.

    The peak level per alert and city is stored in a state table in the checkpoint directory.
    """
    peaks_table = ParquetTable(
        records.sparkSession, checkpoint, _PEAK_LEVELS_SPEC
    ).create()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if peaks_table.has_applied(batch):
            return
        with cached(
            earliest(batch_df, [*ALERT_CITY_KEY, "severity_level"], ["seq"])
        ) as levels_df:
            stored_peaks_df = peaks_table.matching(levels_df.select(*ALERT_CITY_KEY))
            with cached(_find_new_peaks(levels_df, stored_peaks_df)) as new_peaks_df:
                serious_df = new_peaks_df.filter(
                    col("severity_level") >= MIN_SERIOUS_LEVEL
                )
                notifications.append(serious_df, batch.label)
                max_level = F.max("severity_level").alias("severity_level")
                peaks_table.upsert(
                    new_peaks_df.groupBy(*ALERT_CITY_KEY).agg(max_level), batch
                )

    alerts_df = drop_null_keys(records, ALERT_CITY_KEY).select(
        "seq",
        "arrival_ts",
        *ALERT_CITY_KEY,
        "event",
        severity_level().alias("severity_level"),
    )
    return start_stream(alerts_df, process_batch, checkpoint, live)
