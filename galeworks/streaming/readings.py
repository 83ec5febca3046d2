"""Streaming jobs that process each distinct reading once, despite duplicates and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from galeworks.functions.cities import city_key
from galeworks.functions.times import HOUR, instant, add_seconds
from galeworks.ingest.decoding import decode_alerts, decode_observations
from galeworks.observations.readings import with_observed_at
from galeworks.operators.intervals import band_join
from galeworks.operators.rows import with_required_columns
from galeworks.schemas import (
    MEASURES,
    OBSERVATION_SCHEMA,
    STRING,
    TIMESTAMP,
    only,
    record,
)
from galeworks.session import cached, checkpoint_dataframe
from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.specs import TableSpec
from galeworks.sources.tables import ParquetTable
from galeworks.streaming.runner import start_stream
from galeworks.streaming.state import filter_new_rows

UNIQUE_READINGS_SPEC = TableSpec(
    name="unique_readings",
    schema=record(
        record(station_id=STRING, observed_at=TIMESTAMP),
        only(OBSERVATION_SCHEMA, MEASURES),
    ),
    arranged_by="observed_at",
)

_MATCH_MEASURES_SCHEMA = only(
    OBSERVATION_SCHEMA, ["temperature_c", "wind_speed_kmh", "wind_gust_kmh"]
)
MATCH_SCHEMA = record(
    record(alert_id=STRING, city=STRING, sent=TIMESTAMP, observed_at=TIMESTAMP),
    _MATCH_MEASURES_SCHEMA,
)
# Alerts (non-null alert_id) and readings share a table so that both are committed atomically.
_SEEN_EVENTS_SPEC = TableSpec(
    name="seen_events",
    schema=record(
        record(alert_id=STRING, city=STRING, at=TIMESTAMP), _MATCH_MEASURES_SCHEMA
    ),
    arranged_by="at",
)


def maintain_unique_readings(
    messages: DataFrame, table: ParquetTable, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Insert readings into ``table``, deduplicated by station, timestamp and measures."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.distinct()) as readings:
            table.upsert(filter_new_rows(readings, table), batch)

    decoded = decode_observations(
        messages, ["station_id", "observation_time", *MEASURES]
    )
    valid_df = with_observed_at(decoded.filter("station_id IS NOT NULL"))
    return start_stream(
        valid_df.select(*UNIQUE_READINGS_SPEC.schema.names),
        process_batch,
        checkpoint,
        live,
    )


def _build_event_stream(
    alert_messages: DataFrame, observation_messages: DataFrame
) -> DataFrame:
    """Union severe alerts and readings into one stream matching :data:`_SEEN_EVENTS_SPEC`."""
    alerts = decode_alerts(
        alert_messages, ["id", "city", "severity", "sent"], any_as_text=False
    )
    severe_alerts = alerts.filter(
        "severity IN ('Severe', 'Extreme') AND id IS NOT NULL"
    )
    alert_events = with_required_columns(severe_alerts, at=instant("sent"))
    observations = decode_observations(
        observation_messages,
        ["location", "observation_time", *_MATCH_MEASURES_SCHEMA.names],
    )
    readings = with_required_columns(
        observations, city=city_key("location.city"), at=instant("observation_time")
    )
    return (
        alert_events.selectExpr("id AS alert_id", "city", "at")
        .filter("city IS NOT NULL")
        .unionByName(
            readings.select("city", "at", *_MATCH_MEASURES_SCHEMA.names),
            allowMissingColumns=True,
        )
    )


def _matches(
    alert_source: DataFrame, reading_source: DataFrame, tolerance_seconds: int
) -> DataFrame:
    alerts = alert_source.filter("alert_id IS NOT NULL").selectExpr(
        "alert_id", "city", "at AS sent"
    )
    readings = reading_source.filter("alert_id IS NULL").selectExpr(
        "city", "at AS observed_at", *_MATCH_MEASURES_SCHEMA.names
    )
    pairs = band_join(
        alerts, readings, ["city"], "sent", "observed_at", tolerance_seconds
    )
    return pairs.select(*MATCH_SCHEMA.names)


def match_alerts_to_readings(
    alert_messages: DataFrame,
    observation_messages: DataFrame,
    sink: BatchFolder,
    checkpoint: str,
    tolerance_seconds: int = 3 * HOUR,
    live: bool = False,
) -> StreamingQuery:
    """Join each severe alert to its city's readings within ``tolerance_seconds`` of its sent time.

    Each pair is written once, in the micro-batch where the second of its two events arrives.
    """
    state_table = ParquetTable(
        alert_messages.sparkSession, checkpoint, _SEEN_EVENTS_SPEC
    ).create()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has_applied(batch):
            return
        with cached(batch_df.distinct()) as events:
            if state_table.is_blank():
                new_events, pairs = events, _matches(events, events, tolerance_seconds)
            else:
                new_events = checkpoint_dataframe(filter_new_rows(events, state_table))
                bounds = explode(
                    array(
                        add_seconds("at", -tolerance_seconds),
                        add_seconds("at", tolerance_seconds),
                    )
                )
                seen_events = state_table.around(new_events.select(bounds.alias("at")))
                pairs = _matches(
                    new_events, new_events.unionByName(seen_events), tolerance_seconds
                )
                pairs = pairs.union(
                    _matches(seen_events, new_events, tolerance_seconds)
                )
            sink.append(pairs, batch.label)
            state_table.upsert(new_events, batch)

    return start_stream(
        _build_event_stream(alert_messages, observation_messages),
        process_batch,
        checkpoint,
        live,
    )
