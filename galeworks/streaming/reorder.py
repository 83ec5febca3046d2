"""Reorder a stream across micro-batches for jobs that produce ordered output.

Incoming rows are buffered in a directory and released up to a watermark. In live mode, the
watermark trails the latest row by a fixed delay. Otherwise, all input is buffered first, so that
batch limits and file order cannot affect the result, and the watermark then advances in one step
per buffered batch. Late rows that arrive behind the watermark are released in the next step.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros

from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.files import Folder
from galeworks.streaming.runner import BatchHandler, Job, start_stream

_MICROS_PER_SECOND = 1_000_000
# Maps each buffered batch's label to an inclusive [start, end] time range, in microseconds.
_Spans = dict[str, list[int]]


@dataclass(frozen=True)
class _StepState:
    """The time ranges a step has ``released`` and those still buffered (``parked``) after it."""

    number: int = -1
    stream: str = ""
    last_batch: int = -1
    parked: _Spans = field(default_factory=dict)
    released: _Spans = field(default_factory=dict)

    def following(self, buffered: _Spans, watermark: int | None) -> _StepState:
        """Return the next step, which releases the ``buffered`` ranges up to ``watermark``."""
        if watermark is None:
            return replace(self, number=self.number + 1, parked=buffered, released={})
        spans = buffered.items()
        return replace(
            self,
            number=self.number + 1,
            parked={
                label: [max(lo, watermark + 1), hi]
                for label, (lo, hi) in spans
                if hi > watermark
            },
            released={
                label: [lo, min(hi, watermark)]
                for label, (lo, hi) in spans
                if lo <= watermark
            },
        )


class _ReorderBuffer:
    """Buffer with a write-ahead log of steps, so an interrupted step replays with the same rows."""

    def __init__(
        self, rows: DataFrame, time: str, handler: BatchHandler, checkpoint: str
    ) -> None:
        self._parked = BatchFolder(
            rows.sparkSession, f"{checkpoint}/parked", rows.schema
        )
        self._steps = Folder(rows.sparkSession, f"{checkpoint}/steps")
        self._time = unix_micros(time)
        self._apply = handler
        step_files = self._steps.names()
        self._last = (
            _StepState(**self._steps.read_json(step_files[-1]))
            if step_files
            else _StepState()
        )
        self._is_applied = False

    def take(self, rows: DataFrame, batch: Batch, delay: int | None) -> None:
        """Buffer a batch and, if ``delay`` is set, release rows up to its max time minus that."""
        self._apply_last()
        if batch.number <= self._last.last_batch:
            return
        self._parked.append(rows, batch.label)
        batch_df = self._parked.read(batch.label)
        stats = batch_df.agg(F.min(self._time), F.max(self._time), F.count("*"))
        min_ts, max_ts, count = (value or 0 for value in stats.first())
        buffered = self._last.parked | (
            {batch.label: [min_ts, max_ts]} if count else {}
        )
        step = self._last.following(
            buffered, None if delay is None else max_ts - delay * _MICROS_PER_SECOND
        )
        self._advance(replace(step, stream=batch.stream, last_batch=batch.number))

    def drain(self) -> None:
        """Release all buffered rows."""
        self._apply_last()
        for steps_left in range(len(self._last.parked), 0, -1):
            if bounds := [ts for span in self._last.parked.values() for ts in span]:
                watermark = min(bounds) + (max(bounds) - min(bounds)) // steps_left
                self._advance(self._last.following(self._last.parked, watermark))

    def _advance(self, step: _StepState) -> None:
        self._steps.write_json(f"{step.number:010d}.json", asdict(step))
        self._last, self._is_applied = step, False
        self._apply_last()

    def _apply_last(self) -> None:
        step = self._last

        def read_released_rows(label: str) -> DataFrame:
            # Rows with a null timestamp are released with the last rows of their batch.
            in_range = self._time.between(*step.released[label])
            is_last = lit(label not in step.parked)
            return self._parked.read(label).filter(coalesce(in_range, is_last))

        if step.released and not self._is_applied:
            released_df = reduce(
                DataFrame.union, map(read_released_rows, step.released)
            )
            self._apply(released_df, Batch(step.stream, step.number))
        self._is_applied = True


def start_ordered_stream(
    rows: DataFrame,
    time: str,
    handler: BatchHandler,
    checkpoint: str,
    live: bool = False,
    delay: int = 0,
) -> Job:
    """Like ``start_stream``, but ``handler`` receives batches in order of the ``time`` column.

    In ``live`` mode, a row is buffered until another at least ``delay`` seconds newer arrives.
    """
    buffer = _ReorderBuffer(rows, time, handler, checkpoint)

    def buffer_batch(batch_df: DataFrame, batch: Batch) -> None:
        buffer.take(batch_df, batch, delay if live else None)

    query = start_stream(rows, buffer_batch, checkpoint, live)
    return Job(query) if live else Job(query, at_end=buffer.drain)
