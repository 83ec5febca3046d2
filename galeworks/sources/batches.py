"""An append-only Parquet folder with exactly-once batch writes."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit
from pyspark.sql.types import StructType

from galeworks.sources.datasets import (
    DEFAULT_LIMIT,
    BatchLimit,
    read_parquet,
    stream_parquet,
)
from galeworks.sources.files import Folder, staging_name

_STARTS_FILE = "_starts.json"
# Batch numbers are recorded here before commit, so others can detect them without a full listing.
_CLAIMS_DIR = "_claims"


@dataclass(frozen=True)
class Batch:
    """Identifies a stream's micro-batch. A batch replayed after a restart keeps its identity."""

    stream: str
    number: int

    @classmethod
    def parse(cls, label: str) -> Batch:
        """Parse a ``<stream>-<number>`` label."""
        stream, _, number = label.rpartition("-")
        return cls(stream, int(number))

    @property
    def label(self) -> str:
        """The label that identifies this batch in a sink."""
        return f"{self.stream}-{self.number}"


@dataclass(frozen=True)
class _BatchEntry:
    """A batch subfolder's sequence number, starting counter value and label."""

    number: int
    start: int
    label: str

    @classmethod
    def parse(cls, name: str) -> _BatchEntry:
        number, start, label = name.split("_", 2)
        return cls(int(number), int(start), label)

    @property
    def name(self) -> str:
        return f"{self.number:010d}_{self.start}_{self.label}"


class BatchFolder:
    """An append-only store of plain Parquet files, with one subfolder per batch.

    Each batch is written to a hidden staging folder and then renamed, so it appears atomically to
    batch and streaming readers. Concurrent writers are not supported.

    ``counter`` names a position column, such as an offset. Positions start at 0 in each incoming
    batch and are shifted past those of all earlier batches. If ``counted_per`` names a
    low-cardinality column, such as the partition, positions are tracked separately for each value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        counter: str | None = None,
        compression: str = "snappy",
        counted_per: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._counter = counter
        self._counted_per = counted_per
        self._compression = compression
        self._known: dict[str, _BatchEntry] = {}
        self._folder.create()

    def read(self, label: str | None = None) -> DataFrame:
        """Read all batches, or only the one with the given ``label``."""
        subfolder = "" if label is None else self._entries()[label].name
        return read_parquet(self.spark, self._folder / subfolder, self.schema)

    def stream(self, limit: BatchLimit = DEFAULT_LIMIT) -> DataFrame:
        """Read existing and future batches as a stream."""
        return stream_parquet(self.spark, self._folder.path, self.schema, limit)

    def last_label(self) -> str | None:
        """Return the label of the latest batch, or ``None`` if there are no batches."""
        return self._newest().label if self._entries() else None

    def next_position(self) -> int:
        """Return a position greater than every ``counter`` value written so far."""
        if self._counter is None or not self._entries():
            return 0
        latest = self._newest()
        max_position = self.read(latest.label).agg(F.max(self._counter)).first()[0]
        return latest.start if max_position is None else max_position + 1

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` idempotently, skipping the write if a batch with this label exists."""
        if label in self._entries():
            return
        start_positions = self._next_positions() if self._counted_per else {}
        start = 0 if self._counted_per else self.next_position()
        if self._counter:
            df = df.withColumn(self._counter, col(self._counter) + start)
        if start_positions:
            start_map = from_json(
                lit(json.dumps(start_positions)), "map<string, bigint>"
            )
            shift = coalesce(start_map[col(self._counted_per).cast("string")], lit(0))
            df = df.withColumn(self._counter, col(self._counter) + shift)

        entry = _BatchEntry(self._newest().number + 1, start, label)
        staging_dir = staging_name()
        df.write.parquet(self._folder / staging_dir, compression=self._compression)
        if self._counter:
            self._folder.date_in_order(staging_dir)
        if start_positions:
            self._folder.put_json(f"{staging_dir}/{_STARTS_FILE}", start_positions)
        self._folder.create(f"{_CLAIMS_DIR}/{entry.number}")
        self._folder.reveal(staging_dir, entry.name)
        self._known[label] = entry

    def _next_positions(self) -> dict[str, int]:
        """Return the next position per ``counted_per`` value.

        Only the latest batch's rows and its saved start positions are read.
        """
        if not self._entries():
            return {}
        latest = self._newest()
        starts_file = f"{latest.name}/{_STARTS_FILE}"
        start_positions = (
            self._folder.read_json(starts_file)
            if self._folder.holds(starts_file)
            else {}
        )
        max_positions = (
            self.read(latest.label)
            .groupBy(self._counted_per)
            .max(self._counter)
            .collect()
        )
        return start_positions | {
            str(key): position + 1 for key, position in max_positions
        }

    def _newest(self) -> _BatchEntry:
        return next(reversed(self._known.values()), _BatchEntry(0, 0, ""))

    def _entries(self) -> dict[str, _BatchEntry]:
        """Return batches by label, oldest first, cached until another writer adds one."""
        if not self._known or self._folder.holds(
            f"{_CLAIMS_DIR}/{self._newest().number + 1}"
        ):
            self._known = {
                entry.label: entry
                for entry in map(_BatchEntry.parse, self._folder.names())
            }
        return self._known
