"""Tables with upserts on plain Parquet, for installations without a table format that has MERGE.

Existing files are immutable. Each write adds a layer (a directory of changed rows), followed by a
small commit file that lists the active layers. Write cost is therefore proportional to the rows
written, and a failed write leaves the table unchanged. Layers are merged on read, taking each key
from the latest layer that contains it.

Large layers are hash-bucketed by key, so looking up a few keys scans only a few buckets regardless
of table size.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from galeworks.functions.times import DAY, time_bucket, utc_day
from galeworks.operators.ranking import latest
from galeworks.schemas import BOOLEAN, STRING, TIMESTAMP, record
from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.files import Folder
from galeworks.sources.specs import TableSpec

# A row with this column set to true is a tombstone for its key. Tombstones are hidden from readers
# but retained, so that jobs can still detect stale writes that arrive late.
DELETED_COLUMN = "is_deleted"
NOT_DELETED_FILTER = f"{DELETED_COLUMN} IS NOT TRUE"

MAX_LAYERS = 16
BUCKET_BYTES = 32 << 20
# Limits the number of bucket IDs that a lookup collects to the driver.
MAX_BUCKETS = 1 << 16


class Mirror(Protocol):
    """A copy of a table that external clients read and may also write to."""

    def create(self) -> Mirror:
        """Create the mirror if it does not exist."""

    def read(self) -> DataFrame:
        """Return all rows in the mirror."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``."""

    def delete(self, rows: DataFrame) -> None:
        """Delete the rows whose keys appear in ``rows``."""


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    layer_bytes: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


def _commit_name(version: int) -> str:
    return f"commits/{version:010d}.json"


def _bucket_count_for_size(size: int) -> int:
    """Return the power-of-two count giving buckets of one to two times :data:`BUCKET_BYTES`."""
    return min(1 << (size // (2 * BUCKET_BYTES)).bit_length(), MAX_BUCKETS)


def _parse_bucket_count(layer: str) -> int:
    return int(layer.rpartition("-")[2])


class ParquetTable:
    """A table defined by ``spec`` and stored under ``parent``. Supports one writer at a time.

    If ``mirror`` is given, each write is replicated to it before being committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        spec: TableSpec,
        mirror: DatabaseTable | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.mirror = mirror
        self._folder = Folder(spark, f"{parent}/{spec.name}")
        self._stored = record(
            spec.schema, spec.bookkeeping, **{DELETED_COLUMN: BOOLEAN}
        )
        self._known = _Commit()
        self._dated = (
            bool(spec.arranged_by)
            and spec.schema[spec.arranged_by].dataType == TIMESTAMP
        )
        self._hashed = bool(spec.keys) and not spec.arranged_by

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist."""
        return self._current().version

    def is_blank(self) -> bool:
        """Return whether the table has no data layers, in which case lookups can be skipped."""
        return not self._current().layer_bytes

    def has_stream(self, stream: str) -> bool:
        """Return whether any batch from ``stream`` has been committed."""
        return stream in self._current().last_batches

    def has_batches(self) -> bool:
        """Return whether any job has committed a batch, so rows may have bookkeeping values."""
        return bool(self._current().last_batches)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._current().last_batches.get(batch.stream, -1) >= batch.number

    def next_run(self, job: str) -> Batch:
        """Return the next run ID for a batch ``job``, shared only by retries of the same commit."""
        return Batch(job, self.version + 1)

    def create(self, rows: DataFrame | None = None) -> ParquetTable:
        """Create the table from ``rows`` if given, otherwise from its mirror, otherwise empty.

        An existing table is left unchanged.
        """
        if self.mirror:
            self.mirror.create()
        if self.version == 0:
            if rows is not None:
                self.upsert(rows)
            elif self.mirror:
                self.upsert(self.mirror.read(), mirrored=False)
            else:
                self._commit(_Commit(version=1))
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        merged_df = self._reconciled(list(self._current().layer_bytes))
        return merged_df.filter(NOT_DELETED_FILTER).selectExpr(*self.spec.schema.names)

    def last_written(self) -> DataFrame:
        """Return the rows written by the most recent upsert, excluding tombstones."""
        last_layer_df = self._scan(list(self._current().layer_bytes)[-1:])
        return last_layer_df.filter(NOT_DELETED_FILTER).selectExpr(
            *self.spec.schema.names
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Return all stored rows within the ``spec.arranged_by`` range spanned by ``rows``."""
        return self._around(rows).selectExpr(*self.spec.schema.names)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Look up the latest rows for ``keys``, including tombstones and bookkeeping columns.

        ``keys`` may contain all or a subset of the key columns. Only matches are deduplicated.
        """
        matched_df = self._candidates(keys).join(keys, keys.columns, "left_semi")
        return latest(matched_df, self.spec.keys, ["layer"]).selectExpr(
            *self._stored.names
        )

    def with_bookkeeping(self, rows: DataFrame) -> DataFrame:
        """Join the stored bookkeeping columns onto ``rows`` so that an upsert preserves them."""
        if not self.has_batches():
            return rows
        keys = list(self.spec.keys)
        stored_df = self.matching(rows.select(*keys)).select(
            *keys, *self.spec.bookkeeping.names
        )
        return rows.join(stored_df, keys, "left")

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, mirrored: bool = True
    ) -> None:
        """Insert, replace or delete whole rows, at most one per key. Idempotent per ``batch``.

        Pass ``mirrored=False`` for rows read from the mirror, as it may have newer data by now.
        """
        if batch and self.has_applied(batch):
            return
        current = self._current()
        layer = self._write_layer(rows, current.version + 1)
        if self.mirror and mirrored:
            layer_df = self._scan(list(layer))
            self.mirror.upsert(
                layer_df.filter(NOT_DELETED_FILTER).select(*self.spec.schema.names)
            )
            if DELETED_COLUMN in rows.columns:
                self.mirror.delete(layer_df.filter(DELETED_COLUMN))
        last_batches = current.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        self._commit(
            _Commit(current.version + 1, self._compacted(current) | layer, last_batches)
        )

    def delete(self, rows: DataFrame) -> None:
        """Delete the rows whose keys appear in ``rows``."""
        if not rows.isEmpty():
            self.upsert(
                rows.select(*self.spec.keys).withColumn(DELETED_COLUMN, lit(True))
            )

    def reject(self, rows: DataFrame, label: str) -> None:
        """Append rows that failed validation to the ``rejects`` directory, once per label."""
        rejects = BatchFolder(self.spark, self.rejects_path, rows.schema)
        if not rows.isEmpty():
            rejects.append(rows, label)

    @property
    def rejects_path(self) -> str:
        """The root directory for rejected rows."""
        return self._folder / "rejects"

    def obsolete_paths(self) -> list[str]:
        """Return the paths of layers replaced by compaction or orphaned by a failed write.

        The table never deletes files. These are safe to remove once no write or older read runs.
        """
        active_layers = self._current().layer_bytes
        names = self._folder.names("data")
        return [
            self._folder / f"data/{name}" for name in names if name not in active_layers
        ]

    def _current(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so no directory listing is needed."""
        version, step = self._known.version, 1
        while step:
            if self._folder.holds(_commit_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._known.version:
            self._known = _Commit(**self._folder.read_json(_commit_name(version)))
        return self._known

    def _commit(self, commit: _Commit) -> None:
        self._folder.write_json(_commit_name(commit.version), asdict(commit))
        self._known = commit

    def _bucket(self, buckets: int) -> Column:
        """Return the key's bucket ID, offset by ``buckets`` to be unique across bucket counts."""
        return pmod(xxhash64(self.spec.keys[0]), lit(buckets)).cast("int") + buckets

    def _write_layer(
        self, rows: DataFrame, version: int, size: int = 0
    ) -> dict[str, int]:
        """Write a layer of estimated ``size`` bytes, rewriting it in buckets if it proves large."""
        num_buckets = _bucket_count_for_size(size) if self._hashed else 1
        name = f"layer=v{version:010d}-{uuid.uuid4().hex}-{num_buckets}"
        path = self._folder / f"data/{name}"
        rows = rows.selectExpr(
            *(column for column in self._stored.names if column in rows.columns)
        )
        if self._dated:
            dated_df = rows.withColumn("day", utc_day(self.spec.arranged_by))
            dated_df.hint("rebalance", "day").write.parquet(path, partitionBy="day")
        elif num_buckets > 1:
            bucketed_df = rows.withColumn("bucket", self._bucket(num_buckets))
            bucketed_df.hint("rebalance", "bucket").write.parquet(
                path, partitionBy="bucket"
            )
        else:
            rows.write.parquet(f"{path}/bucket=1")
        size = self._folder.size(f"data/{name}")
        if self._hashed and num_buckets == 1 < _bucket_count_for_size(size):
            return self._write_layer(self._scan([name]), version, size)
        return {name: size}

    def _scan(self, layers: list[str]) -> DataFrame:
        schema = record(self._stored, layer=STRING)
        schema = (
            schema.add("day", "date")
            if self._dated
            else schema.add("bucket", "integer")
        )
        reader = self.spark.read.schema(schema)
        if not layers:
            return reader.parquet()
        paths = (self._folder / f"data/{name}" for name in layers)
        return reader.option("basePath", self._folder / "data").parquet(*paths)

    def _candidates(self, keys: DataFrame) -> DataFrame:
        """Scan the active layers, pruned to the buckets or range that may contain ``keys``."""
        bucket_counts = {
            _parse_bucket_count(layer) for layer in self._current().layer_bytes
        }
        if bucket_counts <= {1} or self.spec.keys[0] not in keys.columns:
            return self._around(keys)
        key_buckets = keys.select(self._bucket(max(bucket_counts))).distinct().collect()
        bucket_ids = {1} | {
            n + bucket % n for (bucket,) in key_buckets for n in bucket_counts
        }
        return self._around(keys).filter(
            f"bucket IN ({', '.join(map(str, bucket_ids))})"
        )

    def _around(self, rows: DataFrame) -> DataFrame:
        layers = list(self._current().layer_bytes)
        stored_df = self._scan(layers)
        column = self.spec.arranged_by
        if not layers or column not in rows.columns:
            return stored_df
        lookup_col = time_bucket(column, DAY) if self._dated else col(column)
        stored_col = unix_date("day") if self._dated else col(column)
        return stored_df.filter(
            stored_col.between(*rows.agg(F.min(lookup_col), F.max(lookup_col)).first())
        )

    def _reconciled(self, layers: list[str]) -> DataFrame:
        """Return the latest row per key. The base layer, usually largest, is only anti-joined."""
        keys = list(self.spec.keys)
        if len(layers) < 2 or not keys:
            return self._scan(layers)
        changes_df = self._scan(layers[1:])
        unchanged_df = self._scan(layers[:1]).join(
            changes_df.select(*keys), keys, "left_anti"
        )
        if len(layers) > 2:
            changes_df = latest(changes_df, keys, ["layer"])
        return unchanged_df.unionByName(changes_df)

    def _compacted(self, commit: _Commit) -> dict[str, int]:
        """Return the commit's layers, compacted if adding one would exceed :data:`MAX_LAYERS`.

        Merges the newest layers, stopping at one that is more than twice their combined size.
        """
        names = list(commit.layer_bytes)
        sizes = list(commit.layer_bytes.values())
        if len(names) < MAX_LAYERS:
            return commit.layer_bytes
        start = len(names) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._reconciled(names[start:]).hint("rebalance")
        compacted_layer = self._write_layer(
            merged_df, commit.version, sum(sizes[start:])
        )
        return dict(zip(names[:start], sizes)) | compacted_layer
