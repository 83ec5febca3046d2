"""Dataset I/O. Each dataset is a ``<name>.parquet`` file or folder in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from galeworks import schemas
from galeworks.sources.files import Folder

DATASETS = {
    "locations": schemas.LOCATION_SCHEMA,
    "station_responses": schemas.STATION_RESPONSE_SCHEMA,
    "alert_responses": schemas.ALERT_RESPONSE_SCHEMA,
    "observations": schemas.ARCHIVED_OBSERVATION_SCHEMA,
    "alert_records": schemas.ARCHIVED_ALERT_SCHEMA,
    "observation_messages": schemas.MESSAGE_SCHEMA,
    "alert_messages": schemas.MESSAGE_SCHEMA,
    "changelog_messages": schemas.MESSAGE_SCHEMA,
    "stored_averages": schemas.WINDOW_AVERAGE_SCHEMA,
    "stored_alerts": schemas.STORED_ALERT_SCHEMA,
    "alert_snapshot": schemas.ALERT_SNAPSHOT_SCHEMA,
    "alert_binlog": schemas.LOG_ENTRY_SCHEMA,
}

# City lists are short and hand-written, so fail fast on malformed rows rather than drop a city.
_LOCATION_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
LOCATION_FORMATS = tuple(_LOCATION_OPTIONS)

# By default Spark skips files over a week older than the newest, such as a restored backlog.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class BatchLimit:
    """Input limits per micro-batch. Any remaining backlog is processed in later batches.

    File sources are limited by ``files`` if set, otherwise by ``size`` in bytes; a batch has at
    least one file. Kafka sources are limited by ``messages``.
    """

    size: int | None = 16 << 30
    files: int | None = None
    messages: int | None = 50_000_000

    def for_files(self) -> dict[str, int]:
        """Return the rate limit options for a file source."""
        if self.files:
            return {"maxFilesPerTrigger": self.files}
        return {"maxBytesPerTrigger": self.size} if self.size else {}

    def for_kafka(self) -> dict[str, int]:
        """Return the rate limit options for a Kafka source."""
        return {"maxOffsetsPerTrigger": self.messages} if self.messages else {}


DEFAULT_LIMIT = BatchLimit()
NO_LIMIT = BatchLimit(size=None, messages=None)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or recursively read a folder of Parquet files."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    limit: BatchLimit = DEFAULT_LIMIT,
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first, including files that arrive later."""
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    if folder.holds_file(name):
        # The file source accepts a folder or a glob pattern, but not a single file path.
        path = folder / f"{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.options(maxFileAge=_MAX_FILE_AGE, **limit.for_files()).parquet(path)


def materialize_parquet(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_cols))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_cols else materialized_df


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`DATASETS` with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, name), DATASETS[name])


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several of :data:`DATASETS`, in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, limit: BatchLimit = DEFAULT_LIMIT
) -> DataFrame:
    """Read one of :data:`DATASETS` as a stream."""
    return stream_parquet(spark, dataset_path(data_dir, name), DATASETS[name], limit)


def read_locations(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a user's ``city_key``, ``lat`` and ``lon`` list from CSV with a header, JSON or Parquet."""
    if file_format not in _LOCATION_OPTIONS:
        raise ValueError(
            f"a city list is one of {LOCATION_FORMATS}, not {file_format!r}"
        )
    options = _LOCATION_OPTIONS[file_format]
    return spark.read.load(path, file_format, schemas.LOCATION_SCHEMA, **options)
