"""Kafka and file-backed message topics. Both use :data:`galeworks.schemas.MESSAGE_SCHEMA`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from galeworks.schemas import MESSAGE_SCHEMA, record
from galeworks.sources.batches import BatchFolder
from galeworks.sources.datasets import DEFAULT_LIMIT, BatchLimit

# Topic names that consumers subscribe to.
OBSERVATION_TOPIC = "weather-data"
ALERT_TOPIC = "weather-alerts"
CHANGELOG_TOPIC = "weather-alerts-changelog"

# Alert texts are long and repeat in every poll, so gzip's better ratio is worth its slower speed.
_COMPRESSION = {ALERT_TOPIC: "gzip"}
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """The interface that jobs use to read and publish messages."""

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    def stream(self, limit: BatchLimit = DEFAULT_LIMIT) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def arrange(
        self, df: DataFrame, key: str, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Partition and sort ``df`` so that its messages follow ``order_by`` within each key."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch with columns ``msg_key``, ``msg_value`` and ``arrival_ts``."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch label.

    ``headers`` declares extra columns that are stored with each message when present.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        headers: StructType | None = None,
    ) -> None:
        self.name = name
        self._batches = BatchFolder(
            spark,
            f"{parent}/{name}",
            record(MESSAGE_SCHEMA, headers or record()),
            counter="msg_offset",
            compression=_COMPRESSION.get(name, "snappy"),
            counted_per="msg_partition",
        )

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""
        return self._batches.read()

    def stream(self, limit: BatchLimit = DEFAULT_LIMIT) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return self._batches.stream(limit)

    def arrange(
        self, df: DataFrame, key: str, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Sort globally so partition and offset follow ``order_by`` and hot keys can span tasks."""
        return df.orderBy(*order_by)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch. Each Spark partition maps to a topic partition."""
        records = messages.withColumns(
            {
                "topic": lit(self.name),
                "msg_partition": spark_partition_id().cast("long"),
                "msg_offset": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
        output_cols = (
            name for name in self._batches.schema.names if name in records.columns
        )
        self._batches.append(records.select(*output_cols), label)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: a batch replayed after a restart is sent again. ``client_config``
    holds Kafka client settings, such as ``acks``, ``retries``, ``group.id`` or ``sasl.mechanism``.
    ``headers`` declares extra columns that are sent as record headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        client_config: Mapping[str, str] | None = None,
        headers: StructType | None = None,
    ) -> None:
        self.name = name
        self._spark = spark
        self._headers = headers or record()
        settings = {"bootstrap.servers": bootstrap_servers, **(client_config or {})}
        self.options = {
            f"kafka.{setting}": value for setting, value in settings.items()
        }
        self._source = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split the offset ranges so that a topic with few partitions is parsed on all cores.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "includeHeaders": str(bool(headers)).lower(),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        records = self._spark.read.load(format="kafka", **self._source)
        return from_kafka_records(records, self._headers)

    def stream(self, limit: BatchLimit = DEFAULT_LIMIT) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        records = self._spark.readStream.load(
            format="kafka", **self._source, **limit.for_kafka()
        )
        return from_kafka_records(records, self._headers)

    def arrange(
        self, df: DataFrame, key: str, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Repartition by key and sort each partition, as Kafka only orders records per producer."""
        return df.repartition(key).sortWithinPartitions(*order_by)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch, with its label as a header so that consumers can detect duplicates."""
        options = {
            "kafka.compression.type": _COMPRESSION.get(self.name, "none"),
            **self.options,
        }
        records = to_kafka_records(messages, label, self._headers.names)
        records.write.save(format="kafka", mode="append", topic=self.name, **options)


def from_kafka_records(
    records: DataFrame, headers: StructType | None = None
) -> DataFrame:
    """Convert Kafka source records to messages, extracting the declared ``headers`` as columns."""
    header_exprs = (
        f"try_cast(string(get(filter(headers, h -> h.key = '{field.name}'), 0).value) "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for field in headers or ()
    )
    return records.selectExpr(
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
        "topic",
        "CAST(partition AS BIGINT) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS arrival_ts",
        *header_exprs,
    )


def to_kafka_records(
    messages: DataFrame, label: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Convert messages to records for the Kafka sink, which sets the arrival timestamp itself."""
    header_cols = {
        name: col(name).cast("string") for name in headers if name in messages.columns
    }
    header_structs = (
        struct(lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in {"batch": lit(label), **header_cols}.items()
    )
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*header_structs).alias("headers"),
    )
