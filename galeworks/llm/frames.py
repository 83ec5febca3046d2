"""Helpers for materializing intermediate tables and joining them back to wide DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, spark_partition_id, struct

from galeworks.operators.ordered import SUM, SlicedWindow, running_aggregate
from galeworks.operators.rows import unique_column_name
from galeworks.operators.skew import salted_join
from galeworks.session import scratch, new_scratch_path
from galeworks.sources.datasets import materialize_parquet
from galeworks.sources.files import Folder

# Maximum size of a broadcast table, measured without compression or dictionary encoding.
BROADCAST_BYTES = 16 << 20
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize ``rows`` to shared scratch storage so they survive executor loss."""
    return materialize_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables."""
    path = new_scratch_path(spark, purpose)
    with scratch(spark):
        return materialize_parquet(compute(), path)


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``total``, the running sum of ``value`` over ``order_by``, using one task per range."""
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    window = SlicedWindow([], order_by, col("range"))
    return window.scan(
        stored(partitioned, "ranges"), total=running_aggregate(SUM, value)
    ).drop("range")


def _join_as_struct(
    rows: DataFrame, key: Column, table: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``table`` to ``rows`` as a struct column; return the result and that column's name."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "lookup")
    table.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(path)

    key_col, match_col, partition_col = (
        unique_column_name(rows, name) for name in ("_key", "_match", "_task")
    )
    lookup = spark.read.schema(table.schema).parquet(path)
    lookup = lookup.select(lookup[0].alias(key_col), struct("*").alias(match_col))
    keyed = rows.withColumn(key_col, key)
    if Folder(spark, path).size("") <= BROADCAST_BYTES:
        joined = keyed.join(broadcast(lookup), key_col, how)
    else:
        with_partition_id = keyed.withColumn(partition_col, spark_partition_id())
        joined = salted_join(with_partition_id, lookup, [key_col], partition_col, how)
    return joined.drop(key_col, partition_col), match_col


def join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` on ``key`` to the first column of ``table``, adding its remaining columns.

    ``table`` is materialized eagerly to measure its size. A small table is broadcast to avoid
    shuffling ``rows``. A large one uses a shuffle join that salts the hot keys of ``rows``.
    """
    joined, match_col = _join_as_struct(rows, key, table, how)
    return joined.withColumns(
        {name: col(match_col)[name] for name in table.columns[1:]}
    ).drop(match_col)


def anti_join(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in the distinct ``keys``; see :func:`join_lookup`."""
    joined, match_col = _join_as_struct(rows, key, keys, "left")
    return joined.filter(isnull(match_col)).drop(match_col)
