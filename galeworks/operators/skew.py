"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when

from galeworks.operators.rows import unique_column_name

# A group with fewer rows is never worth splitting.
MIN_HOT_ROWS = 2_000
# Together these cap the number of bucket counts collected to the driver, regardless of data size.
MAX_SPLITS = 8_192
_BUCKETS_PER_SPLIT = 32
_MIN_SPLITS = 16


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _bucket(keys: Sequence[str], num_splits: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {num_splits * _BUCKETS_PER_SPLIT})"


@dataclass(frozen=True)
class HotKeys:
    """Keys whose rows exceed one split when the data is divided into ``pieces`` equal splits.

    Keys are counted in hash buckets, so the few small keys that share a bucket with a hot one are
    treated as hot too. This only affects partitioning, never the results.
    """

    keys: Sequence[str]
    pieces: int
    piece_rows: float
    bucket_rows: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns. A split is half a shuffle partition."""
        num_splits = min(
            max(2 * _shuffle_partitions(rows.sparkSession), _MIN_SPLITS), MAX_SPLITS
        )
        bucket_counts = dict(
            rows.groupBy(expr(_bucket(keys, num_splits))).count().collect()
        )
        rows_per_split = max(sum(bucket_counts.values()) / num_splits, MIN_HOT_ROWS)
        hot_buckets = {
            bucket: count
            for bucket, count in bucket_counts.items()
            if count > rows_per_split
        }
        return cls(keys, num_splits, rows_per_split, hot_buckets)

    @property
    def row_count(self) -> int:
        """The total row count of all hot keys, or 0 if there are none."""
        return sum(self.bucket_rows.values())

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        buckets = ", ".join(map(str, self.bucket_rows))
        return expr(f"{_bucket(self.keys, self.pieces)} IN ({buckets})")

    def pieces_of_key(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{bucket}L, {math.ceil(count / self.piece_rows)}"
            for bucket, count in self.bucket_rows.items()
        )
        num_splits = expr(f"map({map_entries})[{_bucket(self.keys, self.pieces)}]")
        return when(self.holds_row(), num_splits).otherwise(1)


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: HotKeys,
    salt_by: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate their ``other_df`` rows for every salt."""
    num_splits = hot_keys.pieces_of_key()
    return (
        skewed_df.withColumn(salt_column, pmod(F.hash(salt_by), num_splits)),
        other_df.withColumn(salt_column, explode(sequence(lit(0), num_splits - 1))),
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, salting each hot key of ``rows`` across several tasks.

    ``salt_by`` is a column of ``rows`` with high cardinality per key. Only the ``lookup_df`` rows
    of hot keys are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys.row_count:
        return rows.join(lookup_df, list(keys), how)
    salt_column = unique_column_name(rows, "_salt")
    rows, lookup_df = _salt_join_sides(rows, lookup_df, hot_keys, salt_by, salt_column)
    return rows.join(lookup_df, [*keys, salt_column], how).drop(salt_column)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: tuple[str, str],
    left_source_df: DataFrame | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join that handles skew on either or both sides.

    ``salt_by`` names a column of each side with high cardinality per key. ``left_source_df`` is a
    cheaper upstream version of ``left`` used to detect its hot keys. Pass ``right_hot_keys`` to
    avoid recomputing them when the same right side is joined repeatedly.
    """
    left_hot_keys = HotKeys.of(left if left_source_df is None else left_source_df, keys)
    right_hot_keys = right_hot_keys or HotKeys.of(right, keys)
    salt_columns = []
    if left_hot_keys.row_count:
        salt_columns.append("_left_salt")
        left, right = _salt_join_sides(
            left, right, left_hot_keys, salt_by[0], salt_columns[-1]
        )
    if right_hot_keys.row_count:
        salt_columns.append("_right_salt")
        right, left = _salt_join_sides(
            right, left, right_hot_keys, salt_by[1], salt_columns[-1]
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)
