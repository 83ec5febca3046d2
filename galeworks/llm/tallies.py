"""Count keys extracted from text, such as words or n-grams, and sum per-key values by document.

Neither step limits key cardinality. For the sums, the most frequent keys are broadcast and only
the rare ones are joined, which cuts shuffle volume and avoids skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2, monotonically_increasing_id
from pyspark.sql.types import StructType

from galeworks.llm.batches import find_group_starts, to_list_array, runs
from galeworks.llm.columns import sanitize_text
from galeworks.llm.frames import stored
from galeworks.operators.skew import salted_join

# Yields the 64-bit keys of a batch of texts in chunks, as (per-text offsets, keys) pairs.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

_KEYS_HELD = 1 << 20


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    starts = find_group_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def count_keys(docs: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` and its total count ``n``, materialised to shared storage."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in runs(batches):
            for _, chunk_keys in keys(batch["text"]):
                buffer.append(np.unique(chunk_keys, return_counts=True))
                if sum(len(counts) for _, counts in buffer) > _KEYS_HELD:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0][0]) > _KEYS_HELD // 2:
                        yield pa.record_batch([*buffer.pop()], ["key", "n"])
        if buffer:
            yield pa.record_batch([*_merge_counts(buffer)], ["key", "n"])

    partial = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    return stored(partial.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")


def sum_values_by_doc(
    docs: DataFrame,
    keys: KeyExtractor,
    frequent_keys: DataFrame,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``n_keys`` and each value column summed over the keys in each row's text.

    ``lookup_values`` takes a DataFrame with a ``key`` column and returns distinct keys followed by
    their numeric values, covering at least every input key that has values. ``frequent_keys`` is a
    bounded DataFrame of the keys whose values are broadcast; the choice does not affect the result.
    """
    lookup = (
        lookup_values(frequent_keys)
        .join(frequent_keys, "key", "left_semi")
        .toArrow()
        .combine_chunks()
    )
    value_cols = lookup.column_names[1:]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(broadcast_lookup.value["key"].to_numpy())
        values = [
            np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        ]
        for batch in runs(batches):
            key_counts = np.zeros(len(batch), np.int64)
            rare_offsets = np.zeros(len(batch) + 1, np.int64)
            sums = np.zeros((len(value_cols), len(batch)))
            rare_keys = []
            for offsets, chunk_keys in keys(batch["text"]):
                indices = key_index.get_indexer(chunk_keys)
                has_keys = np.diff(offsets) > 0
                for total, value in zip(sums, values):
                    total[has_keys] += np.add.reduceat(
                        value[indices], offsets[:-1][has_keys]
                    )
                rare_positions = (indices < 0).nonzero()[0]
                key_counts += np.diff(offsets)
                rare_offsets += np.searchsorted(rare_positions, offsets)
                rare_keys.append(chunk_keys[rare_positions])
            columns = [
                batch["doc_id"],
                key_counts,
                to_list_array(np.concatenate(rare_keys), rare_offsets),
                *sums,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_keys", "rare", *value_cols])

    extra_fields = [
        "n_keys bigint",
        "rare array<bigint>",
        *(f"{name} double" for name in value_cols),
    ]
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(", ".join(extra_fields))]
    )
    partial = texts.mapInArrow(sum_frequent, schema)
    partial = stored(
        partial.withColumn("row", monotonically_increasing_id()), "partial-sums"
    )

    occurrences = partial.select("row", explode("rare").alias("key"))
    rare_values = salted_join(occurrences, lookup_values(occurrences), ["key"], "row")
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = (f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_cols)
    return partial.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "n_keys", *totals
    )


def get_most_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return the top keys, using the lowest power-of-two count cutoff that fits ``max_keys``."""
    log2_bucket = floor(log2("n"))
    total = 0
    for bucket, num_keys in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        total += num_keys
        if total > max_keys:
            return counts.where(log2_bucket > bucket).select("key")
    return counts.select("key")
