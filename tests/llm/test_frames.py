"""Tests for the DataFrame join and materialization helpers and the array utilities."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, when

from galeworks.llm import frames
from galeworks.llm.batches import runs, hash_words
from galeworks.llm.columns import digest
from galeworks.session import get_shared_folder
from tests.llm.support import with_conflicting_columns
from tests.support import records, values


@pytest.mark.parametrize(
    "limit", [0, frames.BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_salted_and_broadcast_joins_match_and_preserve_other_columns(
    spark, monkeypatch, small_keys_are_hot, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    df = with_conflicting_columns(spark.range(90), "VALUE")
    join_key = when(col("id") > 0, greatest("id", lit(60)))
    lookup_df = spark.range(60, 80).selectExpr("id AS key", "-id AS value")
    joined_rows = records(frames.join_lookup(df, join_key, lookup_df), "id")
    assert [row.pop("value") for row in joined_rows] == [
        -max(n, 60) if 0 < n < 80 else None for n in range(90)
    ]
    assert joined_rows == records(df.drop("VALUE"), "id")
    unmatched_df = frames.anti_join(df, join_key, lookup_df)
    assert records(unmatched_df, "id") == records(df.filter("id = 0 OR id >= 80"), "id")


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.iterdir())
    result_df = frames.materialize_result(
        spark, lambda: frames.stored(spark.range(3), "step"), "result"
    )
    assert [
        path.name.split("-")[0] for path in set(folder.iterdir()) - existing_paths
    ] == ["result"]
    assert values(result_df, "id") == [(0,), (1,), (2,)]


def test_running_total_spans_partitions(spark):
    totals_df = frames.with_running_total(
        spark.range(50).repartition(3), ["id"], col("id")
    )
    assert values(totals_df, "id", "total") == [
        (n, n * (n + 1) // 2) for n in range(50)
    ]


def test_digest_distinguishes_nulls_empty_strings_and_column_order(spark):
    df = spark.sql(
        "VALUES (NULL, 'a'), ('a', NULL), ('a', ''), ('', 'a'), (NULL, NULL)"
    )
    assert df.select(digest("col1", "col2")).distinct().count() == 5


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é ", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts), b" ")
    tokenized_texts = [[word for word in text.split(" ") if word] for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == [*map(len, tokenized_texts)]
    words = [word for tokens in tokenized_texts for word in tokens]
    assert len({*zip(words, hashes)}) == len({*words}) == len({*hashes})


def test_batch_splitting_preserves_all_rows_in_order():
    batch = pa.record_batch({"text": ["", "a" * 9, "b", "", "c" * 3, "d"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in runs([batch.slice(0, 0), batch], 4)
    ]
    assert chunks == [["", "a" * 9], ["b", "", "ccc"], ["d"]]
