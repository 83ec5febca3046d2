"""Tests for token counts against the SentencePiece library."""

import os
import random

import pytest
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor

from galeworks.llm.token_counts import count_merges, count_tokens, load_sentencepiece
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import values

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
FRAGMENTS = [
    *"aeinst  \n\r\t▁;)é梦𓀀😀7",
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    " " * 9,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_sentencepiece(MODEL_PATH)


def test_token_counts_match_sentencepiece(spark, vocabulary):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * count + "a" * (count % 3) for count in range(70)),
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3_000)),
        "".join(generate_words(0, 20_000)),
        "a" * 100_001,
    ]
    tokenizer = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = [(n, len(tokenizer.encode(text or ""))) for n, text in enumerate(texts)]
    counts_df = count_tokens(documents(spark, *texts), vocabulary)
    assert values(counts_df, "doc_id", "n_tokens") == expected


def test_bpe_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert count_merges("abc", {"ab": 2, "bc": 1, "abc": 3}) == 2
    assert count_merges("abcd", {"ab": 2, "bc": 1, "cd": 2}) == 1
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("a", {}) == 0


def test_handles_duplicates_and_invalid_utf8_and_preserves_other_columns(
    spark, vocabulary
):
    row = {"doc_id": None, "text": "the"}
    docs = with_conflicting_columns(documents(spark, row, row), "n_tokens")
    assert (
        values(count_tokens(docs, vocabulary), "n_tokens", "key") == [(1, "mine")] * 2
    )
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
    # A deliberately invalid UTF-8 byte.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("FF")).cast("string").alias("text")
    )
    n_replacement_tokens = len(
        SentencePieceProcessor(model_file=MODEL_PATH).encode("�")
    )
    assert values(count_tokens(invalid_utf8_df, vocabulary), "n_tokens") == [
        (n_replacement_tokens,)
    ]
