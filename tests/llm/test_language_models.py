"""Tests for PPM and unigram scores against per-byte and per-word reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from galeworks.llm import ppm, tallies
from galeworks.llm.ppm import score_with_ppm, train_ppm
from galeworks.llm.queries import language_model_scores
from galeworks.llm.unigram import compute_unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, values

TRAINING_TEXTS = [
    *(" ".join(generate_words(n, 40)) for n in range(8)),
    "abracadabra",
    "abracadabra",
    None,
    "É",
]
TEXTS_TO_SCORE = [
    *EDGE_CASE_TEXTS,
    *TRAINING_TEXTS,
    "abracadabrx Kalo",
    " ".join(generate_words(99, 3_000)),
]


def get_context_symbol_pairs(text, order):
    padded = b"\xfe" * order + (text or "").encode() + b"\xff"
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, byte in get_context_symbol_pairs(text, order):
                for start in range(order + 1):
                    self.trie[context[start:]][byte] += 1

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                b: n for b, n in self.trie[context[start:]].items() if b not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_prob / (255 - len(excluded))

    def score(self, text):
        return sum(
            math.log10(self.probability(*pair))
            for pair in get_context_symbol_pairs(text, self.order)
        )


def reference_unigram_score(training_texts, text):
    counts = Counter(
        token
        for training_text in training_texts
        for token in [*split_words(lowercase_ascii(training_text)), None]
    )
    tokens = [*split_words(lowercase_ascii(text)), None]
    total = counts.total()
    score = sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens
    )
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        total,
        pytest.approx(score),
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(TRAINING_TEXTS, 3)
    for context in (b"abr", b"xka", b"zzz"):
        probabilities = (
            model.probability(context, byte) for byte in range(256) if byte != 0xFE
        )
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast"), [(2, 0), (4, 100), (5, 10**6)])
def test_ppm_scores_are_independent_of_batching_and_broadcast_limit(
    spark, monkeypatch, order, broadcast
):
    monkeypatch.setattr(ppm, "_BYTES_AT_ONCE", 1_000)
    monkeypatch.setattr(tallies, "_KEYS_HELD", 200)
    model = train_ppm(documents(spark, *TRAINING_TEXTS), order)
    docs = with_conflicting_columns(documents(spark, *TEXTS_TO_SCORE), "score")
    scores = [
        row["score"]
        for row in records(score_with_ppm(docs, model, broadcast), "doc_id")
    ]
    assert scores == pytest.approx(
        [*map(ReferencePpm(TRAINING_TEXTS, order).score, TEXTS_TO_SCORE)]
    )


def test_unigram_scores_match_reference_with_small_broadcast_limit(spark):
    scores_df = compute_unigram_scores(
        documents(spark, *TEXTS_TO_SCORE), documents(spark, *TRAINING_TEXTS), 0.1, 20
    )
    assert [row[1:] for row in values(scores_df, "*")] == [
        reference_unigram_score(TRAINING_TEXTS, t) for t in TEXTS_TO_SCORE
    ]


def test_empty_training_set_gives_uniform_distribution(spark):
    docs = documents(spark, "ab")
    empty_docs = documents(spark)
    model = train_ppm(empty_docs)
    assert values(score_with_ppm(docs, model), "score") == [
        (pytest.approx(-3 * math.log10(255)),)
    ]
    assert values(compute_unigram_scores(docs, empty_docs), "*") == [(0, 2, 0, 0, 0.0)]


def test_query_holds_out_ten_percent_and_preserves_duplicate_and_null_ids(
    spark, tmp_path
):
    rows = [
        {"doc_id": n, "text": " ".join(generate_words(n, 9)).title()} for n in range(30)
    ]
    rows += [rows[1], {"doc_id": 2, "text": "other"}, {"doc_id": None, "text": None}]
    documents(spark, *rows).write.parquet(str(tmp_path / "documents.parquet"))

    def is_held_out(row):
        return row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0

    training_texts = [
        lowercase_ascii(row["text"]) for row in rows if not is_held_out(row)
    ]
    assert len(training_texts) < len(rows)
    model = ReferencePpm(training_texts, 4)
    actual = values(
        language_model_scores(spark, str(tmp_path)).drop("bits_per_byte"), "*"
    )
    assert len(actual) == len(rows)
    for row in rows:
        score = pytest.approx(model.score(lowercase_ascii(row["text"])))
        assert (
            row["doc_id"],
            is_held_out(row),
            *reference_unigram_score(training_texts, row["text"]),
            score,
        ) in actual
