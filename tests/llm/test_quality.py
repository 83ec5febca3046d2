"""Tests for quality statistics against reference counts, and for filtering corrupted texts."""

import random
from collections import Counter

from galeworks.llm.quality import (
    QualityModel,
    QualityRules,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, values

NEUTRAL_MODEL = QualityModel((0,))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(7)
    fragments = ["a ", "A ", "b\n", "#<b> ", "\n", " \n", "\r\n", "😀|"]
    half_repeated = [f"w{n}" for n in (*range(45), *range(15))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)),
        *("a " * count for count in (1, 2, 3, 4, 5, 200_000)),
        " ".join(half_repeated),
        " ".join([*half_repeated, "w15"]),
        " ".join(generate_words(0, 100_000)),
    ]
    quality_df = evaluate_quality(documents(spark, *texts), NEUTRAL_MODEL)
    assert values(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *counted(t)) for n, t in enumerate(texts)
    ]
    assert quality_df.filter("kept = base_failed").count() == 0
    assert not uses_python_udf(quality_df)


def test_filter_separates_unlabelled_clean_and_corrupted_texts(spark):
    clean_texts = [" ".join(generate_words(n, 150)) for n in range(120)]
    # Deliberately corrupted texts.
    corrupted_texts = [
        separator.join(generate_words(-n, 150))
        for n in range(1, 8)
        for separator in ("!! ", "$$$ ", " | ")
    ]
    docs = with_conflicting_columns(
        documents(spark, *clean_texts, *corrupted_texts, None), "kept", "score"
    )
    model = fit_quality_model(docs, docs.filter("doc_id < 60"), buckets=512)
    assert values(evaluate_quality(docs, model).filter("kept"), "doc_id") == [
        (n,) for n in range(120)
    ]
    duplicated_docs = docs.union(docs)
    filtered_rows = records(drop_low_quality(duplicated_docs, model), "doc_id")
    assert filtered_rows == records(duplicated_docs.filter("doc_id < 120"), "doc_id")


def test_empty_trusted_set_gives_neutral_score(spark):
    docs = documents(spark, {"doc_id": None, "text": " ".join(generate_words(0, 60))})
    model = fit_quality_model(docs, docs.limit(0), buckets=64)
    assert model == fit_quality_model(docs.limit(0), docs.limit(0), buckets=64)
    quality_df = evaluate_quality(docs, model, QualityRules(min_score=0.0))
    assert values(quality_df, "score", "kept") == [(0.0, True)]
