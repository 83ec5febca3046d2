"""Tests for language identification on held-out texts in synthetic languages."""

from dataclasses import replace

import numpy as np
import pytest

from galeworks.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import records, values

COMMON_SYLLABLES = ("an", "el", "is", "or", "te", "ra")
SYLLABLES = {
    "aa": (*COMMON_SYLLABLES, "kø", "vik"),
    "bb": (*COMMON_SYLLABLES, "ção", "lho"),
    "cc": (*COMMON_SYLLABLES, "жи"),
}
SETTINGS = LanguageSettings(bucket_bits=12, examples_per_language=150, shards=2)


def generate_samples(first_seed, counts):
    return [
        {
            "lang": lang,
            "text": " ".join(generate_words(f"{lang}{n}", 1 + n % 25, SYLLABLES[lang])),
        }
        for lang, count in zip(SYLLABLES, counts)
        for n in range(first_seed, first_seed + count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        {"lang": None, "text": "kø"},
        {"lang": "aa"},
        {"lang": "dd", "text": "12 34"},
    ]
    return with_conflicting_columns(
        documents(spark, *generate_samples(0, (900, 200, 100)) * 2, *invalid_rows),
        "draw",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, SETTINGS)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    held_out = generate_samples(5_000, (200, 200, 200))
    unlabelled_docs = documents(spark, *(row["text"].upper() for row in held_out))
    predictions = records(identify_languages(unlabelled_docs, model), "doc_id")
    accuracy = np.mean(
        [
            row["lang_pred"] == expected["lang"]
            for row, expected in zip(predictions, held_out)
        ]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert accuracy > 0.95
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_l1_penalty_produces_sparse_weights(training, model):
    sparse_model = fit_language_model(training, replace(SETTINGS, l1=0.3, passes=1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = " ".join(
        generate_words(0, 300, SYLLABLES["aa"][:6])
        + generate_words(0, 100_000, SYLLABLES["bb"])
    )
    docs = documents(spark, None, "", "12 ½ _ 😀", {"doc_id": None, "text": long_text})
    predictions_df = identify_languages(
        with_conflicting_columns(docs.union(docs), "score"), model
    )
    assert values(predictions_df, "doc_id", "lang_pred")[:2] == [(None, "bb")] * 2
    assert values(predictions_df.dropna(), "lang_pred", "score") == [("und", 0.0)] * 6


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_model_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, {"lang": lang, "text": "kø"})
    model = fit_language_model(docs, replace(SETTINGS, passes=1))
    assert values(identify_languages(docs, model), "lang_pred", "score") == [expected]
