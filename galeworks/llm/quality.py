"""Judging text quality by rules and a likelihood ratio, in built-in functions only.

Words, pairs of words and runs of punctuation are hashed into a fixed number of buckets. The bucket
counts of trusted texts and of the raw corpus give two multinomials, and a text's score is its mean
log-likelihood ratio between them (Xie et al. 2023, "Data selection via importance resampling").
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    col,
    flatten,
    from_json,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    transform,
    when,
    xxhash64,
    zip_with,
)

from galeworks.llm.columns import WORD_PATTERN, let, sanitize_text, words
from galeworks.operators.rows import unique_column_name, with_expensive_columns

# The model becomes part of the plan, so its size is limited.
MAX_BUCKETS = 1 << 18
# Ratios are whole multiples of this, so their sums are exact and never depend on order.
_LOG_RATIO_UNIT = 1e-4
# Runs of ASCII punctuation say much about spam and markup, whatever words they stick to.
_PUNCTUATION_PATTERN = r"\p{Punct}+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityModel:
    """The log of trusted over raw probability for each bucket, in ten-thousandths of a nat."""

    ratios: tuple[int, ...]

    def score(self, text: Column, tokens: Column) -> Column:
        """The mean log-likelihood ratio, in nats, of a text with these words; 0 without any."""
        table = from_json(
            lit(json.dumps(self.ratios, separators=",:")), "array<bigint>"
        )

        def mean(ratios: Column, marks: Column) -> Column:
            def summed(grams: Column, *parts: str) -> Column:
                def add(total: Column, gram: Column) -> Column:
                    values = [gram[part] for part in parts] or [gram]
                    return total + ratios[_bucket(len(self.ratios), *values)]

                return aggregate(grams, lit(0).cast("long"), add)

            total = (
                summed(tokens)
                + summed(_build_bigrams(tokens), "word", "next")
                + summed(marks)
            )
            return (
                total
                * _LOG_RATIO_UNIT
                / greatest(2 * size(tokens) - 1 + size(marks), lit(1))
            )

        # Rows held in memory are evaluated before constants are folded, so the table is bound.
        return let(
            table,
            lambda ratios: let(
                _extract_punctuation(text), lambda marks: mean(ratios, marks)
            ),
        )


@dataclass(frozen=True)
class QualityRules:
    """What a text must meet to be kept.

    ``min_score`` lies below 0 because in a corpus that is as good as the trusted texts, half of
    all texts score just under 0 by chance.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.25

    def fails_base(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Whether a text is too short or too repetitive, whatever its score."""
        repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | repetitive


def _extract_punctuation(text: Column) -> Column:
    return regexp_extract_all(text, lit(_PUNCTUATION_PATTERN), 0)


def _build_bigrams(tokens: Column) -> Column:
    count = greatest(size(tokens) - 1, lit(0))
    word, following = (F.slice(tokens, start, count) for start in (1, 2))
    return arrays_zip(word.alias("word"), following.alias("next"))


def _bucket(buckets: int, *parts: Column | str) -> Column:
    return pmod(F.hash(*parts), lit(buckets))


def fit_quality_model(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    prior_per_bucket: float = 2.0,
) -> QualityModel:
    """Count the n-grams of all ``raw`` and all ``trusted`` texts; repeated rows count again.

    The trusted counts are smoothed towards the raw distribution, so little evidence gives ratios
    near 0, and no trusted text gives a model that accepts everything.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"there must be from 1 to {MAX_BUCKETS} buckets")

    def histogram(docs: DataFrame) -> list[int]:
        text = sanitize_text()
        split = docs.select(
            words(text).alias("words"), _extract_punctuation(text).alias("marks")
        )
        # One row per place keeps the hashing in generated code. Shorter lists end in nulls.
        following = F.slice("words", 2, size("words")).alias("next")
        places = split.select(inline(arrays_zip("words", following, "marks")))
        grams = (["words"], ["words", "next"], ["marks"])
        found = (
            when(isnotnull(parts[-1]), _bucket(buckets, *parts)) for parts in grams
        )
        rows = places.select(stack(lit(len(grams)), *found).alias("bucket")).dropna()
        counts = dict(rows.groupBy("bucket").count().collect())
        return [counts.get(bucket, 0) for bucket in range(buckets)]

    in_raw = histogram(raw)
    in_trusted = histogram(trusted)
    prior = prior_per_bucket * buckets
    raw_total = sum(in_raw) + buckets
    trusted_total = sum(in_trusted) + prior

    def ratio(raw_count: int, trusted_count: int) -> int:
        raw_share = (raw_count + 1) / raw_total
        trusted_share = (trusted_count + prior * raw_share) / trusted_total
        return round(math.log(trusted_share / raw_share) / _LOG_RATIO_UNIT)

    return QualityModel(tuple(map(ratio, in_raw, in_trusted)))


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Each window is one number, its hash above its start, so sorting brings equal windows together.
    Neighbours with equal hashes are then compared word by word.
    """

    def with_start_bits(mask: Column) -> Column:
        def window(start: Column) -> Column:
            content = xxhash64(*(tokens[start + step] for step in range(3)))
            return content.bitwiseOR(mask) - start

        def places(one: Column, other: Column) -> Column:
            starts = [(mask - key.bitwiseAND(mask)).cast("int") for key in (one, other)]
            own, theirs = (
                array(*(tokens[at + step] for step in range(3))) for at in starts
            )
            both = array(*(start + step for start in starts for step in range(3)))
            return when((one.bitwiseOR(mask) >= other) & (own == theirs), both)

        def covered(ordered: Column) -> Column:
            neighbours = zip_with(ordered, F.slice(ordered, 2, size(ordered)), places)
            return size(array_distinct(flatten(array_compact(neighbours))))

        windows = transform(sequence(lit(0), size(tokens) - 3), window)
        return let(sort_array(windows), covered)

    mask = F.pow(2, ceil(log2(size(tokens)))).cast("long") - 1
    return when(size(tokens) > 3, let(mask, with_start_bits)).otherwise(0).cast("long")


def _compute_text_statistics(text: Column, tokens: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_trigram_words(tokens),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each text's statistics, ``base_failed``, ``score`` and the verdict ``kept``.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``. A null or empty text has zeros and is too short. A score that equals
    ``rules.min_score`` is kept. Each row is judged alone, with no shuffle.
    """
    name = unique_column_name(docs, "_words")
    measured = with_expensive_columns(docs, **{name: words(sanitize_text())})
    measured = measured.withColumns(
        _compute_text_statistics(sanitize_text(), col(name))
    )
    failed = rules.fails_base(col("n_words"), col("n_repeat_words"))
    score = model.score(sanitize_text(), col(name))
    scored = measured.withColumns({"base_failed": failed, "score": score}).drop(name)
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("score") >= rules.min_score)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, unchanged."""
    text = sanitize_text()

    def passes(tokens: Column) -> Column:
        failed = rules.fails_base(
            size(tokens).cast("long"), _count_repeated_trigram_words(tokens)
        )
        return (model.score(text, tokens) >= rules.min_score) & ~failed

    return docs.filter(let(words(text), passes))
