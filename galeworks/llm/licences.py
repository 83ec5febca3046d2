"""Licence detection by the Dice coefficient of word bigrams, using only Spark built-in functions.

A notice is usually one line or paragraph of a longer text, so every line, every paragraph and the
whole text are each compared with the templates. The scan needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    col,
    concat,
    explode,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from galeworks.llm.columns import bigram_hashes, let, sanitize_text
from galeworks.llm.licence_templates import TEMPLATES
from galeworks.operators.rows import unique_column_name

# The templates are embedded in the query plan, so their total length is limited.
MAX_TEMPLATE_CHARS = 2_000_000

_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*+\n"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_TEMPLATES_SCHEMA = (
    "array<struct<licence: string, bigrams: array<bigint>, least: int, most: int>>"
)
_MATCHES_SCHEMA = "array<struct<licence: string, dice: double>>"


def _normalise(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _split_passages(text: Column) -> Column:
    """Return a token array for each line, multi-line paragraph and multi-paragraph text."""

    def tokenize_lines(paragraph: Column) -> Column:
        return transform(split(paragraph, "\n"), _tokenize)

    def build_passages(paragraphs: Column) -> Column:
        lines = flatten(paragraphs)
        multiline = F.filter(paragraphs, lambda paragraph: F.size(paragraph) > 1)
        groups = when(F.size(paragraphs) > 1, array_append(multiline, lines)).otherwise(
            multiline
        )
        return concat(lines, transform(groups, lambda group: flatten(group)))

    return let(
        transform(split(_normalise(text), _PARAGRAPH_BREAK), tokenize_lines),
        build_passages,
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Compute each template's bigrams and the passage size range that can meet the threshold."""
    template_array = from_json(lit(json.dumps(templates)), "array<array<string>>")
    text = _normalise(col("template")[1])
    # Also match a template's first paragraph alone, since file headers may quote only that.
    variants = array_distinct(array(text, split(text, _PARAGRAPH_BREAK)[0]))
    bigrams_df = (
        spark.range(1)
        .select(explode(template_array).alias("template"))
        .select(col("template")[0].alias("licence"), explode(variants).alias("text"))
        .select("licence", array_distinct(let(_tokenize(col("text")), bigram_hashes)))
    )
    max_size_ratio = 2 / Fraction(str(threshold)) - 1
    return [
        {
            "licence": licence,
            "bigrams": bigrams,
            "least": math.ceil(len(bigrams) / max_size_ratio),
            "most": math.floor(len(bigrams) * max_size_ratio),
        }
        for licence, bigrams in bigrams_df.collect()
        if bigrams
    ]


def _rank_matches(matches: Column) -> Column:
    ranked = transform(
        matches, lambda m: struct((-m["dice"]).alias("rank"), m.alias("match"))
    )
    return sort_array(ranked)["match"]


def _best_match(tokens: Column, prepared: list[dict], threshold: float) -> Column:
    """Return an array holding the passage's best match, empty if none meets the threshold."""
    no_matches = array().cast(_MATCHES_SCHEMA)
    if not prepared:
        return no_matches
    templates = from_json(lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    def find_best(known_bigrams: Column, size: Column) -> Column:
        def score(template: Column) -> Column:
            overlap = F.size(array_intersect(template["bigrams"], known_bigrams))
            dice = 2 * overlap / (size + F.size(template["bigrams"]))
            return struct(template["licence"].alias("licence"), dice.alias("dice"))

        candidates = F.filter(templates, lambda t: size.between(t["least"], t["most"]))
        matches = F.filter(
            transform(candidates, score), lambda m: m["dice"] >= threshold
        )
        return F.slice(_rank_matches(matches), 1, 1)

    def match_passage(bigrams: Column) -> Column:
        # Most passages share no bigram with any template, so skip their distinct count and scoring.
        def match_if_overlapping(known_bigrams: Column) -> Column:
            best = let(
                F.size(array_distinct(bigrams)), lambda n: find_best(known_bigrams, n)
            )
            return when(F.size(known_bigrams) > 0, best).otherwise(no_matches)

        return let(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)),
            match_if_overlapping,
        )

    return let(bigram_hashes(tokens), match_passage)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each text's best-matching ``licence``, its ``dice`` score and all ``matches``.

    ``templates`` are (name, text) pairs. Case, punctuation and the spelling of "licence" are
    ignored. A passage matches its closest template if the Dice coefficient of their distinct word
    bigrams is at least ``threshold``; ties go to the name that sorts first. ``matches`` lists the
    distinct (licence, dice) pairs of all passages, best first. If nothing matches, as for null or
    empty text, it is empty and the other two columns are null. Rows are processed independently.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates may hold {MAX_TEMPLATE_CHARS} characters in all"
        )
    prepared = _prepare_templates(docs.sparkSession, templates, threshold)
    matches = transform(
        _split_passages(sanitize_text()),
        lambda tokens: _best_match(tokens, prepared, threshold),
    )
    matches_col = unique_column_name(docs, "_matches")
    scanned_df = docs.withColumn(
        matches_col, _rank_matches(array_distinct(flatten(matches)))
    )
    best = get(matches_col, 0)
    output_cols = {
        "licence": best["licence"],
        "dice": best["dice"],
        "matches": col(matches_col),
    }
    return scanned_df.withColumns(output_cols).drop(matches_col)
