"""Tests for licence scanning against a brute-force comparison of passages and templates."""

import random
import re

import pytest

from galeworks.llm.licence_templates import TEMPLATES
from galeworks.llm.licences import scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import records, values

MIT_TEXT = TEMPLATES[-1][1]


def bigrams(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:]))


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    lines = [" ".join(rng.choices("abc", k=rng.randint(2, 12))) for _ in range(200)]
    templates = [(f"L{n}", line) for n, line in enumerate(lines[:8])]
    actual = records(
        scan_licences(documents(spark, *lines), templates, threshold), "doc_id"
    )
    for line, row in zip(lines, actual, strict=True):
        line_bigrams = bigrams(line)
        negated_dice, name = min(
            (
                -2
                * len(line_bigrams & bigrams(text))
                / (len(line_bigrams) + len(bigrams(text))),
                name,
            )
            for name, text in templates
        )
        expected = (name, -negated_dice) if -negated_dice >= threshold else (None, None)
        assert (row["licence"], row["dice"]) == expected


def test_detects_notices_at_line_paragraph_and_document_level(spark):
    filler = " ".join(generate_words(0, 300))
    header = "".join(f"# {line.strip()}\n" for line in MIT_TEXT.splitlines())
    cases = {
        f"{filler}\nRELEASED under the *MIT* licence\n{filler}": ["MIT"],
        f"Copyright 2024 A Made-up Name\n\n{MIT_TEXT}": ["MIT"],
        f"{header}\n{filler}": ["MIT"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under the ISC License.\nLicensed under CC BY 4.0": [
            "CC-BY-4.0",
            "ISC",
        ],
        "We walked under the bridge to MIT and lost the license plate.": [],
        f"{filler}\n" * 300 + "All rights reserved": ["LicenseRef-All-Rights-Reserved"],
    }
    actual = records(scan_licences(documents(spark, *cases)), "doc_id")
    assert [sorted({m["licence"] for m in row["matches"]}) for row in actual] == [
        *cases.values()
    ]


def test_edge_case_rows_have_no_licence_and_preserve_other_columns(spark):
    docs = documents(spark, *EDGE_CASE_TEXTS, {"doc_id": None})
    docs = with_conflicting_columns(docs.union(docs), "dice")
    scanned_df = scan_licences(docs)
    assert (
        values(scanned_df, "licence", "dice", "matches", "_matches")
        == [(None, None, [], "mine")] * docs.count()
    )
    assert not uses_python_udf(scanned_df)
    assert scan_licences(docs.limit(0)).count() == 0
    assert values(scan_licences(documents(spark, "a b"), []), "licence") == [(None,)]
