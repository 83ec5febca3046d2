"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

import random
from itertools import combinations

import pytest

from galeworks.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from galeworks.schemas import LONG, STRING, record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, records


def benchmark(spark, *texts):
    rows = ({"item_id": i, "text": text} for i, text in enumerate(texts))
    return make_df(spark, record(item_id=LONG, text=STRING), *rows)


def overlaps(docs, items):
    rows = records(find_contamination(docs, items), "doc_id")
    assert all(row["contaminated"] == bool(row["overlaps"]) for row in rows)
    return [[tuple(span.values()) for span in row["overlaps"]] for row in rows]


def find_reference_spans(text, items):
    spans = set()
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(text)):
            starts = [
                start
                for start in range(
                    max(offset, 0), min(len(text), offset + len(item)) - 12
                )
                if sum(text[i] != item[i - offset] for i in range(start, start + 13))
                <= 2
            ]
            if starts:
                spans.add((item_id, starts[0], starts[-1] + 13))
    return sorted(spans)


def test_overlaps_match_sliding_window_reference(spark):
    rng = random.Random(5)
    items = [
        generate_words(0, 13),
        *(rng.choices("ab", k=length) for length in (13, 20, 30)),
    ]
    texts = [rng.choices("ab", k=rng.randint(5, 40)) for _ in range(100)]
    for num_mismatches in range(4):
        for positions in combinations(range(13), num_mismatches):
            texts.append(
                ["x" if i in positions else word for i, word in enumerate(items[0])]
            )
    docs = documents(spark, *map(" ".join, texts))
    actual = overlaps(docs, benchmark(spark, *map(" ".join, items)))
    assert actual == [find_reference_spans(text, items) for text in texts]


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    item, short, tiny = (
        [f"é{word}" for word in generate_words(n, n)] for n in (20, 8, 7)
    )
    texts = [
        "“" + "”, “".join(item).upper() + "”",
        " ".join(generate_words(1, 200_000) + item),
        " ".join(["x", *short, *tiny]),
        " ".join(short[1:]),
        " ".join(item[:10]),
        " ".join(item[10:]),
    ]
    items = benchmark(
        spark, *map(" ".join, (item, short, tiny, item)), *EDGE_CASE_TEXTS
    )
    assert overlaps(documents(spark, *texts).coalesce(1), items) == [
        *([(0, 0, 20)], [(0, 200_000, 200_020)], [(1, 1, 9)]),
        *([], [], []),
    ]


def test_preserves_clean_rows_despite_null_or_duplicate_ids(spark):
    item = " ".join(generate_words(0, 15))
    contaminated = [{"doc_id": None, "text": item}, {"doc_id": 0, "text": item}] * 2
    docs = with_conflicting_columns(
        documents(spark, *EDGE_CASE_TEXTS, *contaminated), "overlaps"
    )
    expected = records(docs.filter(f"NOT text <=> '{item}'"), "doc_id")
    assert (
        records(drop_contaminated(docs, benchmark(spark, item)), "doc_id") == expected
    )
    assert not any(overlaps(docs, benchmark(spark)))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError):
        SpacedSeeds(masks=("111111",))
