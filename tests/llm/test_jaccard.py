"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galeworks.llm import frames, jaccard, linking
from galeworks.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_texts,
)
from galeworks.llm.segments import BlockIndex, Partitioning, allocate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def build_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def cluster_brute_force(texts, join_config):
    shingle_sets = [build_shingles(text, join_config.shingle_words) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(
            str(join_config.threshold)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(shingle_sets))]


def generate_near_duplicates(seed):
    """Generate edited, truncated and extended text variants, with many pairs near any threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate(
        [7, 9, 12, 19, 22, 35, 38, 66, 70, 130, 140, 260]
    ):
        variants = [generate_words(group_id, length)]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 35)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            length_delta = rng.randint(-length // 5, length // 5)
            variants.append(
                words[:length_delta] or words
                if length_delta < 0
                else words + generate_words(-1, length_delta)
            )
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return texts


def test_near_duplicate_groups_match_brute_force(spark):
    long_doc_words = generate_words(50, 150_000)
    texts = [
        *generate_near_duplicates(1),
        *EDGE_CASE_TEXTS * 2,
        "A",
        "a  B",
        "a\nb",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9:]),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, *texts).repartition(3))
    assert values(groups_df, "*") == cluster_brute_force(texts, JaccardJoin())


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (1, 0.9), (2, 0.45)])
def test_index_matches_brute_force_without_pivots(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "_PIVOTS_PER_BAND", 0)
    monkeypatch.setattr(jaccard, "_SUBSETS_PER_BATCH", 100)
    join_config = JaccardJoin(width, threshold, 2_000, 600, 6)
    texts = generate_near_duplicates(width)
    groups_df = find_near_duplicate_groups(
        documents(spark, *texts).repartition(3), join_config
    )
    assert values(groups_df, "*") == cluster_brute_force(texts, join_config)


def test_pairs_classes_and_link_counts_match_brute_force(spark):
    texts = [
        *generate_near_duplicates(3),
        *generate_near_duplicates(3)[:20],
        *EDGE_CASE_TEXTS * 2,
    ]
    shingle_sets = {
        n: shingles
        for n, text in enumerate(texts)
        if (shingles := build_shingles(text, 5))
    }
    class_ids = {
        n: min(m for m in shingle_sets if shingle_sets[m] == shingles)
        for n, shingles in shingle_sets.items()
    }
    links = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    duplicate_rows = [{"doc_id": doc_id, "text": texts[0]} for doc_id in (0, None)]
    docs = with_conflicting_columns(
        documents(spark, *texts, *duplicate_rows), "class_id"
    ).repartition(3)

    result = find_similar_texts(
        docs, JaccardJoin(shingles_per_block=2_000, sets_per_block=20)
    )
    assert values(result.pairs, "*") == [
        (a, b, similarity)
        for a, b, similarity in links
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert values(result.link_counts(), "doc_id", "class_id", "n_links") == [
        (n, class_ids[n], sum(n in link[:2] for link in links)) for n in shingle_sets
    ]


def test_empty_input_produces_no_links(spark):
    result = find_similar_texts(documents(spark))
    assert result.pairs.count() == result.link_counts().count() == 0


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    short_text, medium_text, long_text = (
        " ".join(generate_words(0, 4 + n_shingles)) for n_shingles in (3, 4, 6)
    )
    rows = [
        (7, short_text),
        (3, medium_text),
        (3, medium_text),
        (9, long_text),
        (None, medium_text),
        (1, None),
        (2, None),
    ]
    docs = documents(
        spark, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    docs = with_conflicting_columns(docs, "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "component_id") == [
        (n, "mine") for n in (None, 1, 2, 3, 9)
    ]


def test_large_near_duplicate_group_generates_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_candidates = jaccard._candidates

    def spy_on_candidates(postings_df):
        candidates_df = original_candidates(postings_df)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(jaccard, "_candidates", spy_on_candidates)
    base_words = generate_words(0, 200)
    texts = (
        " ".join([*base_words[: n % 200], f"v{n}", *base_words[n % 200 + 1 :]])
        for n in range(1_500)
    )
    groups_df = find_near_duplicate_groups(documents(spark, *texts))
    assert set(values(groups_df, "component_id")) == {(0,)}
    assert candidate_counts == [0]


def test_only_sets_that_may_link_across_groups_remain_candidates(spark):
    texts = [
        " ".join(generate_words(seed, 300 + n_extra))
        for seed in range(3)
        for n_extra in range(3)
    ]
    join_config = JaccardJoin(shingles_per_shard=500)
    texts_df = jaccard._select_texts(documents(spark, *texts))
    sets_df, _ = jaccard._deduplicate_sets(
        texts_df, jaccard._build_profiles(texts_df, join_config), join_config
    )
    assert sets_df.count() == 9
    # So far, the variants of the three base texts form one, two and three groups, respectively.
    labels_df = spark.createDataFrame([(1, 0), (2, 0), (4, 3)], linking.LABELS_SCHEMA)
    candidates_df = jaccard._find_cross_group_candidates(
        sets_df.repartition(3), labels_df, join_config
    )
    assert values(candidates_df, "node") == [(n,) for n in range(3, 9)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 90), st.integers(0, 30), st.integers(0, 2**32), st.booleans())
def test_any_probe_allocation_finds_match_at_threshold(
    n_shared, n_exclusive, seed, is_skewed
):
    rng = np.random.default_rng(seed)
    max_difference = n_shared // 3
    # In the skewed case, all shingles fall into the first segment.
    shingles = rng.integers(-(2**63), 2**63, n_shared + max_difference) << (
        32 if is_skewed else 0
    )
    n_exclusive = min(n_exclusive, max_difference // 2)
    index = BlockIndex(
        [shingles[n_exclusive:], shingles[: n_exclusive + n_shared]], Partitioning(3, 4)
    )
    probes = index.probes(*rng.integers(0, 5, (2, len(index.signatures))))
    assert any(
        set(index.slot[probe[index.member[probe] == 0]])
        & set(index.slot[(index.member == 1) & (index.is_deletion == is_deletion)])
        for probe, is_deletion in zip(probes, (False, True))
    )


def test_allocation_skips_long_posting_lists():
    assert allocate(np.array([900, 1, 0]), np.array([0, 50, 2]), 3).tolist() == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "limit", [0, linking.LINKS_PER_TASK], ids=["joins", "one task"]
)
def test_connected_components_are_labelled_with_min_id(spark, monkeypatch, limit):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", limit)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    path_nodes = random.Random(0).sample(range(10, 60), 50)
    links_df = spark.createDataFrame(
        [*zip(path_nodes, path_nodes[1:]), (2, 1), (5, 5)], "a long, b long"
    )
    expected = [(2, 1), *((n, 10) for n in range(11, 60))]
    assert values(linking.label_connected_components(links_df), "*") == expected
