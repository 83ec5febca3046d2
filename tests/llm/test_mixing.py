"""Tests for source mix targets and for the bounded error and unbiasedness of pivotal rounding."""

import random
from collections import defaultdict

import pytest

from galeworks.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.support import documents, uses_python_udf, with_conflicting_columns
from tests.support import records, values


def make_sized_documents(spark, *rows):
    return documents(
        spark, *({"source": source, "text": "w " * size} for source, size in rows)
    )


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_assigns_weights_round_robin_in_code_point_order(spark):
    sources = ["B", "a", "src10", "src2", "￿", "😀", None]
    weights_df = assign_cyclic_weights(
        make_sized_documents(spark, *((source, 1) for source in sources * 2)), (5, 2, 1)
    )
    assert dict(values(weights_df, "*")) == dict(zip(sources, [5, 2, 1, 5, 2, 1, 5]))


def test_excess_over_cap_is_redistributed_and_sources_meet_targets(spark):
    rng = random.Random(0)
    rows = [
        ("small", 10),
        *[("medium", 10)] * 400,
        ("empty", 0),
        ("unweighted", 9),
        (None, 0),
    ]
    rows += [
        (source, rng.randint(1, 80)) for source in ("large", None) for _ in range(400)
    ]
    docs = make_sized_documents(spark, *rows)
    source_weights = {
        "small": 9.0,
        "medium": 3.0,
        "large": 2.0,
        None: 1.0,
        "empty": 1.0,
    }
    weights_df = weights(spark, *source_weights.items())
    plan_df = plan_mix(docs, weights_df, fan_in=8)

    remaining_budget = sum(size for _, size in rows) - 30 - 12_000
    targets = {
        "small": 30,
        "medium": 12_000,
        "large": remaining_budget * 2 / 3,
        None: remaining_budget / 3,
    }
    sampled_word_counts = defaultdict(int)
    for row in records(plan_df):
        assert row["target"] == pytest.approx(targets.get(row["source"], 0))
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )
        sampled_word_counts[row["source"]] += row["size"] * row["copies"]
    assert all(
        abs(n_words - targets.get(source, 0)) <= 40
        for source, n_words in sampled_word_counts.items()
    )
    assert not uses_python_udf(plan_df)

    repartitioned_plan_df = plan_mix(docs.repartition(5), weights_df, fan_in=8)
    assert values(repartitioned_plan_df, "doc_id", "copies") == values(
        plan_df, "doc_id", "copies"
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = make_sized_documents(spark, *[("a", 1), ("a", 60)] * 3_000)
    plan_df = plan_mix(docs, weights(spark, ("a", 1.0)), share=0.3)
    for _, sampling_rate in values(plan_df.groupBy("size").avg("copies"), "*"):
        assert sampling_rate == pytest.approx(0.3, abs=0.03)


def test_upsampling_preserves_columns_of_duplicate_null_id_and_long_rows(spark):
    rows = [
        *[{"doc_id": None, "text": "a b"}] * 2,
        {"text": "w " * 200_000},
        {"text": None},
    ]
    docs = with_conflicting_columns(documents(spark, *rows), "size")
    mixed_df = apply_mix(
        plan_mix(docs, weights(spark, (None, 1.0)), share=5, max_repeats=2)
    )
    assert values(mixed_df, "size", "copy", "unit") == [
        (size, copy_index, "mine")
        for size, copy_index in [(2, 0), (2, 0), (2, 1), (2, 1)]
    ] + [(200_000, 0, "mine"), (200_000, 1, "mine")]
