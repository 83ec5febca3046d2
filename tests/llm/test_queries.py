"""Tests for the corpus queries and pipeline on sample data, edge cases and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from galeworks.catalog import get_module_queries
from galeworks.llm import frames, queries, sql
from galeworks.llm.corpus import read_corpus
from galeworks.llm.frames import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import add_parquet_file, assert_same_rows, run_sql, values

DATASETS = ("documents", "labels", "benchmark", "pages")
JOBS = [*get_module_queries(queries).values(), corpus_pipeline.run]
REFERENCE_SQL = {
    queries.warc_round_trip: sql.ARCHIVED_PAGES,
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    queries.boilerplate_removal: sql.TEXTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_results_match_reference_sql(spark, sample_data, query):
    assert_same_rows(
        query(spark, sample_data), run_sql(REFERENCE_SQL[query], sample_data)
    )


def test_language_identification_is_accurate_on_held_out_data(spark, sample_data):
    held_out_df = queries.language_identification(spark, sample_data).filter("held_out")
    joined_df = held_out_df.join(read_corpus(spark, sample_data), "doc_id")
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_quality_predictions_match_labels(spark, sample_data):
    quality_df = queries.quality_verdicts(spark, sample_data).filter("NOT base_failed")
    joined_df = quality_df.join(read_corpus(spark, sample_data, "labels"), "doc_id")
    assert set(values(joined_df, "quality", "kept")) == {(0, False), (1, True)}


@pytest.mark.parametrize("rows", [0, 2], ids=["no rows", "rows of nulls"])
def test_all_jobs_handle_empty_and_all_null_tables(spark, small_data, tmp_path, rows):
    for name in DATASETS:
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        add_parquet_file(tmp_path, name, pa.Table.from_pylist([{}] * rows, schema))
    with ThreadPoolExecutor(6) as pool:
        counts = list(
            pool.map(lambda job: len(job(spark, str(tmp_path)).collect()), JOBS)
        )
    # The two identical pages deduplicate to one capture, and the pipeline drops empty texts.
    count_overrides = {queries.warc_round_trip: min(rows, 1), corpus_pipeline.run: 0}
    assert counts == [count_overrides.get(job, rows) for job in JOBS]


@pytest.mark.parametrize(
    "limit", [0, frames.BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_each_stage_removes_only_expected_content(
    spark, tmp_path, monkeypatch, small_keys_are_hot, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    clean_texts = [" ".join(generate_words(n, 120)) for n in range(40)]
    benchmark_text = " ".join(generate_words(60, 20))
    texts = [
        f"Our menu\n{text}" if n % 2 else text for n, text in enumerate(clean_texts)
    ]
    # Synthetic cases: exact duplicate, near duplicate, benchmark contamination and corrupted text.
    texts += [
        clean_texts[0],
        f"{clean_texts[3]} more",
        f"{' '.join(generate_words(50, 90))} {benchmark_text}",
    ]
    texts += ["!! ".join(generate_words(51, 120)), *EDGE_CASE_TEXTS]
    add_parquet_file(
        tmp_path, "benchmark", pa.table({"item_id": [0], "text": [benchmark_text]})
    )
    labels = {"doc_id": list(range(30)), "quality": [1] * 30, "toxic": [0] * 30}
    add_parquet_file(tmp_path, "labels", pa.table(labels))
    texts[4] = " ".join(generate_words(52, 60_000))
    rows = [
        {"text": text, "source": ("a", None)[n % 3 == 0]}
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, *rows, {**rows[2], "doc_id": 2}), "kept", "score"
    )
    columns = docs.columns

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage_outputs[name] = stored(stage(spark, docs, str(tmp_path)), name)

    def get_doc_ids(stage_name):
        return [doc_id for (doc_id,) in values(stage_outputs[stage_name], "doc_id")]

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == sorted([*range(43), 2])
    )
    assert (
        stage_outputs["line_dedup"]
        .filter("text LIKE '%menu%' OR n_chars <> length(text)")
        .count()
        == 0
    )
    assert get_doc_ids("near_duplicates") == [*range(40), 42]
    assert get_doc_ids("decontamination") == list(range(40))
    assert len(get_doc_ids("source_mix")) > len(set(get_doc_ids("source_mix")))
    assert set(values(docs, "kept", "score", "_key")) == {("mine", "mine", "mine")}
