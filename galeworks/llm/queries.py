"""Queries that apply each corpus operator to a full dataset in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    length,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from galeworks.llm.boilerplate import drop_boilerplate
from galeworks.llm.captures import assemble_captures, resolve_revisits
from galeworks.llm.columns import sanitize_text
from galeworks.llm.corpus import (
    fit_labelled_quality_model,
    read_corpus,
    plan_standard_mix,
)
from galeworks.llm.decontamination import find_contamination
from galeworks.llm.jaccard import find_near_duplicate_groups
from galeworks.llm.language import fit_language_model, identify_languages
from galeworks.llm.licences import scan_licences
from galeworks.llm.ppm import score_with_ppm, train_ppm
from galeworks.llm.quality import evaluate_quality
from galeworks.llm.token_counts import count_tokens, load_sentencepiece
from galeworks.llm.unigram import compute_unigram_scores
from galeworks.llm.warc import payload_digest, read_warc, write_warc
from galeworks.session import new_scratch_path


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    scanned = scan_licences(read_corpus(spark, data_dir))
    licences = array_distinct("matches.licence").alias("licences")
    return scanned.select("doc_id", "licence", "dice", licences)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PPM and unigram log10 probabilities, using a 10% holdout."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, 10)
    training = docs.filter(~held_out)
    # Use a composite join key so that rows with null or duplicate ids also match correctly.
    keyed = docs.withColumn("doc_id", struct("doc_id", xxhash64("text").alias("text")))
    ppm_scores = score_with_ppm(
        keyed, train_ppm(training, fold_case=True)
    ).dropDuplicates(["doc_id"])
    scores = compute_unigram_scores(keyed, training).join(ppm_scores, "doc_id")
    scores = scores.withColumn("doc_id", col("doc_id.doc_id"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the ``limit``-token context size."""
    path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return count_tokens(read_corpus(spark, data_dir), load_sentencepiece(path)).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and summarise them."""
    out = out or new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), out)

    record_type = col("record_type")
    payload = col("payload")
    page_id = regexp_extract(payload.cast("string"), r"page-id: (-?\d+)", 1).try_cast(
        "long"
    )
    records = read_warc(spark, out).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        when(record_type == "metadata", page_id).alias("page_id"),
        when(record_type == "response", length(payload).cast("long")).alias(
            "payload_bytes"
        ),
        when(record_type == "response", payload_digest(payload)).alias(
            "payload_digest"
        ),
    )
    return resolve_revisits(assemble_captures(records)).selectExpr(
        "get(metadata, 0).page_id AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type AS record_type",
        "get(original.metadata, 0).page_id AS refers_to",
        "size(requests) AS n_requests",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes a quality filter fit to labels."""
    docs = read_corpus(spark, data_dir)
    model = fit_labelled_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using ``source`` as the site."""
    cleaned = drop_boilerplate(read_corpus(spark, data_dir), col("source"))
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources to their target weights."""
    mix_plan = plan_standard_mix(read_corpus(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlapping benchmark items and its longest overlap in tokens."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "array_distinct(overlaps.item_id) AS item_ids",
        "coalesce(array_max(transform(overlaps, o -> o.end - o.start)), 0) AS longest_overlap",
    )
