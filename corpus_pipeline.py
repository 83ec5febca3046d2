"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory, from which it
may read ``labels`` or ``benchmark``. Columns that a stage does not reference pass through
unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from galeworks.llm.boilerplate import drop_boilerplate
from galeworks.llm.corpus import (
    fit_labelled_quality_model,
    read_corpus,
    plan_standard_mix,
)
from galeworks.llm.decontamination import drop_contaminated
from galeworks.llm.frames import materialize_result
from galeworks.llm.jaccard import drop_near_duplicates
from galeworks.llm.mixing import apply_mix
from galeworks.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by the quality model.

    The model is fitted on the labelled documents. Duplicate rows are kept or dropped together.
    """
    model = fit_labelled_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur frequently within a source and recompute ``n_chars``.

    Null sources form one group. All rows are kept, even if their text is null or becomes empty.
    """
    cleaned = drop_boilerplate(docs, col("source"), count_as=None)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target size.

    Null sources form one group, and texts with no words are dropped. Adds the columns ``size``,
    ``source_size``, ``target``, ``copies`` and ``copy``, overwriting any that already exist.
    """
    return apply_mix(plan_standard_mix(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
