"""Corpus dataset loading and the defaults shared by corpus queries and pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from galeworks.llm.frames import join_lookup
from galeworks.llm.mixing import assign_cyclic_weights, plan_mix
from galeworks.llm.quality import QualityModel, fit_quality_model
from galeworks.sources.datasets import dataset_path

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus dataset: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def fit_labelled_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model whose positives are labelled good ``quality`` and not ``toxic``."""
    positive_ids = (
        labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id").distinct()
    )
    return fit_quality_model(
        docs, join_lookup(docs, col("doc_id"), positive_ids, "inner")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of the same size as ``docs``, weighting sources by :data:`SOURCE_WEIGHTS`."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
