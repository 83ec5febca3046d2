"""Word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from galeworks.llm.batches import hash_words
from galeworks.llm.tallies import count_keys, get_most_frequent_keys, sum_values_by_doc


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    yield offsets, hashes.view(np.int64)


def compute_unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score``.

    Each text is tokenized into ASCII-lowercased words plus one EOS token; null or empty text has
    only the EOS token. A token seen c times among N training tokens, with vocabulary size V, has
    probability (c + smoothing) / (N + smoothing * (V + 1)). If the training set is empty, every
    score is 0. Words are identified by their 64-bit hashes.
    """
    counts = count_keys(training, _words)
    num_eos = training.count()
    num_words, num_distinct = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    train_tokens = num_words + num_eos
    vocab_size = num_distinct + (num_eos > 0)

    # Score each token as out-of-vocabulary, then add a gain if it was seen in training.
    oov_log_prob = math.log10(smoothing / (train_tokens + smoothing * (vocab_size + 1)))
    gain = log10(col("n") / smoothing + 1)
    gains = counts.select("key", lit(1.0).alias("known"), gain.alias("gain"))
    sums = sum_values_by_doc(
        docs,
        _words,
        get_most_frequent_keys(counts, max_broadcast_words),
        lambda _: gains,
    )

    n_tokens = col("n_keys") + 1
    return sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(num_eos > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            n_tokens * oov_log_prob + col("gain") + math.log10(num_eos / smoothing + 1)
        ).alias("base_score"),
    )
