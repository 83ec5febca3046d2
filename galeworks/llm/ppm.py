"""Byte-level text scoring using prediction by partial matching (PPM, escape method C).

A byte is predicted from the longest context seen in training. If it never followed that context,
the model applies an escape probability and backs off to a context one byte shorter, excluding the
bytes that the longer one would have predicted (Cleary and Witten 1984; Moffat 1990).

The context trie is stored as a table of its leaves and grows with the corpus. It is materialised
one subtree at a time, where a subtree holds all contexts that end in the same two bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from galeworks.llm.batches import find_group_starts, concat_utf8, lookup_sorted
from galeworks.llm.tallies import (
    KeyExtractor,
    count_keys,
    get_most_frequent_keys,
    sum_values_by_doc,
)

# Sentinel bytes that never occur in UTF-8. START pads the context at the start of a text and is
# never predicted; END is predicted after the last byte.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 255
_BYTES_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class PpmModel:
    """A trained model. ``leaves`` has a count ``n`` per ``key`` (packed context and next byte)."""

    leaves: DataFrame
    order: int
    fold_case: bool


def _make_ngram_extractor(order: int, fold_case: bool) -> KeyExtractor:
    """Build an extractor that packs each byte, including END, with the previous ``order`` bytes."""

    def extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, ends = concat_utf8(
            pc.ascii_lower(texts) if fold_case else texts, START * 7, END
        )
        windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
        for start in range(0, len(windows), _BYTES_AT_ONCE):
            ngrams = _last_bytes(windows[start : start + _BYTES_AT_ONCE], order + 1)
            is_padding = (
                np.frombuffer(data, np.uint8, len(ngrams), start + 7) == START[0]
            )
            bounds = np.clip(np.append(0, ends) - 7 - start, 0, len(ngrams))
            yield bounds - np.searchsorted(is_padding.nonzero()[0], bounds), ngrams[
                ~is_padding
            ]

    return extract_ngrams


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


class _TrieLevel:
    """Trie nodes for contexts of one length, aggregated from higher-order counts."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, parent: _TrieLevel | None
    ) -> None:
        self.order = parent.order + 1 if parent else 0
        self.grams, inverse = np.unique(
            _last_bytes(ngrams, self.order + 1), return_inverse=True
        )
        self.counts = np.bincount(inverse, counts)
        starts = find_group_starts(self.grams >> 8)
        self.contexts = self.grams[starts] >> 8
        self.kinds = np.diff(starts, append=len(self.grams))
        self.totals = np.add.reduceat(self.counts, starts)
        # Parent-level count of the bytes seen after each context, which an escape excludes.
        self.excluded = np.add.reduceat((parent or self).count(self.grams), starts)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this level's order."""
        return lookup_sorted(
            self.grams, self.counts, _last_bytes(ngrams, self.order + 1)
        )

    def nodes(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the total, distinct-byte and excluded counts per n-gram context; 0 if unseen."""
        contexts = _last_bytes(ngrams >> 8, self.order)
        fields = (self.totals, self.kinds, self.excluded)
        return [lookup_sorted(self.contexts, field, contexts) for field in fields]


def _log_probabilities(ngrams: np.ndarray, levels: list[_TrieLevel]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_total, n_excluded = np.zeros((2, len(ngrams)))
    for level in reversed(levels):
        count = level.count(ngrams[pending])
        total, n_distinct, excluded = level.nodes(ngrams[pending])
        escape = n_distinct - n_excluded
        # Skip contexts with no candidate bytes left, without an escape penalty.
        active = escape > 0
        weight = np.where(count > 0, count, escape)[active]
        log_probs[pending[active]] += np.log10(
            weight / (total - excluded_total + escape)[active]
        )
        unseen = count == 0
        pending = pending[unseen]
        excluded_total = excluded[unseen]
        n_excluded = n_distinct[unseen]
    log_probs[pending] -= np.log10(ALPHABET_SIZE - n_excluded)
    return log_probs


def train_ppm(docs: DataFrame, order: int = 4, fold_case: bool = False) -> PpmModel:
    """Train a PPM model by counting byte n-grams; ``fold_case`` lowercases ASCII letters.

    A subtree has at most 255 ** (order - 1) leaves. Rows are not deduplicated, and a null or empty
    text contributes only the END marker. Empty input gives a uniform distribution over bytes.
    """
    if not 2 <= order <= 5:
        raise ValueError("the order must be from 2 to 5")
    return PpmModel(
        count_keys(docs, _make_ngram_extractor(order, fold_case)), order, fold_case
    )


def score_with_ppm(
    docs: DataFrame, model: PpmModel, broadcast_grams: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, the log10 probability ``score`` (including END) and ``bits_per_byte``.

    A null or empty text is scored as the END marker alone. ``broadcast_grams`` limits how many of
    the most frequent leaves are broadcast to every task; it does not affect the scores.
    """
    order, leaves_df = model.order, model.leaves
    # Collect the top two trie levels, which all subtrees share (at most 256 ** 2 rows).
    bigrams = leaves_df.groupBy(col("key").bitwiseAND(0xFFFF)).sum("n").toArrow()
    bigram_counts = [column.to_numpy() for column in bigrams.columns]
    root = _TrieLevel(*bigram_counts, None)
    shared_levels = [root, _TrieLevel(*bigram_counts, root)]

    def score_subtree(leaves: pa.Table, queries: pa.Table) -> pa.Table:
        levels = list(shared_levels)
        while len(queries) and len(levels) <= order:
            levels.append(
                _TrieLevel(leaves["key"].to_numpy(), leaves["n"].to_numpy(), levels[-1])
            )
        ngrams = queries["key"].to_numpy()
        return pa.table({"key": ngrams, "score": _log_probabilities(ngrams, levels)})

    def score_ngrams(ngrams_df: DataFrame) -> DataFrame:
        leaves, queries = (
            df.withColumn("subtree", shiftright("key", 8).bitwiseAND(0xFFFF)).groupBy(
                "subtree"
            )
            for df in (
                leaves_df.toDF("key", "n"),
                ngrams_df.select("key").distinct().toDF("key"),
            )
        )
        return leaves.cogroup(queries).applyInArrow(
            score_subtree, "key bigint, score double"
        )

    top_keys = get_most_frequent_keys(leaves_df, broadcast_grams)
    scores_df = sum_values_by_doc(
        docs, _make_ngram_extractor(order, model.fold_case), top_keys, score_ngrams
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_keys")
    return scores_df.select("doc_id", "score", bits_per_byte.alias("bits_per_byte"))
