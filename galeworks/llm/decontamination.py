"""Detect benchmark passages in training texts, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li 2002). The masks are chosen so that at least one seed stays intact wherever the allowed
substitutions fall in a window. Joining both sides on seed therefore has no false negatives. Each
hit includes its context tokens, so it can be verified without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from galeworks.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    runs,
    hash_words,
)
from galeworks.llm.columns import digest, let, sanitize_text
from galeworks.llm.frames import join_lookup, stored, anti_join

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pN\pM\x00-\x7f]"
_SEED_FIELDS = "seed bigint, place int, n_tokens int, around array<bigint>"
_HITS_PER_BATCH = 1 << 15
# Cap the Bloom filter of benchmark seeds at 32 MiB. An undersized filter only adds false positives.
_MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. An item
    shorter than the window must match in full, with as many substitutions as the masks are
    guaranteed to tolerate at that length. Items with fewer than ``min_tokens`` tokens are too short
    to indicate contamination and are ignored.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if (
            self.tolerated(self.window) < self.substitutions
            or self.tolerated(self.min_tokens) < 0
        ):
            raise ValueError("these masks would miss some overlaps")

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, width: int) -> int:
        """Return how many substitutions in ``width`` tokens always leave a seed intact.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(width - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(width), count):
                if not any(
                    positions.isdisjoint(substituted) for positions in placements
                ):
                    return count - 1
        return self.substitutions


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Test each seed against the Bloom filter: both of its bits must be set in its word."""
    word = bloom[(seeds >> 12).view(np.int64) & (len(bloom) - 1)]
    return ((word >> (seeds & 63)) & (word >> ((seeds >> 6) & 63)) & 1).astype(bool)


def _build_bloom_filter(seed_index: DataFrame) -> Broadcast:
    num_words = min(1 << (8 * seed_index.count()).bit_length(), _MAX_FILTER_WORDS)
    bits_expr = "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
    nonzero_words = seed_index.groupBy(
        expr(f"shiftright(seed, 12) & {num_words - 1}")
    ).agg(expr(bits_expr))
    word_indices, words = nonzero_words.toArrow().columns
    bloom = np.zeros(num_words, np.int64)
    bloom[word_indices.to_numpy()] = words.to_numpy()
    return seed_index.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _extract_seeds(
    texts: DataFrame, config: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Extract seeds and context tokens per (``owner``, ``text``), filtered by ``bloom`` if set."""
    context_offsets = np.arange(-config.reach, config.window)

    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        tokens, bounds = hash_words(normalized, _ASCII_SEPARATORS)
        for mask in config.masks:
            seeds = np.full(
                max(len(tokens) - len(mask) + 1, 0), int(mask, 2), np.uint64
            )
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds *= GOLDEN_RATIO_64
                seeds += tokens[offset : offset + len(seeds)]
            seeds = mix64(seeds)
            hits = (
                _might_contain(bloom.value, seeds).nonzero()[0]
                if bloom
                else np.arange(len(seeds))
            )
            hits = hits[
                hits + len(mask) <= bounds[np.searchsorted(bounds, hits, "right")]
            ]
            for start in range(0, len(hits), _HITS_PER_BATCH):
                batch_hits = hits[start : start + _HITS_PER_BATCH]
                text_indices = np.searchsorted(bounds, batch_hits, "right") - 1
                text_start = bounds[text_indices]
                text_end = bounds[text_indices + 1]
                positions = batch_hits[:, None] + context_offsets
                # Positions outside the text are padded with zeros.
                in_bounds = (positions >= text_start[:, None]) & (
                    positions < text_end[:, None]
                )
                context = (tokens.take(positions, mode="clip") * in_bounds).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(text_indices),
                        "seed": seeds[batch_hits].view(np.int64),
                        "place": (batch_hits - text_start).astype(np.int32),
                        "n_tokens": (text_end - text_start).astype(np.int32),
                        "around": to_list_array(
                            context.ravel(),
                            np.arange(len(batch_hits) + 1) * len(context_offsets),
                        ),
                    }
                )

    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            yield from extract_from_batch(batch)

    schema = StructType([texts.schema["owner"], *StructType.fromDDL(_SEED_FIELDS)])
    return texts.mapInArrow(extract_from_partition, schema)


def _build_seed_index(benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Index the benchmark's seeds with the ``width`` to verify and ``allowed`` substitutions."""
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("owner")
    )
    seeds = _extract_seeds(items, config).filter(col("n_tokens") >= config.min_tokens)
    width = least("n_tokens", lit(config.window))
    max_substitutions = lit(
        [config.tolerated(count) for count in range(config.window + 1)]
    )[width]
    return seeds.select(
        "seed",
        col("owner").alias("item_id"),
        col("place").alias("item_place"),
        col("around").alias("item_around"),
        width.alias("width"),
        max_substitutions.alias("allowed"),
    )


def _matching_window_starts(config: SpacedSeeds) -> Column:
    """Return the document offsets of the windows around a hit that meet the substitution limit."""

    def mismatch_penalty(token: Column, expected: Column) -> Column:
        out_of_bounds = (token == 0) | (expected == 0)
        return when(out_of_bounds, config.window).otherwise(
            (token != expected).cast("int")
        )

    def find_matching_starts(penalties: Column) -> Column:
        def sum_penalties(start: Column) -> Column:
            window = F.slice(penalties, start + 1, col("width"))
            return aggregate(window, lit(0), lambda acc, x: acc + x)

        starts = lit(list(range(config.reach + 1)))
        matching_starts = F.filter(
            starts, lambda start: sum_penalties(start) <= col("allowed")
        )
        return transform(
            matching_starts, lambda start: col("place") - config.reach + start
        )

    return let(
        zip_with("around", "item_around", mismatch_penalty), find_matching_starts
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Return the overlapping token span per text digest (``owner``), item and alignment."""
    seed_index = stored(_build_seed_index(benchmark, config), "benchmark-seeds")
    texts = docs.select(digest("text").alias("owner"), sanitize_text().alias("text"))
    hits = stored(
        _extract_seeds(texts, config, _build_bloom_filter(seed_index)), "seed-hits"
    )
    matched = join_lookup(hits, col("seed"), seed_index, "inner")
    windows = matched.withColumn("start", explode(_matching_window_starts(config)))
    shift = (col("place") - col("item_place")).alias("shift")
    return windows.groupBy("owner", "item_id", shift).agg(
        F.min("start").alias("start"), F.max(col("start") + col("width")).alias("end")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add each text's ``overlaps`` with ``benchmark`` and a ``contaminated`` flag.

    ``benchmark`` has ``item_id`` and ``text``; items are deduplicated by text, keeping the smallest
    id. Tokens are lowercased runs of letters and digits. Each overlap has the ``item_id`` and a
    zero-based token range from ``start`` (inclusive) to ``end`` (exclusive). Null and empty texts
    on either side never match, and identical texts get the same result regardless of id.
    """
    spans = sort_array(collect_set(struct("item_id", "start", "end"))).alias("overlaps")
    overlaps_by_text = (
        _find_overlaps(docs, benchmark, config).groupBy("owner").agg(spans)
    )
    joined = join_lookup(docs, digest("text"), overlaps_by_text)
    result_columns = {
        "overlaps": coalesce("overlaps", array()),
        "contaminated": isnotnull("overlaps"),
    }
    return joined.withColumns(result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    contaminated = _find_overlaps(docs, benchmark, config).select("owner").distinct()
    return anti_join(docs, digest("text"), contaminated)
