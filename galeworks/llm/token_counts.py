"""Count byte-pair encoding (BPE) tokens without materialising them.

The symbols of a text form a linked list, and a heap holds the adjacent pairs that the vocabulary
can merge. Popping the lowest-ranked pair until the heap is empty reproduces the tokenizer's
merges, so the token count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from galeworks.llm.columns import sanitize_text

# SentencePiece encodes a space as this marker, and treats the marker in input text as a space.
SPACE_MARK = "▁"
# No piece crosses a segment boundary, so segments can be counted independently.
_SEGMENT_PATTERN = re.compile(r" *[^ \n]+| +|\n")
_MAX_CACHED_SEGMENTS = 1 << 20
_MAX_CACHED_SEGMENT_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of the multi-character pieces, and the set of single-character pieces."""

    ranks: dict[str, int]
    characters: frozenset[str]


def load_sentencepiece(path: str) -> Vocabulary:
    """Load a SentencePiece BPE model from a local file on the driver.

    The model must use byte fallback, prepend a space to the text and apply no other normalisation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    }
    sample_text = " A  ﬁ\t"
    if model.normalize(sample_text).replace(SPACE_MARK, " ") != " " + sample_text:
        raise ValueError("models that normalise their input are not supported")
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("models without byte fallback are not supported")
    characters = frozenset(piece for piece in scores if len(piece) == 1)
    if not all(
        _SEGMENT_PATTERN.fullmatch(piece) and characters.issuperset(piece)
        for piece in scores
    ):
        raise ValueError(
            "pieces must stay within a word and consist of known characters"
        )
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True), 1)
    }
    ranks = {
        piece: rank_by_score[score] for piece, score in scores.items() if len(piece) > 1
    }
    return Vocabulary(ranks, characters)


def count_merges(segment: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in ``segment``, applied lowest rank first and leftmost on ties.

    Ranks start at 1. Each symbol is identified by its start offset.
    """
    size, get_rank = len(segment), ranks.get
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))
    # Rank of each symbol paired with the next one. A heap entry with a different rank is stale.
    pair_ranks = [*map(get_rank, map(add, segment, segment[1:])), None]
    heap = [rank << 32 | left for left, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    num_merges = 0
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if pair_ranks[left] != entry >> 32:
            continue
        num_merges += 1
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        pair_ranks[left] = pair_ranks[right] = None
        if end < size and (rank := get_rank(segment[left : next_pos[end]])):
            pair_ranks[left] = rank
            heappush(heap, rank << 32 | left)
        if left:
            prev = prev_pos[left]
            rank = pair_ranks[prev] = get_rank(segment[prev:end])
            if rank:
                heappush(heap, rank << 32 | prev)
    return num_merges


class _SegmentCountCache(dict):
    """Bounded cache of token counts, computed on demand. Only short segments are cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ranks = vocabulary.ranks
        self.characters = vocabulary.characters

    def __missing__(self, segment: str) -> int:
        num_symbols = len(segment)
        if not self.characters.issuperset(segment):
            num_symbols = sum(
                1 if c in self.characters else len(c.encode()) for c in segment
            )
        count = num_symbols - count_merges(segment, self.ranks)
        if len(self) >= _MAX_CACHED_SEGMENTS:
            self.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = count
        return count

    def of_text(self, text: str) -> int:
        segments = (
            _SEGMENT_PATTERN.findall(" " + text.replace(SPACE_MARK, " "))
            if text
            else ()
        )
        return sum(map(self.__getitem__, segments))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each text excluding BOS and EOS tokens.

    Null or empty text has zero tokens. An out-of-vocabulary character counts as its UTF-8 bytes,
    and special token names are treated as plain text. Rows are counted independently (no shuffle).
    """

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _SegmentCountCache(vocabulary)
        for texts in batches:
            yield pa.array([cache.of_text(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", token_count(sanitize_text()))
