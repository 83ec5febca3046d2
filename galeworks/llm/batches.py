"""Array helpers for operators that process Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"
# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def runs(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        for start, end in pairwise([*find_group_starts(chunk_ids), len(chunk_ids)]):
            yield batch.slice(start, end - start)


def find_group_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or 0 if missing."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each numeric Arrow list to a NumPy array."""
    end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(pc.list_flatten(lists).to_numpy(), end_offsets)[:-1]


def concat_utf8(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8, wrapping each in ``prefix`` and ``suffix``.

    Returns the bytes and the end offset of each wrapped text.
    """
    wrapped = [
        prefix + text + suffix for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(wrapped), np.cumsum([len(text) for text in wrapped])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the offsets delimiting each text's words.

    Words are byte sequences delimited by ``separators``, which must include the space character.
    """
    data, text_ends = concat_utf8(texts, b" ", b" " * 8)
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = (is_word_byte[1:] != is_word_byte[:-1]).nonzero()[0] + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte blocks, salting each block with its end offset within the word.
    block_counts = (lengths + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    word_index = np.repeat(np.arange(len(starts)), block_counts)
    offset = (np.arange(len(word_index)) - first_block[word_index]) << 3
    width = np.minimum(lengths[word_index] - offset, 8)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts[word_index] + offset
    ]
    blocks <<= (64 - 8 * width).view(np.uint64)
    blocks ^= (offset + width).view(np.uint64) * GOLDEN_RATIO_64
    prefix_sums = np.cumsum(mix64(blocks))[first_block + block_counts - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(
        starts, np.append(0, text_ends)
    )
