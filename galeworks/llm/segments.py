"""Pigeonhole filter for the Jaccard similarity join, applied per set or per block of sets.

Shingles are hash-partitioned into segments, which split every set into subsets. To find matches
within Hamming distance H, a set allocates 0, 1 or 2 to each segment, for a total of H + 1. In at
least one segment, a match must then differ by less than the allocation, i.e. by zero or one
shingle (Deng, Li, Wen and Feng 2015). A subset's signature is the sum of its shingle hashes, so
deleting a shingle is a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galeworks.llm.batches import GOLDEN_RATIO_64, find_group_starts, mix64, hash_words


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Text is ASCII-lowercased. A text under ``width`` words has one shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still forms one full shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles *= GOLDEN_RATIO_64
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix64(shingles).view(np.int64)
    for text_idx, (first, end) in enumerate(pairwise(offsets.tolist())):
        start = first + text_idx * (width - 1)
        text_shingles = np.sort(
            shingles[start : start + max(end - first - width + 1, end > first)]
        )
        yield text_shingles[find_group_starts(text_shingles)]


@dataclass(frozen=True)
class Partitioning:
    """Size bands and segments for a Jaccard threshold of ``shared`` / ``whole``.

    Band b contains the sizes with bit length b. A pair is found in the band of its larger set.
    """

    shared: int
    whole: int

    def bands(self, size: int) -> range:
        """Return the set's own band and the bands of any larger sets it could match."""
        return range(
            size.bit_length(), (size * self.whole // self.shared).bit_length() + 1
        )

    def max_distance(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between matching sets of these sizes."""
        return (
            (size + other_size)
            * (self.whole - self.shared)
            // (self.whole + self.shared)
        )

    def max_distance_in(self, band: int, size: int) -> int:
        """Return the maximum Hamming distance to a set's largest possible match in ``band``."""
        return self.max_distance(
            size, min(size * self.whole // self.shared, (1 << band) - 1)
        )

    def spare(self, band: int, size: int, num_nonempty: int) -> int:
        """Return how many non-empty subsets a set has beyond those the pigeonhole filter needs."""
        return num_nonempty - self.max_distance_in(band, size) - 1

    def links(self, overlap, size, other_size):
        """Return whether the overlap and sizes meet the threshold. Accepts arrays or columns."""
        return overlap * self.whole >= (size + other_size - overlap) * self.shared

    def subsets(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset signature for each segment and the segment id of each shingle.

        Uses 25% more segments than the pigeonhole filter needs, so common subsets can be skipped.
        """
        max_size = (1 << band) - 1
        num_segments = 5 * (self.max_distance(max_size, max_size) + 1) // 4 + 1
        segment_ids = ((shingles & 0xFFFFFFFF) * num_segments) >> 32
        signatures = np.arange(
            band << 40, (band << 40) + num_segments
        ) * GOLDEN_RATIO_64.view(np.int64)
        np.add.at(signatures, segment_ids, shingles)
        return signatures, segment_ids

    def filled_subsets(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the signatures of the non-empty subsets, in segment order."""
        signatures, segment_ids = self.subsets(shingles, band)
        is_nonempty = np.zeros(len(signatures), bool)
        is_nonempty[segment_ids] = True
        return signatures[is_nonempty]


def allocate(
    first_costs: np.ndarray, second_costs: np.ndarray, total: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 to each segment by lowest marginal cost, summing to ``total``.

    ``first_costs`` and ``second_costs`` are each segment's costs of going from 0 to 1 and 1 to 2.
    """
    step_costs = np.concatenate([first_costs, np.maximum(first_costs, second_costs)])
    selected = np.argsort(step_costs, kind="stable")[:total]
    return np.bincount(selected % len(first_costs), minlength=len(first_costs))


class BlockIndex:
    """Index of the subsets and one-deletion neighbourhoods of a block of sets, in all their bands.

    Attributes:
        signatures: The distinct signatures, sorted.
        slot, member, is_deletion: For each entry, its index in ``signatures``, the index of its
            set, and whether it was produced by deleting a shingle.
    """

    def __init__(self, sets: Sequence[np.ndarray], partitioning: Partitioning) -> None:
        entries, set_indices, self._own_band = [], [], []
        start = 0
        for set_idx, shingles in enumerate(sets):
            size = len(shingles)
            for band in partitioning.bands(size):
                subsets, segment_ids = partitioning.subsets(shingles, band)
                if band == size.bit_length():
                    total_allocation = partitioning.max_distance(size, size) + 1
                    self._own_band.append(
                        (start, len(subsets), segment_ids, total_allocation)
                    )
                entries += [subsets, subsets[segment_ids] - shingles]
                set_indices += [set_idx, set_idx]
                start += len(subsets) + size
        lengths = [len(part) for part in entries]
        self.signatures, self.slot = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        self.member = np.repeat(set_indices, lengths)
        self.is_deletion = np.repeat(np.arange(len(entries)) % 2 == 1, lengths)

    def lengths(self, is_deletion: bool) -> np.ndarray:
        """Count each signature's deletion entries if ``is_deletion``, else its subset entries."""
        slots = self.slot[self.is_deletion == is_deletion]
        return np.bincount(slots, minlength=len(self.signatures))

    def label_range(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum of the sets' ``labels`` for each signature."""
        low, high = (
            np.full(len(self.signatures), fill) for fill in (labels.max(), labels.min())
        )
        np.minimum.at(low, self.slot, labels[self.member])
        np.maximum.at(high, self.slot, labels[self.member])
        return low, high

    def probes(
        self, subset_costs: np.ndarray, deletion_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries to probe in the subset index and those to probe in the deletion index.

        The arguments give the cost of reading each signature's posting list in either index. A
        set's probes find every match that is no larger than the set itself.
        """
        subset_probes, deletion_probes = [], []
        for start, num_segments, segment_ids, total_allocation in self._own_band:
            subsets = np.arange(start, start + num_segments)
            deletions = np.arange(
                start + num_segments, start + num_segments + len(segment_ids)
            )
            neighbour_costs = np.bincount(
                segment_ids, subset_costs[self.slot[deletions]], num_segments
            )
            slots = self.slot[subsets]
            allocation = allocate(
                subset_costs[slots],
                deletion_costs[slots] + neighbour_costs,
                total_allocation,
            )
            subset_probes += [
                subsets[allocation > 0],
                deletions[allocation[segment_ids] == 2],
            ]
            deletion_probes.append(subsets[allocation == 2])
        return np.concatenate(subset_probes), np.concatenate(deletion_probes)


def overlaps(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of ``left`` (rows) and ``right`` (columns)."""
    all_left, all_right = (np.sort(np.concatenate(side)) for side in (left, right))
    common = np.intersect1d(
        all_left[find_group_starts(all_left)],
        all_right[find_group_starts(all_right)],
        True,
    )

    def to_bitset(shingles: np.ndarray) -> np.ndarray:
        present = np.zeros(64 * (len(common) // 64 + 1), bool)
        indices = np.searchsorted(common, shingles)
        present[indices[np.searchsorted(common, shingles, "right") > indices]] = True
        return np.packbits(present).view(np.uint64)

    right_bitsets = np.array([to_bitset(shingles) for shingles in right])
    rows = [
        np.bitwise_count(right_bitsets & to_bitset(shingles)).sum(axis=1)
        for shingles in left
    ]
    return np.array(rows, np.int64)
