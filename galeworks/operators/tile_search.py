"""Nearest-neighbour search for sites within one geographic tile, run in memory by a single task."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_BOX_SITES = 8
_PLACES_PER_BATCH = 4_096
# A batch of places is split in half if it would need more distance comparisons than this at once.
_MAX_COMPARISONS = 1 << 21


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    lat, lon = (
        np.radians(rows[name].to_numpy().astype(float)) for name in ("lat", "lon")
    )
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))


class _KDTree:
    """A k-d tree that splits on the widest axis while each child keeps at least ``count`` sites."""

    def __init__(self, sites: np.ndarray, count: int) -> None:
        num_sites = sites.shape[1]
        depth = max((num_sites // max(count, _MIN_BOX_SITES)).bit_length() - 1, 0)
        order = np.arange(num_sites)
        self.corners = []
        self.cuts = []
        self.count = count
        for level in range(depth + 1):
            offsets, sorted_sites = np.arange(
                2**level + 1
            ) * num_sites >> level, sites.take(order, 1)
            low, high = (
                ufunc.reduceat(sorted_sites, offsets[:-1], 1)
                for ufunc in (np.minimum, np.maximum)
            )
            self.corners.append((low, high))
            if level < depth:
                axis = (high - low).argmax(0)
                node_idx = np.arange(2**level).repeat(np.diff(offsets))
                order = order[
                    np.argsort(
                        4 * node_idx
                        + sorted_sites[axis[node_idx], np.arange(num_sites)]
                    )
                ]
                median_idx = np.arange(1, 2 << level, 2) * num_sites >> (level + 1)
                self.cuts.append((axis, sites[axis, order[median_idx]]))
        slots = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        self.members = order[np.minimum(slots, num_sites - 1)]
        self.points = np.where(
            slots < offsets[1:, None], sites.take(self.members, 1), np.inf
        )

    def _chords(self, places: np.ndarray, leaf_idx: np.ndarray) -> np.ndarray:
        return _vector_norm(self.points.take(leaf_idx, 1) - places[:, :, None])

    def nearest(
        self, places: np.ndarray, max_distance: float, tolerance: float
    ) -> list[np.ndarray]:
        """Return the match count per place and the matched site indices, flattened in place order."""
        all_place_idx = np.arange(places.shape[1])
        node_idx = np.zeros(places.shape[1], int)
        for axis, split_values in self.cuts:
            node_idx = 2 * node_idx + (
                places[axis[node_idx], all_place_idx] >= split_values[node_idx]
            )
        leaf_distances = np.sort(self._chords(places, node_idx))
        radius = leaf_distances[:, self.count - 1 :].min(1, initial=max_distance)

        place_idx = all_place_idx
        node_idx = np.zeros_like(node_idx)
        for low, high in self.corners[1:]:
            if (
                2 * len(place_idx) * leaf_distances.shape[1] > _MAX_COMPARISONS
                and len(all_place_idx) > 1
            ):
                results = (
                    self.nearest(half, max_distance, tolerance)
                    for half in np.array_split(places, 2, 1)
                )
                return [*map(np.concatenate, zip(*results))]
            place_idx = place_idx.repeat(2)
            node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
            coords = places.take(place_idx, 1)
            low_gap = low.take(node_idx, 1) - coords
            high_gap = coords - high.take(node_idx, 1)
            # Every node holds enough sites, so its bounding box's farthest corner caps the radius.
            np.minimum.at(
                radius, place_idx, _vector_norm(np.minimum(low_gap, high_gap))
            )
            in_range = (
                _vector_norm(np.maximum(low_gap, high_gap).clip(0))
                <= radius[place_idx] + tolerance
            )
            place_idx = place_idx[in_range]
            node_idx = node_idx[in_range]

        candidate_distances = self._chords(places.take(place_idx, 1), node_idx)
        pair_idx, slot = (
            candidate_distances <= radius[place_idx, None] + tolerance
        ).nonzero()
        place_idx = place_idx[pair_idx]
        site_idx = self.members[node_idx[pair_idx], slot]
        distances = candidate_distances[pair_idx, slot]
        counts = np.bincount(place_idx, minlength=len(all_place_idx))
        has_k_sites = counts >= self.count
        kth_idx = counts.cumsum() - counts + self.count - 1
        radius[has_k_sites] = distances[
            np.lexsort((distances, place_idx))[kth_idx[has_k_sites]]
        ]
        is_match = distances <= radius[place_idx] + tolerance
        return [
            np.bincount(place_idx[is_match], minlength=len(all_place_idx)),
            site_idx[is_match],
        ]


def make_tile_searcher(
    schema: pa.Schema, count: int, max_distance: float, tolerance: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that adds a list of the ``count`` nearest sites to each place in a tile.

    ``max_distance`` is a chord length on the unit sphere. Sites at most ``tolerance`` beyond it or
    beyond the last-ranked site are also included, so that the caller can break ties.
    """

    def search(places: pa.Table, sites: pa.Table) -> pa.Table:
        match_counts = np.zeros(len(places), int)
        site_idx = np.zeros(0, int)
        if len(places) and len(sites) and count > 0:
            tree = _KDTree(_unit_vectors(sites), count)
            points = _unit_vectors(places)
            batches = np.split(
                points, range(_PLACES_PER_BATCH, len(places), _PLACES_PER_BATCH), 1
            )
            results = (
                tree.nearest(batch, max_distance, tolerance) for batch in batches
            )
            match_counts, site_idx = map(np.concatenate, zip(*results))
        offsets = np.append(0, match_counts.cumsum())
        matches = sites.select(["lat", "lon", "site"]).take(site_idx)
        fields = [column.combine_chunks() for column in matches.columns]
        site_structs = pa.StructArray.from_arrays(fields, matches.column_names)
        site_lists = pa.ListArray.from_arrays(offsets, site_structs)
        return (
            places.append_column(schema.names[-1], site_lists)
            .select(schema.names)
            .cast(schema)
        )

    return search
