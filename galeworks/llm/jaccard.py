"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on its links.

Candidates come from the pigeonhole filter in :mod:`galeworks.llm.segments`, applied in four steps:

1. Deduplicate identical sets into one node and count the subsets of all sets. A set with enough
   unique subsets can fill its probe allocation at zero cost, so it has no match and is pruned.
2. Verify each remaining set against one leader from the posting list of each of its first few
   subsets. This links most of a large group in linear time. Then repeat the check from step 1
   between groups to prune each set that cannot match outside its own group.
3. Pack the rest into blocks and index them with their one-deletion neighbourhoods. Each set
   allocates its segments by the lengths of the posting lists that still span multiple groups, and
   probes those lists.
4. Verify the candidates for each block pair, keeping only the links that connect two groups.

Posting lists are pre-aggregated to one entry per task or block before any shuffle, and no step
enumerates pairs. To return the pairs, :func:`find_similar_texts` skips step 2 and keeps every link.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    xxhash64,
)

from galeworks.llm.batches import (
    to_numpy_arrays,
    find_group_starts,
    to_list_array,
    lookup_sorted,
    mix64,
    runs,
)
from galeworks.llm.columns import sanitize_text
from galeworks.llm.frames import (
    join_lookup,
    materialize_result,
    stored,
    with_running_total,
    anti_join,
)
from galeworks.llm.linking import (
    LABELS_SCHEMA,
    contract_edges,
    label_connected_components,
)
from galeworks.llm.segments import (
    BlockIndex,
    Partitioning,
    overlaps,
    build_shingle_sets,
)
from galeworks.operators.skew import skew_join, salted_join

_PIVOTS_PER_BAND = 6
_SUBSETS_PER_BATCH = 1 << 20
# Sentinel mark for a subset that the map task has already seen in another set.
_KNOWN_SHARED_MARKER = 0
# Sentinel owner id. Real ids store their band, which is never 0, in the low bits.
_MULTIPLE_OWNERS = 0
_IS_LINKABLE = "doc_id IS NOT NULL AND n_shingles > 0"

# Yields (64-bit key, shingle set) pairs from record batches. Sets with the same key count as one.
_KeyedSetReader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard self-join.

    Texts are linked when the Jaccard similarity of their shingle sets is at least ``threshold``.
    The shard and block settings limit the data per task and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    shingles_per_shard: int = 2_000_000
    shingles_per_block: int = 1 << 17
    sets_per_block: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def partitioning(self) -> Partitioning:
        """The band and segment partitioning for the threshold."""
        return Partitioning(
            *Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _fingerprint_to_id(fingerprint: bytes) -> int:
    return int.from_bytes(fingerprint[:8], signed=True)


def _make_owner_id(name: int, band: int) -> int:
    """Replace the low six bits of a set's or group's 64-bit key with ``band``."""
    return name & ~63 | band


def _build_profiles(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Compute each row's set size, fingerprint and number of ``spare`` subsets per band."""
    partitioning = config.partitioning
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_shingles": pa.int64(),
            "fingerprint": pa.binary(),
            "bands": pa.list_(pa.struct({"owner": pa.int64(), "spare": pa.int64()})),
        }
    )

    def profile_set(doc_id: int | None, shingles: np.ndarray) -> tuple:
        size = len(shingles)
        fingerprint = _fingerprint(shingles)
        bands = []
        for band in partitioning.bands(size):
            num_subsets = len(partitioning.filled_subsets(shingles, band))
            bands.append(
                (
                    _make_owner_id(_fingerprint_to_id(fingerprint), band),
                    partitioning.spare(band, size, num_subsets),
                )
            )
        return doc_id, size, fingerprint, bands

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            rows = map(profile_set, batch["doc_id"].to_pylist(), sets)
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    bands_field = "bands array<struct<owner bigint, spare bigint>>"
    fields = f"doc_id bigint, n_shingles bigint, fingerprint binary, {bands_field}"
    return texts.mapInArrow(profile_batches, fields)


def _is_shared(marks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose hash in ``marks`` occurs with more than one owner."""
    order = np.argsort(marks)
    starts = find_group_starts(marks[order])
    sorted_owners = owners[order]
    has_multiple_owners = np.minimum.reduceat(
        sorted_owners, starts
    ) != np.maximum.reduceat(sorted_owners, starts)
    is_shared = np.empty(len(marks), bool)
    is_shared[order] = np.repeat(
        has_multiple_owners, np.diff(starts, append=len(marks))
    )
    return is_shared


def _group_by_shard(
    hashes: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``columns`` into one row per ``shard``, with a list of values per column."""
    shard_ids = (((hashes >> 32) * shards) >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    bounds = np.append(find_group_starts(shard_ids[order]), len(order))
    list_columns = {
        name: to_list_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[bounds[:-1]]].astype(np.int32), **list_columns}
    )


def _shard_subsets(
    subsets_by_owner: dict[int, list[np.ndarray]], shards: int
) -> pa.RecordBatch:
    """Return one row per shard with 32-bit hashes (``marks``) of its subsets.

    Hash collisions only cost extra work. A subset shared by several of these owners is emitted
    once, and a marker for each owner is salted across the shards, so that neither a common line
    nor a large group skews one task.
    """
    subsets = [
        np.unique(np.concatenate(arrays)) if arrays[1:] else arrays[0]
        for arrays in subsets_by_owner.values()
    ]
    owners = np.repeat([*subsets_by_owner], [*map(len, subsets)])
    signatures = np.concatenate(subsets)
    is_shared = _is_shared(signatures, owners)
    shared_signatures = np.unique(signatures[is_shared])
    hashes = mix64(
        np.concatenate([signatures + owners * is_shared, shared_signatures]).view(
            np.uint64
        )
    )
    owners = np.concatenate([owners, np.full(len(shared_signatures), _MULTIPLE_OWNERS)])
    marks = hashes.astype(np.uint32).view(np.int32) | 1
    marks[is_shared.nonzero()[0]] = _KNOWN_SHARED_MARKER
    return _group_by_shard(hashes, shards, marks=marks, owners=owners)


def _compute_num_shards(sizes: DataFrame, config: JaccardJoin) -> int:
    """Return the number of shards needed for the subsets of sets with the given sizes."""
    return math.ceil(
        (sizes.agg(F.sum(sizes[0])).first()[0] or 1) / config.shingles_per_shard
    )


def _count_shared_subsets(
    rows: DataFrame, read_keyed_sets: _KeyedSetReader, config: JaccardJoin, shards: int
) -> DataFrame:
    """Return, per ``owner``, an upper bound on the number of subsets ``shared`` with others."""
    partitioning = config.partitioning

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subsets_by_owner = defaultdict(list)
        num_buffered = 0
        for key, shingles in read_keyed_sets(batches):
            for band in partitioning.bands(len(shingles)):
                signatures = partitioning.filled_subsets(shingles, band)
                subsets_by_owner[_make_owner_id(key, band)].append(signatures)
                num_buffered += len(signatures)
            if num_buffered >= _SUBSETS_PER_BATCH:
                yield _shard_subsets(subsets_by_owner, shards)
                subsets_by_owner = defaultdict(list)
                num_buffered = 0
        if subsets_by_owner:
            yield _shard_subsets(subsets_by_owner, shards)

    def count_shared_in_shard(shard: pa.Table) -> pa.Table:
        marks, owners = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("marks", "owners")
        )
        is_shared = (_is_shared(marks, owners) | (marks == _KNOWN_SHARED_MARKER)) & (
            owners != _MULTIPLE_OWNERS
        )
        owners, counts = np.unique(owners[is_shared], return_counts=True)
        hashes = mix64(owners.view(np.uint64))
        return pa.table(_group_by_shard(hashes, shards, owners=owners, counts=counts))

    def merge_counts(shard: pa.Table) -> pa.Table:
        owners, counts = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("owners", "counts")
        )
        unique_owners, inverse = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "owner": unique_owners,
                "shared": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    sharded = rows.mapInArrow(
        shard_batches, "shard int, marks array<int>, owners array<bigint>"
    )
    fields = "shard int, owners array<bigint>, counts array<bigint>"
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_shared_in_shard, fields
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "owner bigint, shared bigint"
    )


def _find_candidate_sets(
    texts: DataFrame, nodes: DataFrame, shards: int, config: JaccardJoin
) -> DataFrame:
    """Return sets that may have a match: ``node``, ``rank``, ``size``, ``shingles``, ``pivots``.

    A set that shares more subsets has a lower rank and is more likely the centre of its group.
    ``spares`` holds its number of spare subsets in each band, starting from ``own_band``.
    """
    partitioning = config.partitioning

    def key_by_fingerprint(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in runs(batches):
            for shingles in filter(
                len, build_shingle_sets(batch["text"], config.shingle_words)
            ):
                yield _fingerprint_to_id(_fingerprint(shingles)), shingles

    bands = nodes.select("node", inline("bands"))
    band_counts = bands.join(
        _count_shared_subsets(texts, key_by_fingerprint, config, shards),
        "owner",
        "left",
    )
    ranks = band_counts.groupBy("node").agg(
        expr("min(spare - coalesce(shared, 0)) AS rank")
    )
    candidates = join_lookup(
        texts, col("doc_id"), ranks.filter("rank < 0"), "inner"
    ).distinct()

    def build_set_row(shingles: np.ndarray) -> tuple:
        size, pivots, spares = len(shingles), [], []
        for band in partitioning.bands(size):
            signatures = partitioning.filled_subsets(shingles, band)
            pivots.append(signatures[:_PIVOTS_PER_BAND])
            spares.append(partitioning.spare(band, size, len(signatures)))
        return size, size.bit_length(), shingles, np.concatenate(pivots), spares

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            rows = map(
                build_set_row, build_shingle_sets(batch["text"], config.shingle_words)
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["rank"], *zip(*rows)],
                [*scalar_cols, *array_cols],
            )

    scalar_cols = ("node", "rank", "size", "own_band")
    array_cols = ("shingles", "pivots", "spares")
    fields = [f"{name} bigint" for name in scalar_cols] + [
        f"{name} array<bigint>" for name in array_cols
    ]
    return candidates.mapInArrow(build_set_batches, ", ".join(fields)).filter(
        "size > 0"
    )


def _find_pivot_leaders(sets: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``leader`` and ``length`` of its pivots' posting lists."""
    entries = sets.select("node", "rank", explode("pivots").alias("pivot"))
    list_stats = entries.groupBy("pivot").agg(
        F.min(struct("rank", "node"))["node"].alias("leader"),
        count("*").alias("length"),
    )
    with_leaders = join_lookup(
        entries, col("pivot"), list_stats.filter("length > 1"), "inner"
    )
    return with_leaders.groupBy("node", "leader").agg(F.max("length").alias("length"))


def _link_to_leaders(
    sets: DataFrame, leaders: DataFrame, config: JaccardJoin
) -> DataFrame:
    member_sets = join_lookup(
        sets, col("node"), leaders.filter("node <> leader"), "inner"
    )
    leader_sets = join_lookup(
        sets, col("node"), leaders.select("leader").distinct(), "inner"
    )
    leader_shingles = leader_sets.selectExpr(
        "node AS leader", "size AS their_size", "shingles AS theirs"
    )
    pairs = salted_join(member_sets, leader_shingles, ["leader"], "node")
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    meets_threshold = config.partitioning.links(overlap, col("size"), col("their_size"))
    return pairs.filter(meets_threshold).select("node", "leader")


def _find_cross_group_candidates(
    sets: DataFrame, labels: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the ``sets`` that may have a match outside the group assigned by ``labels``.

    The number of subsets a group shares with other groups is an upper bound for each of its sets.
    """

    def key_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            yield from zip(
                batch["name"].to_pylist(), to_numpy_arrays(batch["shingles"])
            )

    labelled = join_lookup(sets, col("node"), labels)
    keyed = labelled.withColumn("name", xxhash64(coalesce("label", "node")))
    shards = _compute_num_shards(sets.select("size"), config)
    shared_counts = _count_shared_subsets(
        keyed.select("name", "shingles"), key_by_group, config, shards
    )
    bands = keyed.select(
        "node", "name", "own_band", posexplode("spares").alias("up", "spare")
    )
    band_counts = join_lookup(
        bands, expr("(name & ~63) | (own_band + up)"), shared_counts
    )
    candidate_nodes = (
        band_counts.filter("spare < coalesce(shared, 0)").select("node").distinct()
    )
    return stored(join_lookup(sets, col("node"), candidate_nodes, "inner"), "open-sets")


def _assign_blocks(
    sets: DataFrame, leaders: DataFrame, labels: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Give each set its current group ``label`` and a bounded block, co-locating related sets."""
    primary_leaders = leaders.groupBy("node").agg(
        max_by("leader", "length").alias("family")
    )
    sizes = sets.groupBy("node").agg(F.sum("size").alias("size"))
    nodes = sizes.join(primary_leaders, "node", "left").join(labels, "node", "left")
    nodes = nodes.withColumn("label", coalesce("label", "node"))
    # Bucketing a global running total fills every block, regardless of the input partitioning.
    weight = greatest("size", lit(config.shingles_per_block // config.sets_per_block))
    block = floor((col("total") - weight) / config.shingles_per_block).alias("block")
    with_totals = with_running_total(nodes, ["family", "label", "node"], weight)
    assignments = with_totals.select("node", "label", block)
    return join_lookup(
        sets.select("node", "shingles"), col("node"), assignments, "inner"
    )


def _find_cross_group_lists(blocks: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return, per ``block``, the global lengths of its posting lists that span multiple groups."""
    partitioning = config.partitioning

    def index_block(block: pa.Table) -> pa.Table:
        index = BlockIndex(to_numpy_arrays(block["shingles"]), partitioning)
        min_labels, max_labels = index.label_range(block["label"].to_numpy())
        columns = [
            index.signatures,
            index.lengths(False),
            index.lengths(True),
            min_labels,
            max_labels,
        ]
        return pa.table(
            [pa.repeat(block["block"][0], len(min_labels)), *columns], column_names
        )

    column_names = ["block", "signature", "subsets", "deletions", "low", "high"]
    fields = ", ".join(f"{name} bigint" for name in column_names)
    entries = stored(
        blocks.groupBy("block").applyInArrow(index_block, fields), "segment-index"
    )
    list_stats = entries.groupBy("signature").agg(
        F.sum("subsets").alias("subsets"),
        F.sum("deletions").alias("deletions"),
        (F.min("low") < F.max("high")).alias("contested"),
    )
    cross_group_lists = list_stats.filter("contested AND subsets > 0").drop("contested")
    return join_lookup(
        entries.select("block", "signature"),
        col("signature"),
        cross_group_lists,
        "inner",
    )


def _build_postings(
    blocks: DataFrame, cross_group_lists: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the indexed and probing ``nodes`` for each cross-group posting list and block."""
    partitioning = config.partitioning

    def build_block_postings(block: pa.Table, list_stats: pa.Table) -> pa.Table:
        index = BlockIndex(to_numpy_arrays(block["shingles"]), partitioning)
        min_labels, max_labels = index.label_range(block["label"].to_numpy())
        list_stats = list_stats.sort_by("signature")
        subset_counts, deletion_counts = (
            lookup_sorted(
                list_stats["signature"].to_numpy(),
                list_stats[kind].to_numpy(),
                index.signatures,
            )
            for kind in ("subsets", "deletions")
        )

        def to_postings(
            selection: np.ndarray, is_probe: bool, of_deletions: bool
        ) -> pa.Table:
            slots = index.slot[selection]
            members = index.member[selection]
            nonempty = (
                (deletion_counts if of_deletions else subset_counts)[slots] > 0
            ).nonzero()[0]
            order = nonempty[np.argsort(slots[nonempty], kind="stable")]
            bounds = np.append(find_group_starts(slots[order]), len(order))
            unique_slots = slots[order[bounds[:-1]]]
            return pa.table(
                {
                    "signature": index.signatures[unique_slots],
                    "of_deletions": np.full(len(unique_slots), of_deletions),
                    "is_probe": np.full(len(unique_slots), is_probe),
                    "low": min_labels[unique_slots],
                    "high": max_labels[unique_slots],
                    "block": pa.repeat(block["block"][0], len(unique_slots)),
                    "nodes": to_list_array(
                        block["node"].to_numpy()[members[order]], bounds
                    ),
                }
            )

        subset_probes, deletion_probes = index.probes(subset_counts, deletion_counts)
        index_postings = [
            to_postings(index.is_deletion == is_deletion, False, is_deletion)
            for is_deletion in (False, True)
        ]
        probe_postings = [
            to_postings(subset_probes, True, False),
            to_postings(deletion_probes, True, True),
        ]
        return pa.concat_tables(index_postings + probe_postings)

    fields = """
        signature bigint, of_deletions boolean, is_probe boolean, low bigint, high bigint,
        block bigint, nodes array<bigint>
    """
    return (
        blocks.groupBy("block")
        .cogroup(cross_group_lists.groupBy("block"))
        .applyInArrow(build_block_postings, fields)
    )


def _candidates(postings: DataFrame) -> DataFrame:
    """Return, per ``tile`` (block pair), each side's nodes that matched on a posting list."""
    join_keys = ["signature", "of_deletions"]
    index_postings = postings.filter("NOT is_probe").drop("is_probe")
    probes = postings.filter("is_probe").select(
        *join_keys,
        *(
            col(name).alias(f"probe_{name}")
            for name in ("low", "high", "block", "nodes")
        ),
    )
    # Join probes to each list's groups first, so they never pair with blocks of their own group.
    groups = index_postings.select(*join_keys, "low", "high").distinct()
    cross_group_probes = skew_join(
        probes, groups, join_keys, ("probe_block", "low")
    ).filter("least(low, probe_low) < greatest(high, probe_high)")
    matches = skew_join(
        cross_group_probes,
        index_postings,
        [*join_keys, "low", "high"],
        ("probe_block", "block"),
    )
    tiles = matches.groupBy(struct("probe_block", "block").alias("tile")).agg(
        *(
            array_distinct(flatten(collect_set(n))).alias(n)
            for n in ("probe_nodes", "nodes")
        )
    )
    sides = tiles.selectExpr(
        "tile", "stack(2, true, probe_nodes, false, nodes) AS (is_probe, ids)"
    )
    return sides.select("tile", "is_probe", explode("ids").alias("node"))


def _build_tiles(blocks: DataFrame, config: JaccardJoin) -> GroupedData:
    """Index and probe ``blocks``, returning the candidate sets grouped by block pair."""
    postings = stored(
        _build_postings(blocks, _find_cross_group_lists(blocks, config), config),
        "postings",
    )
    candidates = stored(_candidates(postings), "candidates")
    return salted_join(candidates, blocks.drop("block"), ["node"], "tile").groupBy(
        "tile"
    )


def _verify_candidate_pairs(
    tile: pa.Table, config: JaccardJoin
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the endpoint labels and exact Jaccard similarity of each link in a tile."""
    sides = [
        tile.filter(pc.equal(tile["is_probe"], is_probe)) for is_probe in (True, False)
    ]
    overlap_matrix = overlaps(*(to_numpy_arrays(side["shingles"]) for side in sides))
    probe_sizes, index_sizes = (
        pc.list_value_length(side["shingles"]).to_numpy() for side in sides
    )
    rows, columns = config.partitioning.links(
        overlap_matrix, probe_sizes[:, None], index_sizes
    ).nonzero()
    probe_labels, index_labels = (side["label"].to_numpy() for side in sides)
    overlap = overlap_matrix[rows, columns]
    return (
        probe_labels[rows],
        index_labels[columns],
        overlap / (probe_sizes[rows] + index_sizes[columns] - overlap),
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def _deduplicate_sets(
    texts: DataFrame, profiles: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate sets and a ``doc_id`` to ``node`` mapping for exact duplicates."""
    linkable = profiles.filter(_IS_LINKABLE)
    nodes = linkable.groupBy("fingerprint", "bands").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last_copy")
    )
    nodes = stored(nodes, "distinct-sets")
    duplicated_sets = nodes.filter("node < last_copy").select("fingerprint", "node")
    exact_duplicates = join_lookup(
        linkable, col("fingerprint"), duplicated_sets, "inner"
    ).select("doc_id", "node")

    shards = _compute_num_shards(profiles.select("n_shingles"), config)
    return (
        stored(_find_candidate_sets(texts, nodes, shards, config), "unsettled-sets"),
        exact_duplicates,
    )


def _label_components(
    texts: DataFrame, profiles: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the component ``label`` of each id (``node``) that is connected to a smaller id."""

    def find_spanning_links(tile: pa.Table) -> pa.Table:
        src, dst, _ = _verify_candidate_pairs(tile, config)
        return contract_edges(src, dst)

    sets, exact_duplicates = _deduplicate_sets(texts, profiles, config)
    leaders = stored(_find_pivot_leaders(sets), "leaders")
    initial_labels = label_connected_components(_link_to_leaders(sets, leaders, config))
    blocks = _assign_blocks(
        _find_cross_group_candidates(sets, initial_labels, config),
        leaders,
        initial_labels,
        config,
    )
    cross_group_links = _build_tiles(blocks, config).applyInArrow(
        find_spanning_links, LABELS_SCHEMA
    )
    return label_connected_components(
        initial_labels.union(cross_group_links).union(exact_duplicates)
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles`` and near-duplicate ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Text is
    split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text
    with too few words forms a single shingle; a null text or one without words has no shingles and
    matches nothing. The similarity threshold is inclusive. Rows with the same id share a component,
    and rows with a null id have none.
    """
    texts = _select_texts(docs)
    profiles = stored(_build_profiles(texts, config), "shingle-profiles")
    labels = materialize_result(
        docs.sparkSession, lambda: _label_components(texts, profiles, config), "groups"
    )
    return join_lookup(profiles, col("doc_id"), labels).select(
        "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
    )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Full result of a similarity join. Texts with identical sets form an equivalence class.

    Attributes:
        members: Distinct ``doc_id`` and ``class_id`` (the smallest id with the same set) pairs.
        pairs: One row per link: ``class_id``, a greater ``other_id`` and their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, counting others in the same or a linked class."""
        class_sizes = self.members.groupBy("class_id").agg(count("*").alias("size"))
        symmetric_pairs = self.pairs.selectExpr(
            "stack(2, class_id, other_id, other_id, class_id)"
        )
        neighbour_sizes = join_lookup(
            symmetric_pairs.toDF("class_id", "other_id"),
            col("other_id"),
            class_sizes,
            "inner",
        )
        sizes_by_class = (
            neighbour_sizes.select("class_id", "size")
            .union(class_sizes)
            .groupBy("class_id")
        )
        counts = sizes_by_class.agg((F.sum("size") - 1).alias("n_links"))
        return join_lookup(self.members, col("class_id"), counts, "inner")


def find_similar_texts(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> SimilarityJoinResult:
    """Return all links between distinct shingle sets, their similarities and the class members.

    Sets and links are defined as in :func:`find_near_duplicate_groups`, which is cheaper if only
    the groups are needed: exact duplicates add no pairs here, but near duplicates add a quadratic
    number. Rows with a null id or no words are excluded, and duplicate rows count once. An id with
    multiple texts belongs to each text's class; if it is the ``class_id`` of several classes, their
    highest similarity is reported.
    """

    def find_all_links(tile: pa.Table) -> pa.Table:
        src, dst, similarity = _verify_candidate_pairs(tile, config)
        endpoints = {"class_id": np.minimum(src, dst), "other_id": np.maximum(src, dst)}
        return pa.table({**endpoints, "jaccard": similarity}).filter(src != dst)

    def compute_pairs() -> DataFrame:
        sets, _ = _deduplicate_sets(texts, profiles, config)
        empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
        blocks = _assign_blocks(
            sets, stored(_find_pivot_leaders(sets), "leaders"), empty_labels, config
        )
        fields = "class_id bigint, other_id bigint, jaccard double"
        links = _build_tiles(blocks, config).applyInArrow(find_all_links, fields)
        return links.groupBy("class_id", "other_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    spark = docs.sparkSession
    texts = _select_texts(docs)
    profiles = stored(_build_profiles(texts, config), "shingle-profiles")
    linkable = profiles.filter(_IS_LINKABLE).select("doc_id", "fingerprint")
    classes = linkable.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    members = join_lookup(linkable, col("fingerprint"), classes, "inner").drop(
        "fingerprint"
    )
    return SimilarityJoinResult(
        members.distinct(), materialize_result(spark, compute_pairs, "similar-pairs")
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken by the greatest text. Rows with a null id are all kept, and kept rows are
    returned unchanged.
    """
    groups = find_near_duplicate_groups(docs, config).dropna(subset="doc_id")
    rows_per_id = groups.groupBy("doc_id", "component_id").count()
    duplicates = stored(
        rows_per_id.filter("doc_id <> component_id OR count > 1"), "duplicates"
    )
    unique_docs = anti_join(docs, col("doc_id"), duplicates.select("doc_id"))
    tied_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = join_lookup(docs, col("doc_id"), tied_ids, "inner")
    packed = tied_docs.select(
        "doc_id", sanitize_text().alias("text"), struct("*").alias("row")
    )
    deduplicated = packed.groupBy("doc_id").agg(max_by("row", "text").alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))
