"""Connected component labelling, using each component's smallest node id as its label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from galeworks.llm.frames import join_lookup, stored
from galeworks.operators.components import connected_components

# Approximate number of edges a task contracts at once. Larger graphs also need iterative joins.
LINKS_PER_TASK = 1_000_000
LABELS_SCHEMA = "node bigint, label bigint"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Map each ``node`` to its component's smallest id as ``label``, omitting self-mappings."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = nodes[parent] != nodes
    return pa.table({"node": nodes[is_non_root], "label": nodes[parent[is_non_root]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""

    def contract_batches(edge_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        return contract_edges(*endpoints).to_batches()

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges > LINKS_PER_TASK:
            yield from contract_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield from contract_batches(buffer)


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest id as ``label``, omitting self-mappings.

    ``edges_df`` is a two-column edge list.
    """
    edges_df = stored(edges_df, "links")
    if edges_df.count() <= LINKS_PER_TASK:
        return stored(
            edges_df.coalesce(1).mapInArrow(_contract_partition, LABELS_SCHEMA),
            "labels",
        )
    contracted_df = edges_df.mapInArrow(_contract_partition, LABELS_SCHEMA)
    components_df = stored(connected_components(contracted_df), "components")
    min_nodes_df = components_df.groupBy("component").agg(F.min("node").alias("label"))
    labelled_df = join_lookup(components_df, col("component"), min_nodes_df, "inner")
    return stored(labelled_df.filter("node <> label").select("node", "label"), "labels")
