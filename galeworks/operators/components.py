"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from galeworks.operators.ranking import earliest
from galeworks.session import checkpoint_dataframe, scratch, new_scratch_path
from galeworks.sources.datasets import materialize_parquet


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and write them to shared scratch storage.

    A checkpoint would keep the planner's size estimate, which each iteration's joins multiply
    until computing it takes longer than the iteration itself. Parquet reports the actual size.
    """
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_parquet(
        canonical_edges.distinct(), new_scratch_path(edges.sparkSession, "edges")
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` at most two hops away, so all nodes of a star graph share one.

    Nodes are ranked by a hash that changes with ``seed``, which prevents a chain of increasing ids
    from shrinking by only one node per iteration.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranked_edges = directed_edges.withColumn("rank", xxhash64(lit(seed), "neighbour"))
    first_hop = earliest(ranked_edges, ["node"], ["rank", "neighbour"])
    second_hop = first_hop.toDF("neighbour", "beyond", "beyond_rank")
    return first_hop.join(second_hop, "neighbour").selectExpr(
        "node",
        "IF((beyond_rank, beyond) < (rank, neighbour), beyond, neighbour) AS leader",
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, leaders: DataFrame
) -> DataFrame:
    joined_df = edges.join(
        leaders.withColumnRenamed("node", endpoint_col), endpoint_col
    )
    return joined_df.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in two-column ``edges``.

    A component is identified by one of its nodes. Each iteration replaces nodes with their leaders,
    which shrinks the graph by a constant factor in expectation, so even a long chain takes a
    logarithmic number of progressively cheaper iterations. Adaptive query execution splits the
    skewed joins on high-degree nodes.
    """
    leader_mappings = []
    with scratch(edges.sparkSession):
        remaining_edges = _deduplicate_edges(edges.toDF("a", "b"))
        while not remaining_edges.isEmpty():
            leaders = checkpoint_dataframe(
                _assign_leaders(remaining_edges, len(leader_mappings))
            )
            leader_mappings.append(leaders)
            remaining_edges = _deduplicate_edges(
                _relabel_endpoint(
                    _relabel_endpoint(remaining_edges, "a", leaders), "b", leaders
                )
            )

    components = leader_mappings.pop() if leader_mappings else edges.limit(0)
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader)")
    return components.toDF("node", "component")
