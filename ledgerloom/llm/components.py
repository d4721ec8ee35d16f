"""Connected components of an edge list, using only DataFrame operations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, the smallest node reachable from it.

    `edges_df` has the columns `src` and `dst`, of any orderable type. Edges are undirected.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Each iteration ranks the nodes randomly and merges each into a low-ranked leader up to two hops
    away. A star contracts in one iteration and a path in O(log n). Joins are salted to handle skew
    from high-degree nodes.
    """
    edges = materialize_as_table(_distinct_edges(edges_df))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize_as_table(_elect_leaders(edges, seed)))
        edges = materialize_as_table(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        leaders = materialize_as_table(
            _replace_with_leaders(mapping, "leader", leaders, "node")
        )
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return materialize_as_table(
        salted_left_join(leaders, component_ids, ["leader"], ["node"])
    ).select("node", "component")


def with_component_ids(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Add the `component_id` of each node in `node_col`. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-rank neighbour, or to that node's min-rank neighbour if it ranks lower."""

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    adjacency = edges.union(edges.select("dst", "src")).toDF("node", "neighbour")
    one_hop = adjacency.groupBy("node").agg(
        min_by("neighbour", hash_rank("neighbour")).alias("near")
    )
    two_hop = salted_left_join(one_hop, one_hop.toDF("near", "far"), ["near"], ["node"])
    leader = when(hash_rank("far") < hash_rank("near"), col("far")).otherwise(
        col("near")
    )
    return two_hop.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = edges.withColumn("edge", xxhash64("src", "dst"))
    for endpoint in ("src", "dst"):
        edges = _replace_with_leaders(edges, endpoint, leaders, "edge")
    return _distinct_edges(edges)


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = salted_left_join(
        df, leaders.toDF(node_col, "moved_to"), [node_col], [salt_col]
    )
    return joined.withColumn(node_col, coalesce("moved_to", node_col)).select(
        *df.columns
    )
