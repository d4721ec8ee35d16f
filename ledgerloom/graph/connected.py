"""Connected components by randomized contraction.

Edges have the columns `layer`, `src` and `dst`. Each layer is an independent graph, such as the
debts in one currency. Components are returned as `layer`, `node` and `leader`, where the leader is
an arbitrary member that serves as the component's representative.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from ledgerloom.graph.in_task import elect_leaders
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table

NODE_KEY = ["layer", "node"]
EDGE_COLUMNS = ["layer", "src", "dst"]

# Maximum number of edges that a task holds in memory at once.
MAX_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return the component of every node that has an edge, treating edges as undirected.

    In each iteration, every task merges the nodes connected by its local edges, and each node is
    assigned the lowest-ranked leader that any task found for it. Edges are never grouped by node,
    so high-degree nodes cause no skew. Each iteration is expected to remove at least a quarter of
    the nodes, so the number of iterations is logarithmic even for a single long chain.
    """
    leader_mappings = []
    edges = edges.select(*EDGE_COLUMNS).distinct()
    for seed in count():
        leader_mappings.append(
            materialize_as_table(_merge_nodes(edges, seed, max_task_edges))
        )
        edges = materialize_as_table(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        components = _update_leaders(mapping, components)
    return materialize_as_table(components) if leader_mappings else components


def with_node_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, *endpoints: str
) -> DataFrame:
    """Join `value_col` from `nodes` onto each of the `endpoints`, as columns like `src_leader`.

    This is an inner join, so edges with an endpoint missing from `nodes` are dropped.
    """
    node_values = nodes.select(*NODE_KEY, value_col)
    for endpoint in endpoints:
        edges = edges.join(
            node_values.toDF("layer", endpoint, f"{endpoint}_{value_col}"),
            ["layer", endpoint],
        )
    return edges


def _merge_nodes(edges: DataFrame, seed: int, max_task_edges: int) -> DataFrame:
    elect_fn = partial(elect_leaders, seed=seed, max_edges=max_task_edges)
    candidates = edges.mapInPandas(
        elect_fn, "layer string, node bigint, rank bigint, leader bigint"
    )
    return candidates.groupBy(*NODE_KEY).agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        with_node_values(edges, leaders, "leader", "src", "dst")
        .select("layer", col("src_leader").alias("src"), col("dst_leader").alias("dst"))
        .where(col("src") != col("dst"))
        .distinct()
    )


def _update_leaders(old_leaders: DataFrame, new_leaders: DataFrame) -> DataFrame:
    updates = new_leaders.select(
        "layer", col("node").alias("leader"), col("leader").alias("moved_to")
    )
    return salted_left_join(old_leaders, updates, ["layer", "leader"], ["node"]).select(
        *NODE_KEY, coalesce("moved_to", "leader").alias("leader")
    )
