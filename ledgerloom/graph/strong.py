"""Strongly connected components (SCCs), by splitting a graph until each subgraph fits in a task.

Edges and results use the schemas described in `graph.connected`.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerloom.graph.connected import (
    EDGE_COLUMNS,
    MAX_TASK_EDGES,
    NODE_KEY,
    connected_components,
    with_node_values,
)
from ledgerloom.graph.in_task import find_rings
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

_PIECE_KEY = ["layer", "src_leader"]
_LABEL_KEY = ["is_forward", *NODE_KEY]

# Trimming stops once an iteration retains more than this fraction of the edges.
_WORTHWHILE_TRIM = 0.9

# Label updates accumulate for at most this many iterations before the labels are compacted.
_PASSES_PER_FOLD = 8


def strongly_connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return the strongly connected components that have at least two nodes.

    An SCC never spans two weakly connected components. Those with up to `max_task_edges` edges are
    solved within a task. Larger ones are never collected into one task: distributed joins extract
    some SCCs and split the remainder until it is small enough.
    """
    results = []
    edges = edges.select(*EDGE_COLUMNS)
    is_oversized = col("bucket").isNull()
    for seed in count():
        leaders = connected_components(edges, max_task_edges)
        component_edges = materialize_as_table(
            with_node_values(edges, leaders, "leader", "src")
        )
        buckets = materialize_as_table(
            _bin_pack_components(component_edges, max_task_edges)
        )
        packed = skew_join(
            component_edges, buckets, _PIECE_KEY, "inner", ["src", "dst"]
        )
        results.append(_find_sccs_locally(packed.where(~is_oversized)))
        if buckets.where(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, results)
        edges = _trim_dangling_edges(packed.where(is_oversized).select(*EDGE_COLUMNS))
        if edges.count() > max_task_edges:
            sccs, edges = _split_by_reachability(edges, seed)
            results.append(sccs)


def _bin_pack_components(component_edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Assign each weakly connected component a `bucket`, or null if it is too large for a task.

    No bucket exceeds `max_task_edges`. Most components are too small to justify a UDF call each,
    so they are hash-partitioned into lanes. Within a lane, components of up to half the limit share
    a bucket if their cumulative start offsets fall in the same interval of that length.
    """
    edge_count = col("count")
    half_limit = max(max_task_edges // 2, 1)
    lane = pmod(
        xxhash64(*_PIECE_KEY), lit(get_shuffle_partitions(component_edges.sparkSession))
    )
    offset = (
        F.sum(edge_count).over(Window.partitionBy("lane").orderBy(*_PIECE_KEY))
        - edge_count
    )
    bucket = array(
        "lane", floor(offset / half_limit), (edge_count > half_limit).cast("long")
    )
    sizes = component_edges.groupBy(*_PIECE_KEY).count().withColumn("lane", lane)
    return sizes.select(
        *_PIECE_KEY, when(edge_count <= max_task_edges, bucket).alias("bucket")
    )


def _find_sccs_locally(packed: DataFrame) -> DataFrame:
    buckets = packed.select(*EDGE_COLUMNS, xxhash64("bucket").alias("bucket")).groupBy(
        "bucket"
    )
    return buckets.applyInPandas(find_rings, "layer string, node bigint, leader bigint")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that start at a source node or end at a sink, as they cannot be on a cycle."""
    edges = materialize_as_table(edges)
    edge_count = edges.count()
    while True:
        with_incoming = edges.select("layer", col("dst").alias("src")).distinct()
        with_outgoing = edges.select("layer", col("src").alias("dst")).distinct()
        edges = materialize_as_table(
            edges.join(
                materialize_as_table(with_incoming), ["layer", "src"], "left_semi"
            )
            .join(materialize_as_table(with_outgoing), ["layer", "dst"], "left_semi")
            .select(*EDGE_COLUMNS)
        )
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count == 0 or edge_count > _WORTHWHILE_TRIM * previous_count:
            return edges


def _split_by_reachability(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved in this round, and the edges that may still belong to other SCCs.

    All members of an SCC have the same lowest-ranked ancestor and the same lowest-ranked
    descendant. If those are the same node, it is itself a member and the SCC is complete. An edge
    whose endpoints differ in either label belongs to no SCC.
    """
    is_forward = col("is_forward")
    labels_by_node = _propagate_best_labels(edges, seed).groupBy(*NODE_KEY)
    node_labels = materialize_as_table(
        labels_by_node.agg(
            struct(
                F.max(when(is_forward, col("best"))).alias("ancestor"),
                F.max(when(~is_forward, col("best"))).alias("descendant"),
            ).alias("extremes")
        )
    )
    candidate_edges = with_node_values(
        edges, node_labels, "extremes", "src", "dst"
    ).where((col("src_extremes") == col("dst_extremes")) & (col("src") != col("dst")))
    leader = col("src_extremes.ancestor")
    is_complete = leader == col("src_extremes.descendant")
    members = candidate_edges.where(is_complete).select(
        "layer", col("src").alias("node"), leader.alias("leader")
    )
    return members.distinct(), materialize_as_table(
        candidate_edges.where(~is_complete).select(*EDGE_COLUMNS)
    )


def _propagate_best_labels(edges: DataFrame, seed: int) -> DataFrame:
    """For each node and direction, find the lowest-ranked node (`best`) that can reach it.

    Every node reaches itself. In each iteration, only the frontier (nodes whose label just changed)
    sends messages, and only changed labels are written. A node sends along its edges and directly
    to every node that has it as a label. In unbranched chains, nodes also receive labels over
    shortcuts that double in length each iteration (pointer jumping), so a long cycle converges in
    a logarithmic number of iterations.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    def select_best_labels(rows: DataFrame, *extra_keys: str) -> DataFrame:
        best = min_by("best", rank("best")).alias("best")
        return rows.groupBy(*_LABEL_KEY, *extra_keys).agg(best)

    forward, backward = (
        edges.withColumn("is_forward", lit(is_forward)) for is_forward in (True, False)
    )
    links = _select_links(forward, "src", "dst").union(
        _select_links(backward, "dst", "src")
    )
    endpoints = links.withColumn("node", explode(array("node", "listener"))).select(
        *_LABEL_KEY
    )
    labels = frontier = materialize_as_table(
        endpoints.distinct().withColumn("best", col("node"))
    )
    label_count, uncompacted_count = labels.count(), 0
    shortcut_iter = _iter_shortcut_links(links, label_count)
    for iteration in count(1):
        label_links = _select_links(labels.where("best <> node"), "best", "node")
        messages = links.union(label_links).join(frontier, _LABEL_KEY)
        if (shortcuts := next(shortcut_iter, None)) is not None:
            messages = messages.union(shortcuts.join(labels, _LABEL_KEY))
        candidates = select_best_labels(
            messages.withColumn("node", col("listener"))
        ).toDF(*_LABEL_KEY, "offer")
        compared = select_best_labels(candidates.join(labels, _LABEL_KEY), "offer")
        improved = compared.where(rank("offer") < rank("best"))
        frontier = materialize_as_table(
            improved.select(*_LABEL_KEY, col("offer").alias("best"))
        )
        frontier_count = frontier.count()
        if not frontier_count:
            return select_best_labels(labels)
        labels = labels.unionByName(frontier)
        uncompacted_count = uncompacted_count + frontier_count
        if 2 * uncompacted_count > label_count or iteration % _PASSES_PER_FOLD == 0:
            labels = materialize_as_table(select_best_labels(labels))
            uncompacted_count = 0


def _select_links(rows: DataFrame, sender_col: str, receiver_col: str) -> DataFrame:
    return rows.select("is_forward", "layer", sender_col, receiver_col).toDF(
        *_LABEL_KEY, "listener"
    )


def _iter_shortcut_links(links: DataFrame, node_count: int) -> Iterator[DataFrame]:
    """Yield shortcuts of 1, 2, 4, ... hops through single-predecessor nodes, while any remain."""
    predecessors = links.groupBy("is_forward", "layer", "listener").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    shortcuts = _select_links(predecessors.where("node = last"), "node", "listener")
    for _ in range(node_count.bit_length()):
        shortcuts = materialize_as_table(shortcuts)
        if shortcuts.isEmpty():
            return
        yield shortcuts
        first_hops = shortcuts.toDF("is_forward", "layer", "start", "node")
        shortcuts = _select_links(
            first_hops.join(shortcuts, _LABEL_KEY), "start", "listener"
        )
