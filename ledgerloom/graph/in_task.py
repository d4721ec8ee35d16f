"""In-memory graph algorithms that run on a bounded subset of edges within a single Spark task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def elect_leaders(
    batches: Iterable[pd.DataFrame], seed: int, max_edges: int
) -> Iterator[pd.DataFrame]:
    """Assign each node the `leader` with the lowest random `rank` in its local component.

    Ranks depend only on the node and the seed, so they are consistent across tasks.
    """
    for edges in _iter_chunks(batches, max_edges):
        nodes, src, dst = _index_nodes(edges)
        rank = pd.util.hash_array(
            pd.util.hash_array(nodes["node"].to_numpy()) + np.uint64(seed)
        )
        nodes["rank"] = rank.view(np.int64)
        leader_idx = nodes.groupby(_label_connected_components(len(nodes), src, dst))[
            "rank"
        ].transform("idxmin")
        yield nodes.assign(
            leader=nodes["node"].to_numpy()[leader_idx],
            rank=nodes["rank"].to_numpy()[leader_idx],
        )


def find_rings(edges: pd.DataFrame) -> pd.DataFrame:
    """Return the nodes in strongly connected components (SCCs) with at least two members.

    The `leader` of each component is its smallest node id.
    """
    nodes, src, dst = _index_nodes(edges)
    members = nodes.groupby(_label_strong_components(len(nodes), src, dst))["node"]
    return nodes.assign(leader=members.transform("min"))[members.transform("size") > 1]


def _iter_chunks(
    batches: Iterable[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            batch_slice = batch.iloc[start : start + max_rows]
            if buffered_rows + len(batch_slice) > max_rows:
                yield pd.concat(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(batch_slice)
            buffered_rows += len(batch_slice)
    if buffer:
        yield pd.concat(buffer)


def _index_nodes(edges: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and each edge's source and destination as indices into them."""
    endpoints = pd.DataFrame(
        {
            "layer": np.tile(edges["layer"], 2),
            "node": np.concatenate([edges["src"], edges["dst"]]),
        }
    )
    indices = endpoints.groupby(["layer", "node"], sort=False).ngroup().to_numpy()
    return endpoints.drop_duplicates(ignore_index=True), *np.split(indices, 2)


def _label_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component, using vectorized union-find with path compression."""
    parent = np.arange(node_count)
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _label_strong_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its strongly connected component, using Kosaraju's algorithm."""
    postorder = [
        node for _, node in _depth_first_search(node_count, src, dst, range(node_count))
    ]
    labels = np.empty(node_count, dtype=np.int64)
    for root, node in _depth_first_search(node_count, dst, src, reversed(postorder)):
        labels[node] = root
    return labels


def _depth_first_search(
    node_count: int, src: np.ndarray, dst: np.ndarray, roots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield `(root, node)` pairs in postorder, where `root` is the search's starting node."""
    src_order = np.argsort(src)
    neighbors = dst[src_order].tolist()
    offsets = np.searchsorted(src[src_order], np.arange(node_count + 1)).tolist()
    next_edge = offsets[:-1]
    visited = [False] * node_count
    for root in roots:
        stack = [] if visited[root] else [root]
        visited[root] = True
        while stack:
            node = stack[-1]
            if next_edge[node] == offsets[node + 1]:
                yield root, stack.pop()
                continue
            neighbor = neighbors[next_edge[node]]
            next_edge[node] += 1
            if not visited[neighbor]:
                visited[neighbor] = True
                stack.append(neighbor)
