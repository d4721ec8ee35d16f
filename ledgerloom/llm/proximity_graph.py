"""Proximity graph for one shard of vectors, built with robust pruning and queried by beam search.

Implements Vamana (Subramanya et al., "DiskANN", 2019), with searches batched so that NumPy can
vectorise them. A graph is a matrix with one row of out-neighbours per node, padded with `NO_NODE`.
Nodes are numbered in random order, and each has an implicit edge to the next. This ring keeps
every node reachable and lets searches escape dense clusters.
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import concat_ranges, run_starts

NO_NODE = -1

# Every search uses the first N nodes as entry points.
_ENTRY_NODES = 8

# Maximum searches per batch. Each search needs one byte per node to track which it has seen.
_BATCH_ROWS = 256

# Fraction of the beam a query expands per iteration, so that cost grows only with the beam width.
_STRIDE_FRACTION = 1 / 24

_ELEMENTS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree, build-time beam width and pruning relaxation factor."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph by inserting points in batches that grow with the graph size.

    For each new point, search for candidate neighbours, prune them to a diverse subset and add
    reverse edges. Rows have spare capacity for reverse edges and are pruned again on overflow.
    """
    degree = settings.degree
    graph = np.full((len(points), degree + degree // 2), NO_NODE, dtype=np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch_size = min(1 + num_inserted // 8, _BATCH_ROWS)
        nodes = np.arange(num_inserted, min(num_inserted + batch_size, len(points)))
        _, visited = _search(
            points[:num_inserted], graph, points[nodes], settings.build_beam
        )
        graph[nodes, :degree] = robust_prune(points, nodes, visited, settings)
        _add_reverse_edges(points, graph, nodes, settings)
        num_inserted += len(nodes)
    overfull_nodes = np.flatnonzero((graph != NO_NODE).sum(axis=1) > degree)
    graph[overfull_nodes, :degree] = robust_prune(
        points, overfull_nodes, graph[overfull_nodes], settings
    )
    return graph[:, :degree]


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the `beam` approximate nearest neighbours of each query, unordered."""
    batches = (
        queries[start : start + _BATCH_ROWS]
        for start in range(0, len(queries), _BATCH_ROWS)
    )
    stride = math.ceil(_STRIDE_FRACTION * beam)
    return np.vstack(
        [_search(points, graph, batch, beam, stride)[0] for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-neighbours from its row of candidates.

    Repeatedly select the nearest candidate and prune those that are `alpha` times closer to it than
    to the node. An initial pass with alpha = 1 gives priority to the most diverse edges.
    """
    neighbours = np.full((len(nodes), settings.degree), NO_NODE, dtype=np.int32)
    batch_size = max(
        1,
        (1 << 21) // (candidates.shape[1] * max(candidates.shape[1], points.shape[1])),
    )
    for start in range(0, len(nodes), batch_size):
        rows = slice(start, start + batch_size)
        _prune_into(
            neighbours[rows], points, nodes[rows], candidates[rows], settings.alpha
        )
    return neighbours


def _prune_into(
    neighbours: np.ndarray,
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
) -> None:
    deltas = points[candidates] - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    node_dist = np.diagonal(gram, axis1=1, axis2=2).copy()
    neighbour_dist = np.where(candidates == NO_NODE, np.float32(-1), np.float32(np.inf))
    degrees = np.zeros(len(nodes), dtype=np.int64)
    # All distances here are squared.
    for relaxation in (1.0, alpha**2):
        rows = np.flatnonzero(degrees < neighbours.shape[1])
        while len(rows):
            is_eligible = relaxation * neighbour_dist[rows] > node_dist[rows]
            nearest = np.where(is_eligible, node_dist[rows], np.inf).argmin(axis=1)
            has_candidate = is_eligible.any(axis=1)
            rows = rows[has_candidate]
            nearest = nearest[has_candidate]
            neighbours[rows, degrees[rows]] = candidates[rows, nearest]
            degrees[rows] += 1
            nearest_dist = (
                node_dist[rows]
                + node_dist[rows, nearest, None]
                - 2 * gram[rows, nearest]
            )
            neighbour_dist[rows] = np.minimum(neighbour_dist[rows], nearest_dist)
            neighbour_dist[rows, nearest] = -1
            rows = rows[degrees[rows] < neighbours.shape[1]]


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    row, column = np.nonzero(graph[nodes] != NO_NODE)
    dst_nodes = graph[nodes[row], column]
    order = np.argsort(dst_nodes, kind="stable")
    group_starts = run_starts(dst_nodes[order])
    targets = dst_nodes[order][group_starts]
    new_counts = np.diff(group_starts, append=len(order))

    capacity = graph.shape[1]
    degrees = (graph[targets] != NO_NODE).sum(axis=1)
    padded = np.pad(
        graph[targets], ((0, 0), (0, new_counts.max())), constant_values=NO_NODE
    )
    padded[
        np.repeat(np.arange(len(targets)), new_counts),
        concat_ranges(degrees, new_counts),
    ] = nodes[row][order]
    is_overfull = degrees + new_counts > capacity
    pruned = robust_prune(points, targets[is_overfull], padded[is_overfull], settings)
    padded[is_overfull] = NO_NODE
    padded[is_overfull, : settings.degree] = pruned
    graph[targets] = padded[:, :capacity]


def _search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    stride: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest open nodes until none remain. Return (beams, expanded nodes)."""
    beam = np.full((len(queries), beam_width), NO_NODE, dtype=np.int32)
    beam_dist = np.full(beam.shape, np.inf, dtype=np.float32)
    open_dist = beam_dist.copy()
    # The extra last column is a sentinel indexed by `NO_NODE`.
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    seen[:, NO_NODE] = True

    active, visited = np.arange(len(queries)), []
    candidates = np.tile(
        np.arange(min(_ENTRY_NODES, len(points)), dtype=np.int32), (len(active), 1)
    )
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], candidates])
        query_ids = active[row]
        node_ids = candidates[row, column]
        seen[query_ids, node_ids] = True
        candidate_dist = np.full(candidates.shape, np.inf, dtype=np.float32)
        candidate_dist[row, column] = _squared_distances(
            points, node_ids, queries, query_ids
        )

        top_k = np.argpartition(
            np.hstack([beam_dist[active], candidate_dist]), beam_width - 1, axis=1
        )[:, :beam_width]
        top_k += np.arange(len(active))[:, None] * (beam_width + candidates.shape[1])
        for current, new in (
            (beam, candidates),
            (beam_dist, candidate_dist),
            (open_dist, candidate_dist),
        ):
            current[active] = np.hstack([current[active], new]).take(top_k)

        nearest = np.argpartition(open_dist[active], stride - 1, axis=1)[:, :stride]
        selected = active[:, None], nearest
        expanded = np.where(np.isfinite(open_dist[selected]), beam[selected], NO_NODE)
        open_dist[selected] = np.inf
        visited.append(np.full((len(queries), stride), NO_NODE, dtype=np.int32))
        visited[-1][active] = expanded
        is_active = (expanded != NO_NODE).any(axis=1)
        active = active[is_active]
        candidates = _out_neighbours(graph, expanded, len(points))[is_active]
    return np.where(np.isfinite(beam_dist), beam, NO_NODE), np.hstack(visited)


def _squared_distances(
    points: np.ndarray, node_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(node_ids), dtype=np.float32)
    batch_size = 1 + _ELEMENTS_PER_STEP // points.shape[1]
    for start in range(0, len(node_ids), batch_size):
        deltas = points.take(node_ids[start : start + batch_size], axis=0)
        deltas -= queries.take(query_ids[start : start + batch_size], axis=0)
        distances[start : start + batch_size] = np.einsum("ij,ij->i", deltas, deltas)
    return distances


def _out_neighbours(
    graph: np.ndarray, nodes: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the deduplicated out-neighbours of each row of nodes, including ring edges."""
    neighbours = np.dstack([graph[nodes], (nodes + 1) % node_count])
    neighbours[nodes == NO_NODE] = NO_NODE
    sorted_ids = np.sort(neighbours.reshape(len(nodes), -1), axis=1)
    sorted_ids[:, 1:][sorted_ids[:, 1:] == sorted_ids[:, :-1]] = NO_NODE
    return sorted_ids
