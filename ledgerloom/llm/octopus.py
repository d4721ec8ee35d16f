"""In-memory binary Merkle tree helpers: compute multiproofs and expand them into per-leaf proofs.

A node is addressed by its `tree`, its `level` above the leaves and its `index` in that level. A
tree's `width` is its leaf count. A parent is the SHA-256 of its children's hex digests; the last
parent in a level may have only one child. The roots of trees 0, 1, 2 and so on are the leaves of
the top-level tree, `TOP_TREE_ID`.

Authentication paths overlap towards the root, so a sibling that lies on another leaf's path can be
derived (the Octopus algorithm: Aumasson and Endignoux, "Improving Stateless Hash-Based Signatures",
2018). The remaining siblings form the multiproof: the minimal set of nodes proving all the leaves.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import iter_groups, to_list_array

TOP_TREE_ID = -1

# Each proof step holds the left sibling, the right sibling, or neither.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_NO_SIBLING = 0

# Maps node index to digest for a subset of the nodes in one level.
Level = Mapping[int, str]


def tree_height(width: int) -> int:
    """Return the number of levels above the leaves. A single leaf is its own root."""
    return (width - 1).bit_length()


def compute_parent_level(nodes: Level) -> Level:
    """Compute the parent digests of `nodes`, which must include every node's sibling."""
    child_digests = defaultdict(str)
    for index in sorted(nodes):
        child_digests[index >> 1] += nodes[index]
    return {
        index: sha256(joined.encode()).hexdigest()
        for index, joined in child_digests.items()
    }


def missing_siblings(indexes: Iterable[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield (level, index) for each sibling that the given leaves of a tree need but cannot derive."""
    known_indexes = set(indexes)
    for level in range(tree_height(width)):
        siblings = {index ^ 1 for index in known_indexes} - known_indexes
        yield from (
            (level, index) for index in sorted(siblings) if index << level < width
        )
        known_indexes = {index >> 1 for index in known_indexes}


def missing_nodes(leaves: pa.Table, tree_count: int) -> Iterator[tuple[int, int, int]]:
    """Yield (tree, level, index) for each node in the leaves' multiproof, including the top tree."""
    tree_ids = []
    for (tree, width), rows in iter_groups(leaves, "tree", "width"):
        tree_ids.append(tree)
        yield from (
            (tree, *node) for node in missing_siblings(rows["index"].to_pylist(), width)
        )
    yield from ((TOP_TREE_ID, *node) for node in missing_siblings(tree_ids, tree_count))


def expand_proofs(leaves: pa.Table, multiproof: pa.Table, tree_count: int) -> pa.Table:
    """Add each leaf's `subroot` and `proof`. Nodes shared by several paths are hashed only once."""
    builder = _ProofBuilder(multiproof)
    tables = []
    paths = []
    subroots = {}
    for (tree, width), rows in iter_groups(leaves, "tree", "width"):
        indexes = rows["index"].to_pylist()
        leaf_digests = dict(zip(indexes, rows["leaf"].to_pylist()))
        path, subroots[tree] = builder.climb(tree, width, leaf_digests, indexes)
        tables.append(
            rows.append_column("subroot", pa.repeat(subroots[tree], len(rows)))
        )
        paths.append(path)
    top_paths, _ = builder.climb(TOP_TREE_ID, tree_count, subroots, list(subroots))
    full_paths = [
        np.hstack([path, np.broadcast_to(top_path, (len(path), *top_path.shape))])
        for path, top_path in zip(paths, top_paths)
    ]
    return pa.concat_tables(tables).append_column(
        "proof", builder.spell_out(full_paths)
    )


class _ProofBuilder:
    """Builds proofs from a multiproof. Paths store integer digest ids until they are decoded."""

    def __init__(self, multiproof: pa.Table):
        self._fetched = defaultdict(dict)
        for node in multiproof.to_pylist():
            self._fetched[node["tree"], node["level"]][node["index"]] = node["digest"]
        self._digests: list[str | None] = [None]

    def climb(
        self, tree: int, width: int, known_nodes: Level, indexes: list[int]
    ) -> tuple[np.ndarray, str]:
        """Return each leaf's left and right sibling digest ids per level, and the root digest."""
        leaf_indexes = np.array(indexes)
        paths = np.full((len(leaf_indexes), tree_height(width), 2), _NO_SIBLING)
        for level in range(tree_height(width)):
            nodes = {**known_nodes, **self._fetched[tree, level]}
            node_indexes, sibling_indexes = sorted(nodes), (leaf_indexes >> level) ^ 1
            digest_ids = len(self._digests) + np.searchsorted(
                node_indexes, sibling_indexes
            )
            sibling_ids = np.where(
                np.isin(sibling_indexes, node_indexes), digest_ids, _NO_SIBLING
            )
            paths[np.arange(len(leaf_indexes)), level, sibling_indexes & 1] = (
                sibling_ids
            )
            self._digests.extend(nodes[index] for index in node_indexes)
            known_nodes = compute_parent_level(nodes)
        return paths, known_nodes[0]

    def spell_out(self, paths: list[np.ndarray]) -> pa.ListArray:
        """Decode paths of digest ids into an Arrow column of proofs."""
        lengths = np.concatenate([np.full(*path.shape[:2]) for path in paths])
        steps = np.concatenate([path.reshape(-1, 2) for path in paths])
        sibling_arrays = map(pa.array(self._digests, pa.string()).take, steps.T)
        return to_list_array(
            lengths, pa.StructArray.from_arrays(list(sibling_arrays), ["left", "right"])
        )
