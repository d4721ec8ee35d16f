"""Union-find over a task's local rows, so it can emit a spanning forest instead of every edge."""

import numpy as np


class UnionFind:
    """Disjoint sets over `range(size)`. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member's set, with path compression."""
        roots = self._parent[members]
        while not np.array_equal(roots, parents := self._parent[roots]):
            self._parent[members] = roots = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]`, for every `i`."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
