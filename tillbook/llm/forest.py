"""Union-find that reduces a task's links to at most one per node while preserving connectivity."""

import numpy as np


class UnionFind:
    """Vectorized union-find over the rows of a block. Rows with the same id map to the same node."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node_of_row = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union each left row with the corresponding right row."""
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in each row's connected component."""
        return self._ids[self._roots[self._node_of_row]]
