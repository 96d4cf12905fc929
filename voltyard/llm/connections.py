"""Vectorized union-find for the edges found within a single task."""

import numpy as np


class UnionFind:
    """Disjoint sets over the nodes ``0`` to ``n_nodes - 1``."""

    def __init__(self, n_nodes: int):
        self._parents = np.arange(n_nodes)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, the smallest node in its set, applying path compression."""
        roots = self._parents[nodes]
        while (roots != (parents := self._parents[roots])).any():
            self._parents[nodes] = roots = parents
        return roots

    def add(self, edges: np.ndarray) -> None:
        while len(edges):
            edges = np.sort(self.roots(edges))
            edges = edges[edges[:, 0] < edges[:, 1]]
            np.minimum.at(self._parents, edges[:, 1], edges[:, 0])

    def forest(self) -> np.ndarray:
        """Return a forest with the same components as the added edges: one (node, root) pair per non-root node."""
        nodes = np.flatnonzero(self._parents != np.arange(len(self._parents)))
        return np.column_stack([nodes, self.roots(nodes)])
