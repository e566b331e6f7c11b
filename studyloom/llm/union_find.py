"""Vectorised union-find for reducing a task's edges to a spanning forest."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(size)``, each rooted at its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parent = self._parent
        while not np.array_equal(parent_nodes := parent[nodes], nodes):
            parent[nodes] = parent[parent_nodes]
            nodes = parent[nodes]
        return nodes

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = self.roots(src), self.roots(dst)
            roots_differ = src != dst
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self._parent, np.maximum(src, dst), np.minimum(src, dst))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self._parent != np.arange(len(self._parent)))
        return nodes, self.roots(nodes)
