"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

A node splits fingerprints by their Hamming distance to a vantage point. By the triangle inequality,
two fingerprints within ``r`` bits of each other differ by at most ``r`` in that distance, so a
query descends into the opposite subtree only when it is within ``r`` of the node's boundary.

Distances between unrelated fingerprints concentrate around 32, so at radius 4 most are within range
of the boundary and a single tree prunes poorly. A forest does better: with three trees that each
cover a third of the bits, any pair within radius 4 differs by at most one bit in at least one tree,
so searching each tree at radius 1 has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
_VANTAGE_CANDIDATES = 4
_MIN_BRANCH_SHARE = 0.1


class View(NamedTuple):
    """A bit mask for computing Hamming distance, and the search radius within those bits."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


def build_forest_views(n_trees: int, max_distance: int) -> list[View]:
    """Build views such that any pair within ``max_distance`` is within some view's radius."""
    bounds = [64 * tree // n_trees for tree in range(n_trees + 1)]
    return [
        View(2**high - 2**low, max_distance // n_trees)
        for low, high in pairwise(bounds)
    ]


@dataclass(frozen=True)
class _Node:
    """An internal node. Points within ``boundary`` of ``vantage`` belong to ``inner``.

    Leaves are represented by their integer ids.
    """

    view: View
    vantage: np.uint64
    boundary: int
    inner: _Node | int
    outer: _Node | int


class VantageTree:
    """A vantage-point tree with at most ``leaf_size`` distinct training ``points`` per leaf.

    When points are too similar within the view to split evenly, as with near-duplicates, the node
    falls back to comparing whole fingerprints at the full ``max_distance``.
    """

    def __init__(
        self, points: np.ndarray, view: View, max_distance: int, leaf_size: int
    ):
        leaf_ids = count()

        def build(points: np.ndarray) -> _Node | int:
            if len(points) <= leaf_size:
                return next(leaf_ids)
            for node_view in (view, View(_ALL_BITS, max_distance)):
                vantage, boundary, smaller_share = _find_balanced_split(
                    points, node_view
                )
                if smaller_share >= _MIN_BRANCH_SHARE:
                    break
            is_inner = node_view.distances(points, vantage) <= boundary
            return _Node(
                node_view,
                vantage,
                boundary,
                build(points[is_inner]),
                build(points[~is_inner]),
            )

        self._root = build(np.unique(points))

    def search(
        self, points: np.ndarray, as_residents: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the id of each leaf reached, with the indices of its member and probe points.

        A member is assigned to exactly one leaf; a probe is routed to every leaf that could contain
        a neighbour. Points start as members if ``as_residents`` is true, and as probes otherwise.
        Members also probe across boundaries, but only from inner to outer, so that each pair of
        members is compared once.
        """
        all_indices = np.arange(len(points))
        no_indices = np.arange(0)
        members, probes = (
            (all_indices, no_indices) if as_residents else (no_indices, all_indices)
        )
        stack = [(self._root, members, probes)]
        while stack:
            node, members, probes = stack.pop()
            if not len(members) + len(probes):
                continue
            if not isinstance(node, _Node):
                yield node, members, probes
                continue
            boundary, radius = node.boundary, node.view.radius
            member_dists = node.view.distances(points[members], node.vantage)
            probe_dists = node.view.distances(points[probes], node.vantage)
            is_inner = member_dists <= boundary
            near_boundary = members[is_inner & (member_dists > boundary - radius)]
            outer_probes = np.concatenate(
                [near_boundary, probes[probe_dists > boundary - radius]]
            )
            stack.append(
                (
                    node.inner,
                    members[is_inner],
                    probes[probe_dists <= boundary + radius],
                )
            )
            stack.append((node.outer, members[~is_inner], outer_probes))


def _find_balanced_split(
    points: np.ndarray, view: View
) -> tuple[np.uint64, int, float]:
    """Return the most balanced split's vantage point, boundary and smaller branch share."""
    candidates = points[:: -(-len(points) // _VANTAGE_CANDIDATES)]
    histograms = [
        np.bincount(view.distances(points, pivot), minlength=65) for pivot in candidates
    ]
    inner_share = np.cumsum(histograms, axis=1) / len(points)
    smaller_share = np.minimum(inner_share, 1 - inner_share)
    best, boundary = np.unravel_index(smaller_share.argmax(), smaller_share.shape)
    return candidates[best], int(boundary), smaller_share[best, boundary]
