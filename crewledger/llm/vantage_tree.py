"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
if two points differ in ``r`` bits, their distances to the vantage point differ by at most ``r``.
A query therefore visits a subtree only if it falls inside it or within ``r`` of its boundary.

Distances over all 64 bits are so concentrated around 32 that two thirds of queries would visit
both subtrees. Each tree therefore uses a third of the bits, which allows a smaller search radius,
and a small forest of these trees still finds every near pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_TREES = 3
_NUM_SPLIT_CANDIDATES = 3


class MaskedHammingMetric(NamedTuple):
    """Hamming distance restricted to the bits in ``mask``, with a search ``radius``."""

    mask: np.uint64
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return the masked Hamming distance from each point to the vantage point."""
        return np.bitwise_count((points ^ vantage) & self.mask)


def build_forest_metrics(
    max_distance: int,
) -> list[tuple[MaskedHammingMetric, MaskedHammingMetric]]:
    """Return each tree's masked metric and a 64-bit fallback for points the mask cannot split.

    No near pair is missed: exceeding every mask's radius implies a distance above ``max_distance``.
    """
    num_trees = min(_NUM_TREES, max_distance + 1)
    masks = [
        sum(1 << bit for bit in range(tree_index, 64, num_trees))
        for tree_index in range(num_trees)
    ]
    full_metric = MaskedHammingMetric(np.uint64(2**64 - 1), max_distance)
    return [
        (
            MaskedHammingMetric(
                np.uint64(mask), (max_distance - tree_index) // num_trees
            ),
            full_metric,
        )
        for tree_index, mask in enumerate(masks)
    ]


@dataclass(frozen=True)
class Leaf:
    """A leaf node holding the indices of the points it was built from."""

    members: np.ndarray
    leaves: int = 1

    def route(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        overlap: bool,
        leaf_offset: int = 0,
    ) -> Iterator[tuple[int, "Leaf", np.ndarray]]:
        """Yield this leaf's index, the leaf, and the indices of the queries routed to it."""
        yield leaf_offset, self, query_indices

    def near_pairs(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and member indices of the pairs within ``max_distance`` on all 64 bits."""
        distances = np.bitwise_count(
            points[self.members, None] ^ queries[query_indices]
        )
        member_pos, query_pos = np.divmod(
            np.flatnonzero(distances <= max_distance), len(query_indices)
        )
        return query_indices[query_pos], self.members[member_pos]


@dataclass(frozen=True)
class Node:
    """An internal node. Points within ``boundary`` of ``vantage`` go inside, the rest outside."""

    view: MaskedHammingMetric
    vantage: np.uint64
    boundary: int
    inside: "Node | Leaf"
    outside: "Node | Leaf"
    leaves: int

    def route(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        overlap: bool,
        leaf_offset: int = 0,
    ) -> Iterator[tuple[int, Leaf, np.ndarray]]:
        """Route the queries at ``query_indices`` down the tree and yield each leaf they reach.

        Without ``overlap``, a query reaches only the leaf it would be assigned to. With it, a
        query reaches every leaf that cannot be pruned by the triangle inequality.
        """
        distances = self.view.distances(queries[query_indices], self.vantage)
        margin = self.view.radius if overlap else 0
        inside_indices = query_indices[distances <= self.boundary + margin]
        outside_indices = query_indices[distances + margin > self.boundary]
        if len(inside_indices):
            yield from self.inside.route(queries, inside_indices, overlap, leaf_offset)
        if len(outside_indices):
            yield from self.outside.route(
                queries, outside_indices, overlap, leaf_offset + self.inside.leaves
            )


def build_tree(
    points: np.ndarray,
    metrics: Sequence[MaskedHammingMetric],
    leaf_size: int,
    members: np.ndarray | None = None,
) -> Node | Leaf:
    """Build a tree over distinct points, with at most ``leaf_size`` points per leaf."""
    members = np.arange(len(points)) if members is None else members
    if len(members) <= leaf_size:
        return Leaf(members)
    metric, vantage, boundary = _choose_split(points[members], metrics)
    is_inside = metric.distances(points[members], vantage) <= boundary
    inside = build_tree(points, metrics, leaf_size, members[is_inside])
    outside = build_tree(points, metrics, leaf_size, members[~is_inside])
    return Node(
        metric, vantage, boundary, inside, outside, inside.leaves + outside.leaves
    )


def _choose_split(
    points: np.ndarray, metrics: Sequence[MaskedHammingMetric]
) -> tuple[MaskedHammingMetric, np.uint64, int]:
    """Return the most balanced candidate split, trying metrics until each side has at least 10%."""
    best_split, best_size = None, -1
    for metric in metrics:
        for vantage in points[:: -(-len(points) // _NUM_SPLIT_CANDIDATES)]:
            inside_counts = np.cumsum(np.bincount(metric.distances(points, vantage)))
            smaller_sizes = np.minimum(inside_counts, len(points) - inside_counts)
            boundary = int(smaller_sizes.argmax())
            if smaller_sizes[boundary] > best_size:
                best_split = (metric, vantage, boundary)
                best_size = smaller_sizes[boundary]
        if 10 * best_size >= len(points):
            break
    return best_split
