"""An M-tree for exact maximum inner product search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with an extra component that places
it on a sphere, and queries are padded with 0. On the sphere, a larger inner product is equivalent
to a smaller Euclidean distance. Distances are only used for traversal order and pruning; scores
are computed and compared as integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Relative tolerance on pruning bounds, to allow for floating-point error in distances.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Leaves hold data vectors; internal nodes hold pivots (routing objects)."""

    is_leaf: bool
    # Vector ids in a leaf, or child page indices in an internal node.
    targets: np.ndarray
    vectors: np.ndarray
    # Distance from each entry to this page's parent pivot.
    parent_distances: np.ndarray
    covering_radii: np.ndarray


class MTree(NamedTuple):
    """An M-tree index. ``pages[0]`` is the root, whose only entry is the maximum-norm vector."""

    pages: Sequence[Page]

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load a balanced tree from one or more vectors, with up to ``page_size`` per page."""
        squared_norms = (vectors * vectors).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages: list[Page | None] = []

        def add_internal_page(
            parent: int, groups: list[np.ndarray], pivots: list[int]
        ) -> int:
            page_index = len(pages)
            pages.append(None)
            children = np.array([add_subtree(*entry) for entry in zip(pivots, groups)])
            radii = [
                _distances(points[g], points[p]).max() for p, g in zip(pivots, groups)
            ]
            distances = _distances(points[pivots], points[parent])
            pages[page_index] = Page(
                False, children, vectors[pivots], distances, np.array(radii)
            )
            return page_index

        def add_subtree(parent: int, indices: np.ndarray) -> int:
            if len(indices) > page_size:
                groups = _partition_points(
                    points, indices, min(page_size, -(-len(indices) // page_size))
                )
                return add_internal_page(
                    parent, groups, [_nearest_to_centroid(points, g) for g in groups]
                )
            distances = _distances(points[indices], points[parent])
            pages.append(
                Page(
                    True,
                    ids[indices],
                    vectors[indices],
                    distances,
                    np.zeros(len(indices)),
                )
            )
            return len(pages) - 1

        add_internal_page(
            squared_norms.argmax(), [np.arange(len(ids))], [squared_norms.argmax()]
        )
        return cls(pages)

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[list[tuple[int, int]], int]:
        """Return the top ``k`` (id, score) pairs and the number of inner products computed.

        ``exclude_id`` is omitted from the results. Pages are visited best-first, ordered by the
        lower bound on their distance to the query.
        """
        max_norm_vector = self.pages[0].vectors[0]
        squared_norm_sum = float(query @ query) + float(
            max_norm_vector @ max_norm_vector
        )
        epsilon = _TOLERANCE * math.sqrt(squared_norm_sum)
        # Store (-score, id) pairs so that an ascending sort ranks the best match first.
        top_k: list[tuple[int, int]] = []
        search_radius, num_products = math.inf, 0
        queue = [(0.0, 0, 0.0)]
        while queue and queue[0][0] <= search_radius:
            _, page_index, pivot_distance = heapq.heappop(queue)
            is_leaf, targets, vectors, parent_distances, radii = self.pages[page_index]
            in_range = (
                np.abs(parent_distances - pivot_distance) - radii <= search_radius
            )
            if not in_range.all():
                targets = targets[in_range]
                vectors = vectors[in_range]
                radii = radii[in_range]
            scores = vectors @ query
            num_products += len(scores)
            if not is_leaf:
                distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))
                for lower_bound, child, distance in zip(
                    distances - radii, targets, distances
                ):
                    if lower_bound <= search_radius:
                        heapq.heappush(
                            queue, (float(lower_bound), int(child), float(distance))
                        )
            elif (
                is_candidate := scores
                >= (-top_k[-1][0] if len(top_k) == k else -math.inf)
            ).any():
                is_candidate &= targets != exclude_id
                candidates = zip(
                    (-scores[is_candidate]).tolist(), targets[is_candidate].tolist()
                )
                top_k = sorted([*top_k, *candidates])[:k]
                if len(top_k) == k:
                    search_radius = (
                        math.sqrt(max(squared_norm_sum + 2.0 * top_k[-1][0], 0))
                        + epsilon
                    )
        return [(vector_id, -neg_score) for neg_score, vector_id in top_k], num_products


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _nearest_to_centroid(points: np.ndarray, indices: np.ndarray) -> int:
    return indices[_distances(points[indices], points[indices].mean(axis=0)).argmin()]


def _partition_points(
    points: np.ndarray, indices: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Recursively bisect ``indices`` into ``num_groups`` evenly sized, well-separated clusters."""
    if num_groups == 1:
        return [indices]
    subset = points[indices]
    split = len(indices) * (num_groups // 2) // num_groups
    seed_point = subset[_distances(subset, subset[0]).argmax()]
    order = np.argsort(
        subset @ (subset[_distances(subset, seed_point).argmax()] - seed_point)
    )
    for _ in range(2):
        order = np.argsort(
            subset
            @ (subset[order[split:]].mean(axis=0) - subset[order[:split]].mean(axis=0))
        )
    left = indices[order[:split]]
    right = indices[order[split:]]
    return _partition_points(points, left, num_groups // 2) + _partition_points(
        points, right, num_groups - num_groups // 2
    )
