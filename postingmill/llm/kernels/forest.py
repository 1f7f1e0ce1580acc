"""Random projection trees and exact nearest-neighbour search over small batches of vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Well above the relative rounding error of a squared distance computed from dot products.
_ROUNDING_MARGIN = 1e-10


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees of hyperplanes, where node n has children 2n and 2n + 1.

    ``normals`` has shape (trees, leaves per tree, dimensions). Leaf IDs are consecutive across
    all trees.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Self:
        """Split each node at the median projection onto the line through two of its points, chosen at random."""
        rng = np.random.default_rng(seed)
        normals = rng.normal(size=(trees, 1 << depth, sample.shape[1]))
        thresholds = np.zeros(normals.shape[:2])
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 1 << depth):
                points = node_points.pop(node)
                normal = normals[tree, node]
                if len(points) > 1:
                    direction = np.subtract(
                        *points[rng.choice(len(points), 2, replace=False)]
                    )
                    normal[:] = direction if direction.any() else normal
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                thresholds[tree, node] = np.median(projections) if len(points) else 0.0
                above = projections > thresholds[tree, node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~above],
                    points[above],
                )
        return cls(normals, thresholds)

    @property
    def leaf_count(self) -> int:
        """The total number of leaves across all trees."""
        return self.cuts.size

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector (row) in each tree (column)."""
        trees, leaves_per_tree = self.cuts.shape
        leaf_ids = np.empty((len(vectors), trees), np.int32)
        for tree in range(trees):
            node = np.ones(len(vectors), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + (projections > self.cuts[tree, node])
            leaf_ids[:, tree] = (tree - 1) * leaves_per_tree + node
        return leaf_ids

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using a priority queue shared by all trees.

        A branch's cost is the sum of squared distances to the hyperplanes that separate it from
        the query, so the search continues in whichever tree has the smallest accumulated margin.
        """
        trees, leaves_per_tree = self.cuts.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(query @ self.normals[tree, node] - self.cuts[tree, node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Return (query_id, vec_id, score) for each query's ``k`` nearest neighbours.

    Vectors with the query's own ID are excluded. A matrix product prunes vectors that are clearly
    too distant; the rest are reranked by exact Euclidean distance, with ties broken by smaller ID.
    """
    squared_norms = np.square(vectors).sum(axis=1)
    approx_scores = squared_norms - 2 * queries @ vectors.T
    not_self = query_ids[:, None] != vector_ids
    approx_scores[~not_self] = np.inf
    kth = min(k, len(vector_ids)) - 1
    tolerance = _ROUNDING_MARGIN * (
        squared_norms.max() + np.square(queries).sum(axis=1)
    )
    is_candidate = not_self & (
        approx_scores
        <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
    )

    neighbour_ids, scores = [], []
    for query, candidates in zip(
        queries, map(np.flatnonzero, is_candidate), strict=True
    ):
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort((vector_ids[candidates], distances))[:k]
        neighbour_ids.append(vector_ids[candidates[top_k]])
        scores.append(distances[top_k])
    return {
        "query_id": np.repeat(query_ids, [len(top_k) for top_k in neighbour_ids]),
        "vec_id": np.concatenate(neighbour_ids),
        "score": np.concatenate(scores),
    }
