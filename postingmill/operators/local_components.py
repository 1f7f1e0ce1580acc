"""Connected components over the edges of a single partition.

The module is serialized to executors by value, so it imports nothing from this package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def compute_component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its connected component."""
    parent = np.arange(node_count)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def find_component_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert edges (a, a_rank, b, b_rank) into rows of (node, leader_rank, leader).

    ``leader`` is the component root: the lowest-ranked node reachable through these edges.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    endpoints = endpoints.dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )

    codes_by_rank = np.argsort(ranks)
    left, right = np.split(np.argsort(codes_by_rank)[codes], 2)
    root_codes = codes_by_rank[
        compute_component_labels(left, right, len(codes_by_rank))
    ]
    yield pa.record_batch(
        {
            "node": endpoints.dictionary.take(codes_by_rank),
            "leader_rank": ranks[root_codes],
            "leader": endpoints.dictionary.take(root_codes),
        }
    )
