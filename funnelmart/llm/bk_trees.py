"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it, and all their descendants are at that
same distance from it. A query at distance d from a node therefore only follows the edges from
d - radius to d + radius (Burkhard and Keller, "Some approaches to best-match file searching").
"""

from collections.abc import Iterator

import numpy as np

from funnelmart.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
# Maximum number of (query, node) pairs per search iteration, to bound memory usage.
_SEARCH_BATCH_SIZE = 1 << 16


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(values: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per consecutive segment of ``values`` and return each value's parent index.

    ``tree_sizes`` gives the segment lengths, and parent indices are relative to the segment. The
    first value of each segment is the root, with parent -1.
    """
    roots = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes)
    parents = np.full(len(values), -1)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    current_nodes = roots[pending]
    while len(pending):
        edge_keys = current_nodes * _NUM_DISTANCES + _hamming_distance(
            values[pending], values[current_nodes]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        parents[children] = current_nodes[first_indices] - roots[children]
        current_nodes = children[inverse_indices]
        pending, current_nodes = (
            pending[current_nodes != pending],
            current_nodes[current_nodes != pending],
        )
    return parents


class BKForest:
    """Search index over the trees built by ``build_bk_trees``."""

    def __init__(self, values: np.ndarray, parents: np.ndarray, tree_sizes: np.ndarray):
        self._values = values
        self._roots = lengths_to_offsets(tree_sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_indices = (parents + np.repeat(self._roots, tree_sizes))[children]
        distances = _hamming_distance(values[children], values[parent_indices])
        self._children = children[np.lexsort([distances, parent_indices])]
        self._first_child = lengths_to_offsets(
            np.bincount(parent_indices, minlength=len(values))
        )
        # Prefix sums: entry [n, d] is the number of node n's edges with distance less than d.
        self._shorter = np.zeros((len(values), _NUM_DISTANCES + 1), np.uint8)
        self._shorter[parent_indices, distances + 1] = 1
        np.cumsum(self._shorter, axis=1, dtype=np.uint8, out=self._shorter)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, value indices) within ``radius`` in each query's tree."""
        stack = [(np.arange(len(queries)), self._roots[tree_indices])]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _SEARCH_BATCH_SIZE:
                stack.append(
                    (query_indices[_SEARCH_BATCH_SIZE:], nodes[_SEARCH_BATCH_SIZE:])
                )
                query_indices = query_indices[:_SEARCH_BATCH_SIZE]
                nodes = nodes[:_SEARCH_BATCH_SIZE]
            distances = _hamming_distance(queries[query_indices], self._values[nodes])
            yield query_indices[distances <= radius], nodes[distances <= radius]
            edge_offsets = self._shorter[nodes, np.maximum(distances - radius, 0)]
            edge_counts = (
                self._shorter[nodes, np.minimum(distances + radius + 1, _NUM_DISTANCES)]
                - edge_offsets
            )
            if edge_counts.any():
                edges = concat_ranges(
                    self._first_child[nodes] + edge_offsets, edge_counts
                )
                stack.append(
                    (np.repeat(query_indices, edge_counts), self._children[edges])
                )
