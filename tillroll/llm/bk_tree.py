"""A BK-tree over 64-bit fingerprints, stored in two flat arrays for vectorized batch search.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973). A node has at most one child per
Hamming distance, and that child's entire subtree is at that distance from the node. By the triangle inequality, a
query at distance d from the node can only match in subtrees with edge distances from d - radius to d + radius.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_DISTANCES = 65


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """BK-tree with ``nodes`` in level order. ``edges[i]`` encodes the edge to node i + 1 as 65 * parent + distance."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree level by level from one or more distinct fingerprints."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming(pending, nodes[parents])
            new_edges, first_indices, child_offsets = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_offsets, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs within Hamming distance ``radius``, as two parallel arrays."""
        # Edges are sorted, so the children within a distance range are contiguous.
        first_child = 1 + np.cumsum(
            np.bincount(self.edges + 1, minlength=len(self.nodes) * _NUM_DISTANCES + 1)
        )
        node_ids = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_fingerprints = [queries[:0]]
        while len(node_ids):
            distance = hamming(queries, self.nodes[node_ids])
            is_match = distance <= radius
            matched_queries.append(queries[is_match])
            matched_fingerprints.append(self.nodes[node_ids[is_match]])
            start = first_child[
                node_ids * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            count = (
                first_child[
                    node_ids * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                - start
            )
            queries = np.repeat(queries, count)
            node_ids = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(
                len(queries)
            )
        return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)
