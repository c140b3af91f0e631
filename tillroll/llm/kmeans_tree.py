"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """K-means tree with nodes in level order from root 0. ``first_child[i:i + 2]`` gives node i's range of children.

    ``reach`` is the expected maximum offset of a node's vectors from its centroid along any one direction. It makes
    high-variance internal nodes and low-variance leaves comparable in a single priority queue.
    """

    centroids: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Split a sample until each leaf has at most ``leaf_size`` vectors or only identical vectors."""
        rng = np.random.default_rng(0)
        nodes = [np.arange(len(sample))]
        centroids = []
        reach = []
        first_child = []
        for members in nodes:
            vectors = sample[members]
            centroids.append(vectors.mean(axis=0))
            reach.append(
                math.sqrt(2 * math.log(len(members)) * vectors.var(axis=0).mean())
            )
            first_child.append(len(nodes))
            if len(members) > leaf_size:
                labels = _kmeans(
                    vectors,
                    min(branching, math.ceil(2 * len(members) / leaf_size)),
                    rng,
                )
                if labels.min() < labels.max():
                    nodes.extend(
                        members[labels == label] for label in np.unique(labels)
                    )
        return cls(
            np.array(centroids), np.array(reach), np.array([*first_child, len(nodes)])
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, stop = self.first_child[node : node + 2]
            if start == stop:
                leaves[rows] = node
            else:
                labels = _find_nearest_centroids(
                    vectors[rows], self.centroids[start:stop]
                )
                stack.extend(
                    (start + label, rows[labels == label])
                    for label in np.unique(labels)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding nodes only as they are popped from the queue."""
        query_norm = math.sqrt(query @ query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.first_child.item(node)
            stop = self.first_child.item(node + 1)
            if start == stop:
                yield node
            else:
                scores = (
                    self.centroids[start:stop] @ query
                    + query_norm * self.reach[start:stop]
                )
                for entry in zip((-scores).tolist(), range(start, stop), strict=True):
                    heapq.heappush(queue, entry)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(2 * vectors @ centroids.T - (centroids**2).sum(axis=1), axis=1)


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm, initializing from distinct vectors so a frequent vector cannot seed every centroid."""
    _, unique_indices = np.unique(
        (vectors * rng.random(vectors.shape[1])).sum(axis=1), return_index=True
    )
    labels = _find_nearest_centroids(
        vectors, vectors[rng.permutation(unique_indices)[:k]]
    )
    for _ in range(_ITERATIONS):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        previous_labels, labels = labels, _find_nearest_centroids(vectors, centroids)
        if (previous_labels == labels).all():
            break
    return labels
