"""Approximate nearest neighbour search by inner product, using a k-means tree with distributed leaves.

The tree is fitted on a bounded sample and broadcast, then every vector is assigned to a leaf. Each query traverses
the tree locally and is shuffled only to the blocks containing its leaves. The number of leaves to visit is calibrated
against brute-force results for a sample of queries, and increased until the target recall is reached.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillroll.llm.kmeans_tree import KMeansTree
from tillroll.llm.tasks import lengths_to_offsets, broadcast_factory
from tillroll.operators.joins import prepare_lookup
from tillroll.session import shuffle_partitions
from tillroll.sources.folders import checkpoint_reliably

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, leaf int, score double"


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query as ``(query_id, rank, vec_id, score)``.

    Both inputs have columns ``(vec_id, embedding)``. The score is the exact inner product in double precision, ranks
    start at 1, and ties go to the smaller id. A query never matches its own id, and matches all other vectors if there
    are fewer than ``k``. Rows are dropped if the id is null, or if the vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector.
    The result is empty if either input is empty.
    """
    index = VectorIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    log.info("Visiting %d leaves a query, for a measured recall of %.3f", *calibration)
    return index.search(queries, k, calibration.visits)


class Calibration(NamedTuple):
    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index. ``members`` holds ``(vec_id, embedding, leaf)``, and ``sizes`` the row count per node."""

    tree: KMeansTree
    members: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 32,
        leaf_size: int = 64,
        sample_values: int = 1 << 21,
    ) -> Self:
        """Index all vectors, fitting the tree on a hash-based sample of about ``sample_values`` components in total."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 1
        valid_vectors = checkpoint_reliably(_prepare_vectors(vectors, dimensions))
        sample = _sample_vectors(valid_vectors, max(sample_values // dimensions, 1))
        tree = KMeansTree.fit(
            _to_matrix(sample["embedding"]) if len(sample) else np.zeros((1, 1)),
            branching,
            leaf_size,
        )
        get_tree = _broadcast_tree(valid_vectors.sparkSession, tree)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(get_tree().leaves_of(_to_matrix(embeddings)))

        members = checkpoint_reliably(
            valid_vectors.withColumn(
                "leaf", arrow_udf(assign_leaves, "int")("embedding")
            )
        )
        sizes = np.zeros(len(tree.centroids), np.int64)
        for leaf, size in members.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return cls(tree, members, sizes)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> Calibration:
        """Estimate the number of leaf visits needed to reach ``recall``, using up to ``sample_size`` queries."""
        if not 0 < recall <= 1:
            raise ValueError("The recall must be above 0 and at most 1")
        sample = _sample_vectors(
            _prepare_vectors(queries, self.tree.centroids.shape[1]), sample_size
        )
        required_visits = []
        if len(sample):
            true_leaves = defaultdict(list)
            for row in _brute_force_search(self.members, sample, k).collect():
                true_leaves[row.query_id].append(row.leaf)
            for query_id, query in zip(
                sample["vec_id"].to_pylist(),
                _to_matrix(sample["embedding"]),
                strict=True,
            ):
                leaf_ranks = {
                    leaf: rank
                    for rank, leaf in enumerate(self.tree.best_bins(query), 1)
                }
                required_visits.extend(
                    leaf_ranks[leaf] for leaf in true_leaves[query_id]
                )
        visits = 1
        required_visits = np.array(required_visits or [1])
        while (measured_recall := np.mean(required_visits <= visits).item()) < recall:
            visits = math.ceil(visits * 1.05)
        return Calibration(visits, measured_recall)

    def search(
        self, queries: DataFrame, k: int, visits: int, block_rows: int = 8192
    ) -> DataFrame:
        """Return each query's top ``k`` matches in its first ``visits`` leaves, visiting more if needed to find ``k``.

        Each task compares about ``block_rows`` vectors with as many queries. Small leaves share a block, large leaves
        are split across blocks, and blocks that receive more than ``block_rows`` queries are replicated.
        """
        spark = self.members.sparkSession
        queries = _prepare_vectors(queries, self.tree.centroids.shape[1])
        probes = checkpoint_reliably(
            _route_queries(
                queries,
                _broadcast_tree(spark, self.tree),
                self.sizes,
                k,
                visits,
                block_rows,
            )
        )
        tile_counts = prepare_lookup(
            probes.groupBy("block").agg(ceil(count("*") / block_rows).alias("tiles"))
        )
        probes = probes.join(tile_counts, "block").withColumn(
            "tile", pmod(xxhash64("vec_id"), "tiles")
        )

        leaves = {
            "leaf": np.arange(len(self.sizes)),
            "start": lengths_to_offsets(self.sizes)[:-1],
            "size": self.sizes,
        }
        block = floor((col("start") + pmod(xxhash64("vec_id"), "size")) / block_rows)
        blocks = self.members.join(
            broadcast(spark.createDataFrame(pa.table(leaves))), "leaf"
        )
        blocks = blocks.select(
            "vec_id", "embedding", "leaf", block.alias("block")
        ).join(tile_counts, "block")
        blocks = blocks.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        ).drop("tiles")

        def search_block(block_queries: pa.Table, members: pa.Table) -> pa.Table:
            members = members.sort_by("leaf")
            batches = [
                block_queries.slice(start, _QUERY_BATCH_SIZE)
                for start in range(0, len(block_queries) or 1, _QUERY_BATCH_SIZE)
            ]
            return pa.concat_tables(
                _best(batch, members, k, batch["leaves"]) for batch in batches
            )

        grouped = (
            probes.drop("tiles")
            .groupBy("block", "tile")
            .cogroup(blocks.groupBy("block", "tile"))
        )
        return _rank_top_k(
            grouped.applyInArrow(search_block, _CANDIDATE_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _prepare_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample vectors by id hash. Ids are selected first to keep embeddings out of the single task that merges them."""
    sampled_ids = vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(size)
    return vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _broadcast_tree(spark: SparkSession, tree: KMeansTree) -> Callable[[], KMeansTree]:
    return broadcast_factory(spark, KMeansTree, *astuple(tree))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _route_queries(
    queries: DataFrame,
    get_tree: Callable[[], KMeansTree],
    sizes: np.ndarray,
    k: int,
    visits: int,
    block_rows: int,
) -> DataFrame:
    """Return a ``(vec_id, embedding, block, leaves)`` row for each query and each block containing leaves it visits."""
    leaf_offsets = lengths_to_offsets(sizes).tolist()

    def get_leaves_by_block(query: np.ndarray) -> dict[int, list[int]]:
        leaves_by_block = defaultdict(list)
        n_candidates = 0
        for n_visited, leaf in enumerate(get_tree().best_bins(query), 1):
            start = leaf_offsets[leaf]
            stop = leaf_offsets[leaf + 1]
            if start < stop:
                for block in range(start // block_rows, (stop - 1) // block_rows + 1):
                    leaves_by_block[block].append(leaf)
            n_candidates += stop - start
            if n_visited >= visits and n_candidates > k:
                break
        return leaves_by_block

    def route(embeddings: pa.Array) -> pa.Array:
        routes_type = pa.list_(
            pa.struct({"block": pa.int64(), "leaves": pa.list_(pa.int32())})
        )
        return pa.concat_arrays(
            [
                pa.array([list(get_leaves_by_block(row).items())], routes_type)
                for row in _to_matrix(embeddings)
            ]
        )

    routes = arrow_udf(route, "array<struct<block:long,leaves:array<int>>>")(
        "embedding"
    )
    # Queries are small but expensive to route, so set the partition count explicitly rather than by data size.
    repartitioned = queries.repartition(
        shuffle_partitions(queries.sparkSession), xxhash64("vec_id")
    )
    return repartitioned.select("vec_id", "embedding", inline_outer(routes))


def _brute_force_search(members: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    broadcast_queries = members.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(broadcast_queries.value, pa.table(batch), k).to_batches()

    return _rank_top_k(members.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _best(
    queries: pa.Table, members: pa.Table, k: int, leaves: pa.ChunkedArray | None = None
) -> pa.Table:
    """Return the top ``k`` members for each query.

    If ``leaves`` is given, each query searches only its own leaves, and ``members`` must be sorted by leaf.
    """
    query_ids, ids, leaf_ids = (
        np.asarray(values)
        for values in (queries["vec_id"], members["vec_id"], members["leaf"])
    )
    rows = np.empty(0, np.int64)
    cols = np.empty(0, np.int64)
    scores = np.empty(0)
    if len(queries) and len(members):
        left = _to_matrix(queries["embedding"])
        right = _to_matrix(members["embedding"])
        approx_scores = (
            left @ right.T
            if leaves is None
            else _compute_leaf_inner_products(
                left, leaves.combine_chunks(), right, leaf_ids
            )
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        rows, cols, scores = _rescore_top_k(left, right, ids, approx_scores, k)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[cols],
            "leaf": leaf_ids[cols],
            "score": scores,
        }
    )


def _compute_leaf_inner_products(
    queries: np.ndarray,
    query_leaves: pa.Array,
    vectors: np.ndarray,
    vector_leaves: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its leaves. All other entries are ``-inf``."""
    query_indices = np.asarray(pc.list_parent_indices(query_leaves))
    flat_leaves = np.asarray(pc.list_flatten(query_leaves))
    leaf_order = np.argsort(flat_leaves, kind="stable")
    unique_leaves, leaf_starts = np.unique(flat_leaves[leaf_order], return_index=True)
    products = np.full((len(queries), len(vectors)), -np.inf)
    for leaf, rows in zip(
        unique_leaves, np.split(query_indices[leaf_order], leaf_starts[1:]), strict=True
    ):
        start, stop = np.searchsorted(vector_leaves, [leaf, leaf + 1])
        products[rows, start:stop] = queries[rows] @ vectors[start:stop].T
    return products


def _rescore_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and exact values of each row's ``k`` largest inner products.

    Rounding in a matrix product varies by position, which would break ties between equal vectors arbitrarily.
    Every possible top-k candidate is therefore rescored by summing in component order.
    """
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    effective_k = min(k, len(vectors))
    thresholds = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    rows, cols = np.nonzero(
        (approx_scores >= thresholds[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for left, right in zip(queries.T, vectors.T, strict=True):
        scores += left[rows] * right[cols]
    top_k = np.lexsort((ids[cols], -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return rows[top_k], cols[top_k], scores[top_k]
