import math
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.compare import assert_rows, get_sample_data_dir
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tillroll.llm.kmeans_tree import KMeansTree
from tillroll.llm.neighbours import VectorIndex, nearest_neighbours
from tillroll.llm.queries import nearest_embeddings


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, list(rows), "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    """Return the exact top-k neighbours and scores for each query, using each vector's index as its id."""
    vectors = np.asarray(vectors, np.float32).astype(np.float64)
    ground_truth = {}
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        ground_truth[query_id] = {vec_id: scores[vec_id].item() for vec_id in top_k}
    return ground_truth


def compute_recall(result_df, ground_truth):
    """Return recall, asserting that each query has a full, sorted result list and true neighbours have exact scores."""
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append(row)
        assert (
            row.score == ground_truth[row.query_id].get(row.vec_id, row.score)
            and row.vec_id != row.query_id
        )
    for query_id, top_k in ground_truth.items():
        assert [row.rank for row in neighbours[query_id]] == list(
            range(1, len(top_k) + 1)
        )
        assert neighbours[query_id] == sorted(
            neighbours[query_id], key=lambda row: (-row.score, row.vec_id)
        )
    hits = sum(
        len(top_k.keys() & {row.vec_id for row in neighbours[query_id]})
        for query_id, top_k in ground_truth.items()
    )
    return hits / sum(map(len, ground_truth.values()))


def test_best_bins_yields_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(500, 4))
    tree = KMeansTree.fit(sample, branching=3, leaf_size=8)
    leaves = np.flatnonzero(np.diff(tree.first_child) == 0).tolist()
    assert sorted(tree.best_bins(sample[0])) == leaves and len(leaves) > 60
    assert set(tree.leaves_of(sample)) <= set(leaves)


def test_recall_on_sample_embeddings(spark):
    vectors = [
        row["embedding"]
        for row in sorted(
            read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
        )
    ]
    ground_truth = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert (
        compute_recall(
            nearest_embeddings(spark, get_sample_data_dir("sf0.1")), ground_truth
        )
        >= 0.9
    )


def test_clustered_vectors_reach_high_recall_on_held_out_queries_with_few_leaf_visits(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.2, (6000, 16)
    )
    vectors *= rng.uniform(0.5, 1.5, (6000, 1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, sample_values=3000 * 16)
    visits, _ = index.calibrate(embeddings_df.where("vec_id % 20 = 1"), 10, recall=0.95)
    assert index.sizes.sum() == 6000 and visits < 0.1 * np.count_nonzero(index.sizes)
    neighbours_df = index.search(embeddings_df.where("vec_id % 20 = 0"), 10, visits)
    assert (
        compute_recall(
            neighbours_df, brute_force_neighbours(vectors, range(0, 6000, 20), 10)
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_skewed_vectors_and_small_blocks(
    spark, either_size
):
    vectors = np.random.default_rng(2).normal(size=(300, 37))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = VectorIndex.build(embeddings_df, branching=4, leaf_size=8).search(
        embeddings_df, 5, visits=10**6, block_rows=64
    )
    assert (
        compute_recall(neighbours_df, brute_force_neighbours(vectors, range(300), 5))
        == 1
    )


def test_search_visits_extra_leaves_until_k_neighbours_are_found(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(80, 3)).tolist())
    )
    assert (
        VectorIndex.build(embeddings_df, branching=2, leaf_size=2)
        .search(embeddings_df, 20, visits=1)
        .count()
        == 80 * 20
    )


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [9.0, 9.0, 9.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL"),
    )
    assert_rows(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], [(0, [1.0])]), ([(0, [1.0])], []), ([(0, [1.0])], [(0, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, vectors), make_embeddings_df(spark, queries)
        ).collect()
        == []
    )
