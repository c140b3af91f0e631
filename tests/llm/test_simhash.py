import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tests.builders import make_dataframe
from tests.compare import assert_rows, get_sample_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import bk_tree, simhash
from tillroll.llm.bk_tree import BKTree
from tillroll.llm.queries import near_duplicate_groups


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Return the smallest index in each fingerprint's connected component, using all-pairs comparison."""
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        for node in queue:
            neighbours = [
                i
                for i, value in enumerate(fingerprints)
                if (value ^ fingerprints[node]).bit_count() <= radius
            ]
            queue.extend(
                neighbour for neighbour in neighbours if neighbour not in component_ids
            )
            component_ids |= dict.fromkeys(neighbours, root)
    return [component_ids[node] for node in range(len(fingerprints))]


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def generate_clustered_fingerprints(count):
    """Generate fingerprints using random walks that flip up to five bits per step.

    The output includes duplicates, chains, near misses and one dense cluster.
    """
    rng = random.Random(1)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        value = rng.choice(
            [rng.getrandbits(64), values[-1], rng.choice(values), values[1]]
        )
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        values.append(value)
    return values


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 2**64 - 1) | st.integers(0, 255), min_size=1),
    st.integers(0, 64),
)
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    nodes, probes = list(values), [*values, 2**64 - 2]
    matches = BKTree.of(to_int64(nodes)).search(to_int64(probes), radius)
    expected = [
        (probe, node)
        for probe in probes
        for node in nodes
        if (probe ^ node).bit_count() <= radius
    ]
    assert sorted(
        zip(*(side.view(np.uint64).tolist() for side in matches), strict=True)
    ) == sorted(expected)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 2000)
    tree = BKTree.of(values)
    comparison_counts = []
    hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    tree.search(values, 3)
    assert sum(comparison_counts) < 0.2 * len(values) ** 2


@given(st.sampled_from([10, 10**9, 10**11]), st.sets(st.integers(0, 63), max_size=3))
def test_near_duplicates_share_a_blocking_key_at_any_scale(count, flipped_bits):
    masks = simhash.build_block_masks(count, 3, 512)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
    assert count / 2 ** max(mask.bit_count() for mask in masks) <= 512


@pytest.mark.parametrize(("tree_nodes", "radius"), [(2048, 3), (16, 3), (64, 1)])
def test_connected_components_match_brute_force(spark, either_size, tree_nodes, radius):
    values = generate_clustered_fingerprints(700)
    fingerprints_df = make_dataframe(
        spark,
        list(enumerate(to_int64(values).tolist())),
        "doc_id long, fingerprint long",
    )
    components_df = simhash.with_connected_components(
        fingerprints_df, radius, tree_nodes
    ).select("doc_id", "component_id")
    assert_rows(components_df, list(enumerate(reference_components(values, radius))))


def test_oversized_shard_is_split_and_emits_few_edges(spark):
    dense_df = spark.range(2000).select(col("id").alias("fingerprint"))
    trees = (
        simhash._build_shard_trees(dense_df, 3, 64)
        .select(size("nodes").alias("nodes"), "tile")
        .collect()
    )
    assert (
        max(tree.tile for tree in trees) > 1
        and max(tree.nodes for tree in trees) < 2 * 64
    )
    values = np.arange(2000)
    assert len(simhash._find_star_edges(BKTree.of(values), values, 3)[0]) == 1999


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A  b\tC\nd", generate_text(1, 70_000)]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        range(len(texts)),
        to_int64(fingerprints).tolist(),
        reference_components(fingerprints),
        strict=True,
    )
    assert_rows(
        simhash.find_near_duplicates(with_conflicting_columns(documents(spark, texts))),
        list(expected),
    )


def test_sample_near_duplicate_groups_match_reference(spark):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{value:016x}", docs[root]["doc_id"])
        for doc, value, root in zip(
            docs, fingerprints, reference_components(fingerprints), strict=True
        )
    ]
    assert_rows(near_duplicate_groups(spark, get_sample_data_dir("sf0.001")), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    unique_text = generate_text(3, 50)
    texts = [
        long_text + " more",
        long_text,
        long_text,
        other_text,
        other_text.upper(),
        unique_text,
        None,
        " ",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [9, 4, 4, None, 4, None, 8, 7])
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(4, long_text), (4, other_text.upper()), (None, unique_text), (7, " ")],
    )
