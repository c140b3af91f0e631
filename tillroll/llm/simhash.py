"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Searching every tree with every fingerprint would be quadratic. However, if the bits are split into blocks, two
fingerprints within Hamming distance r differ in at most r blocks (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). Each distinct fingerprint is therefore assigned to one shard per block combination, and probes only
the trees of those shards. Oversized shards are split into several trees, which are compared pairwise so that no
match is missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.functions.logic import first_row
from tillroll.llm.bk_tree import BKTree
from tillroll.llm.staging import StagedDocuments
from tillroll.llm.tasks import ddl_to_arrow_schema, map_texts
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, allow_skew_split
from tillroll.session import shuffle_partitions
from tillroll.sources.folders import checkpoint_reliably

# Each tree is needed by only a few tasks, so broadcasting only pays off for small trees. Larger ones are shuffled.
BROADCAST_TREE_BYTES = 8 << 20

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_PROBE_BATCH_SIZE = 512
_TREE_SCHEMA = "nodes array<long>, edges array<long>"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row. See ``simhash`` and ``with_connected_components``."""
    hashed_df = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return with_connected_components(hashed_df, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, chosen by smallest id (nulls last). Preserves all columns."""
    staged = StagedDocuments.of(docs)
    hashed_df = staged.stored.select(
        "doc_id", "locator", simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_df = checkpoint_reliably(with_connected_components(hashed_df, max_distance))
    retained_locator = first_row("doc_id", "fingerprint", "locator")["locator"].alias(
        "keeper"
    )
    duplicate_groups = (
        hashed_df.groupBy("root")
        .agg(retained_locator, count("*").alias("size"))
        .where("size > 1")
    )
    return staged.without(
        hashed_df.join(allow_skew_split(duplicate_groups), "root").where(
            "locator != keeper"
        )
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only A to Z are lower-cased. A text shorter than ``shingle_words`` is treated as a single shingle. Null texts
    and texts without words have the fingerprint 0.
    """

    def compute_fingerprint(doc_text: str) -> int:
        words = doc_text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return map_texts(text, compute_fingerprint, "long")


def with_connected_components(
    df: DataFrame, max_distance: int = 3, tree_size: int = 2048
) -> DataFrame:
    """Add ``root`` and ``component_id`` columns to a DataFrame with ``doc_id`` and ``fingerprint``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. ``root`` is the smallest
    fingerprint in the row's component, and ``component_id`` the smallest id, or null if all its ids are null.
    Fingerprints are deduplicated before the search. ``tree_size`` does not affect the result.
    """
    df = checkpoint_reliably(df)
    distinct_df = checkpoint_reliably(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_edges(distinct_df.select("fingerprint"), max_distance, tree_size)
    roots = connected_components(edges, "a", "b").toDF("fingerprint", "root")
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return df.join(
        with_roots.drop("first_id").join(allow_skew_split(component_ids), "root"),
        "fingerprint",
    )


def build_block_masks(
    n_fingerprints: int, max_distance: int, shard_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    More, smaller blocks produce more masks with more bits each. This uses the fewest blocks for which at most
    ``shard_size`` fingerprints are expected to collide by chance.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    n_blocks = max_distance + 1
    while n_blocks < 64 and n_fingerprints > shard_size * 2 ** (
        64 * (n_blocks - max_distance) // n_blocks
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Split each shard into BK-trees of up to roughly ``tree_size`` nodes. Returns ``(shard, tile, nodes, edges)``."""
    n_fingerprints = fingerprints.count()
    shard_size = math.ceil(tree_size / 4)
    masks = (
        np.array(build_block_masks(n_fingerprints, max_distance, shard_size), np.uint64)
        .view(np.int64)
        .tolist()
    )
    n_shards = n_fingerprints * len(masks) // shard_size + 1
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    sharded_df = fingerprints.withColumn(
        "shard", explode(array(*(pmod(key, lit(n_shards)) for key in keys)))
    )
    large_shards = (
        sharded_df.groupBy("shard")
        .agg(ceil(count("*") / tree_size).alias("tiles"))
        .where("tiles > 1")
    )
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    members = sort_array(collect_set("fingerprint")).alias("members")
    tiles = (
        sharded_df.join(allow_skew_split(large_shards), "shard", "left")
        .groupBy("shard", tile)
        .agg(members)
    )
    tree_type = pa.struct(ddl_to_arrow_schema(_TREE_SCHEMA))

    def build_trees(groups: pa.Array) -> pa.Array:
        return pa.array(
            [vars(BKTree.of(group.values.to_numpy())) for group in groups], tree_type
        )

    return tiles.withColumn(
        "tree", arrow_udf(build_trees, _TREE_SCHEMA)("members")
    ).select("shard", "tile", "tree.*")


def _find_edges(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``."""
    trees = checkpoint_reliably(
        _build_shard_trees(fingerprints, max_distance, tree_size)
    )
    probes_df = trees.selectExpr(
        "shard", "explode(sequence(0, tile)) AS tile", "nodes AS probes"
    )
    probes_df = probes_df.repartition(
        shuffle_partitions(trees.sparkSession), "shard", "tile"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(
                batch["probes"], batch["nodes"], batch["edges"], strict=True
            ):
                probes, nodes, edges = (field.values.to_numpy() for field in row)
                yield pa.record_batch(
                    _find_star_edges(BKTree(nodes, edges), probes, max_distance),
                    ["a", "b"],
                )

    with_trees = probes_df.join(
        broadcast_if_small(trees, BROADCAST_TREE_BYTES), ["shard", "tile"]
    )
    return with_trees.mapInArrow(search_partition, "a long, b long")


def _find_star_edges(tree: BKTree, probes: np.ndarray, radius: int) -> list[np.ndarray]:
    """Search a tree and use union-find to reduce the matches to one edge per fingerprint, to its component minimum."""
    vertices = np.union1d(tree.nodes, probes)
    parent = np.arange(len(vertices))
    for i in range(0, len(probes), _PROBE_BATCH_SIZE):
        a, b = (
            np.searchsorted(vertices, side)
            for side in tree.search(probes[i : i + _PROBE_BATCH_SIZE], radius)
        )
        while (unmerged := parent[a] != parent[b]).any():
            a, b = parent[a[unmerged]], parent[b[unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    is_non_root = parent != np.arange(len(vertices))
    return [vertices[is_non_root], vertices[parent[is_non_root]]]
