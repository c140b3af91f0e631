"""An exact Jaccard similarity self-join using prefix filtering.

With every set sorted by ascending item frequency, two similar sets must share an item in their prefixes. Only
prefix items are used as join keys, so very common items generate no candidate pairs. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tillroll.functions.numbers import ratio_at_least, set_checksum
from tillroll.operators.joins import prepare_lookup, tiled_join
from tillroll.operators.ordered import OrderedGroups
from tillroll.session import group_row_limit
from tillroll.sources.folders import checkpoint_reliably


def similar_sets(
    df: DataFrame, owner_col: str, item_col: str, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the owner pairs ``a < b`` whose sets meet ``threshold``, with the ``shared`` item count and ``jaccard``.

    Identical sets are deduplicated before the search, so duplicates cost only the pairs they add to the result.
    """
    items = checkpoint_reliably(
        df.select(col(owner_col).alias("owner"), col(item_col).alias("item")).distinct()
    )
    owner_sets = _group_equal_sets(items, min_size)
    distinct_sets = owner_sets.where("owner = set_id").select("owner", "size", "copies")
    set_items = items.join(prepare_lookup(distinct_sets), "owner").withColumnRenamed(
        "owner", "set_id"
    )
    matches = _find_similar_set_pairs(set_items, threshold)

    exact_matches = distinct_sets.where("copies > 1").selectExpr(
        "owner AS set_id_a",
        "copies AS copies_a",
        "owner AS set_id_b",
        "copies AS copies_b",
        "size AS shared",
    )
    pairs = matches.unionByName(exact_matches.withColumn("jaccard", lit(1.0)))
    for side in "ab":
        owners = _add_column_suffix(
            owner_sets.select("set_id", "copies", "owner"), side
        )
        pairs = tiled_join(
            pairs, owners, [f"set_id_{side}"], f"copies_{side}", f"owner_{side}"
        )
    return pairs.where("set_id_a != set_id_b OR owner_a < owner_b").select(
        least("owner_a", "owner_b").alias("a"),
        greatest("owner_a", "owner_b").alias("b"),
        "shared",
        "jaccard",
    )


def _group_equal_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner with its set's ``size``, ``set_id`` (smallest owner) and ``copies`` (number of owners)."""
    fingerprints = checkpoint_reliably(
        items.groupBy("owner")
        .agg(count("*").alias("size"), set_checksum("item").alias("checksum"))
        .where(col("size") >= min_size)
    )
    dedup_keys = ["size", "checksum"]
    distinct_sets = fingerprints.groupBy(*dedup_keys).agg(
        F.min("owner").alias("set_id"), count("*").alias("copies")
    )
    return fingerprints.join(prepare_lookup(distinct_sets), dedup_keys).drop("checksum")


def _find_similar_set_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets whose Jaccard similarity is at least ``threshold``."""
    # An item that occurs in only one set cannot be shared. Drop it; it still counts towards that set's size.
    item_counts = (
        items.groupBy("item").agg(count("*").alias("holders")).where("holders > 1")
    )
    shared_items = items.join(prepare_lookup(item_counts), "item").withColumn(
        "rarity", -col("holders")
    )
    ordered = OrderedGroups.of(shared_items, ["set_id"], ["rarity", "item"])
    ranked = ordered.sum_before("more_common", lit(1)).rows.withColumn(
        "rest", col("more_common") + 1
    )

    # Compare sets as arrays, hashed into enough chunks to keep the largest set within the group row limit.
    max_set_size = ordered.rows.agg(F.max("size")).first()[0] or 1
    chunk_id = pmod(
        xxhash64("item"),
        lit(math.ceil(max_set_size / group_row_limit(items.sparkSession))),
    )
    chunks = ordered.rows.groupBy("set_id", chunk_id.alias("part")).agg(
        collect_list("item").alias("items")
    )

    union_size = col("size_a") + col("size_b") - col("shared")
    candidates = _candidates(ranked, threshold)
    return (
        candidates.join(_add_column_suffix(chunks, "a", "part"), "set_id_a")
        .join(_add_column_suffix(chunks, "b", "part"), ["set_id_b", "part"])
        .groupBy(*candidates.columns)
        .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared"))
        .where(ratio_at_least(threshold, "shared", union_size))
        .withColumn("jaccard", col("shared") / union_size)
        .drop("size_a", "size_b")
    )


def _candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that could meet ``threshold``, where set ``b`` is no larger than set ``a``.

    ``rest`` counts an item plus all more frequent items in its set. The overlap is bounded by ``rest`` at the
    rarest shared item, and also by the number of prefix matches plus the items remaining after the last match.
    """
    ranked = ranked.select("item", "holders", "set_id", "size", "copies", "rest")
    remaining, size = col("rest"), col("size")
    prefix_a = _add_column_suffix(
        ranked.where(ratio_at_least(threshold, remaining, size)), "a", "item", "holders"
    )
    prefix_b = _add_column_suffix(
        ranked.where(ratio_at_least(threshold, remaining, 2 * size - remaining)),
        "b",
        "item",
        "holders",
    )

    pair_cols = [
        f"{name}_{side}" for side in "ab" for name in ("set_id", "size", "copies")
    ]
    max_overlap = col("found") + col("rest") - 1
    return (
        tiled_join(prefix_a, prefix_b, ["item"], "holders", "set_id_b")
        .where("size_a > size_b OR (size_a = size_b AND set_id_a > set_id_b)")
        .where(ratio_at_least(threshold, "size_b", "size_a"))
        .groupBy(*pair_cols)
        .agg(count("*").alias("found"), F.min(least("rest_a", "rest_b")).alias("rest"))
        .where(
            ratio_at_least(
                threshold, max_overlap, col("size_a") + col("size_b") - max_overlap
            )
        )
        .select(*pair_cols)
    )


def _add_column_suffix(df: DataFrame, suffix: str, *excluded_cols: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in df.columns if c not in excluded_cols}
    )
