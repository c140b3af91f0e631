"""Frequent itemset mining for pairs and triples, using Apriori.

MLlib's FP-growth has no maximum itemset size: many duplicates of one large basket would make it enumerate all subsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from tillroll.operators.joins import prepare_lookup, allow_skew_split
from tillroll.sources.folders import checkpoint_reliably


def frequent_itemsets(
    df: DataFrame, basket_keys: list[str], item_col: str, min_support: Fraction
) -> DataFrame:
    """Return the itemsets ``a < b < c`` that meet ``min_support``, with ``baskets``, ``support`` and ``lift``.

    ``c`` is null for a pair. Items with too few rows to be frequent are pruned before baskets are collected,
    which bounds every basket at (mean rows per basket / ``min_support``) items. Identical baskets are collapsed
    into one weighted row, and itemset counts are partially aggregated within each task before any shuffle.
    """
    df = df.select(*basket_keys, col(item_col).alias("item"))
    n_baskets = df.select(*basket_keys).distinct().count()
    min_count = math.ceil(n_baskets * min_support)
    baskets = checkpoint_reliably(
        df.join(
            prepare_lookup(df.groupBy("item").count().where(col("count") >= min_count)),
            "item",
            "left_semi",
        )
        .distinct()
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )
    basket_count = F.sum("copies").alias("baskets")
    is_frequent = col("baskets") >= min_count
    item_counts = prepare_lookup(
        baskets.withColumn("item", explode("items")).groupBy("item").agg(basket_count)
    )
    exploded = baskets.select("*", posexplode("items").alias("position", "a"))
    item_b = explode(F.slice("items", col("position") + 2, size("items")))
    pairs = checkpoint_reliably(
        exploded.withColumn("b", item_b)
        .groupBy("a", "b")
        .agg(basket_count)
        .where(is_frequent)
    )

    # Apriori pruning: count a triple only if all three of its pairs are frequent.
    extensions = allow_skew_split(
        pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    )
    triples = (
        exploded.join(extensions, "a")
        .select("copies", "a", array_intersect("items", "partners").alias("items"))
        .withColumn("b", explode("items"))
        .join(extensions.withColumnRenamed("a", "b"), "b")
        .withColumn("c", explode(array_intersect("items", "partners")))
        .groupBy("a", "b", "c")
        .agg(basket_count)
        .where(is_frequent)
    )

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    support = try_divide("baskets", lit(n_baskets))
    for member_col in "abc":
        item_support = item_counts.select(
            col("item").alias(member_col), support.alias(f"support_{member_col}")
        )
        itemsets = itemsets.join(item_support, member_col, "left")
    expected = col("support_a") * col("support_b") * coalesce("support_c", lit(1.0))
    return itemsets.select(
        "a",
        "b",
        "c",
        "baskets",
        support.alias("support"),
        (support / expected).alias("lift"),
    )
