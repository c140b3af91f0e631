"""Recommend own products to each store based on what other stores in its chain carry.

A product's score is the fraction of the chain's stores that carry it, smoothed by the fraction across all stores.
Stores in a chain therefore share one ranking, and for a store with k products the top n new ones are within the
first k + n entries. This gives the exact top n without a cross join of stores and products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
)

from tillroll.functions.logic import is_active_and_not_null
from tillroll.functions.time import timestamp_lit
from tillroll.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    allow_skew_split,
)
from tillroll.operators.ordered import OrderedGroups
from tillroll.plans.catalogue import get_own_materials
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import INTEGER, REAL, TEXT, columns

RECOMMENDATION = columns(
    store_id=TEXT, pick_rank=INTEGER, material_id=INTEGER, score=REAL
)

_LISTING_KEY = ["store_id", "material_id"]
_ALL_STORES = "all"


class Recommender:
    """Trains on weeks ending before ``history_end`` and holds out later weeks for evaluation."""

    def __init__(
        self, matched: DataFrame, sku: DataFrame, history_end: date, top_n: int = 5
    ):
        in_history = col("week_end") < timestamp_lit(history_end)
        self._picks = top_n
        self._listings = checkpoint_reliably(
            matched.where(is_active_and_not_null(*_LISTING_KEY, "week_end"))
            .join(prepare_lookup(get_own_materials(sku)), "material_id", "left_semi")
            .groupBy("submitter", *_LISTING_KEY)
            .agg(
                bool_or(in_history).alias("in_history"),
                bool_or(~in_history).alias("later"),
            )
        )
        self._candidates = checkpoint_reliably(
            _candidates(self._listings.where("in_history"), top_n)
        )

    def recommendations(self) -> DataFrame:
        return self._best(self._candidates)

    def best_sellers(self) -> DataFrame:
        """Return the popularity baseline: the products carried by the most stores across all chains."""
        return self._best(self._candidates.where(col("peers") == _ALL_STORES))

    def stores_hit(self, recommendations: DataFrame) -> int:
        """Count the stores that reported at least one of their recommended products in the held-out weeks."""
        hits = self._listings.where("later").join(
            recommendations, _LISTING_KEY, "left_semi"
        )
        return hits.select("store_id").distinct().count()

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("store_id").orderBy(desc("score"), "material_id")
        )
        return (
            candidates.groupBy(*_LISTING_KEY)
            .agg(F.max("score").alias("score"))
            .withColumn("pick_rank", rank)
            .where(col("pick_rank") <= self._picks)
            .to(RECOMMENDATION)
        )


def _candidates(history: DataFrame, top_n: int) -> DataFrame:
    """Return each store's top products from the chain and global rankings, excluding those it already carries."""
    primary_chain = min_by(
        "submitter", struct(isnull("submitter"), -col("count"), "submitter")
    )
    chains = (
        history.groupBy("store_id", "submitter")
        .count()
        .groupBy("store_id")
        .agg(primary_chain.alias("chain"))
    )
    listings = history.select(*_LISTING_KEY).distinct()
    counts = listings.groupBy("store_id").agg(count("*").alias("carried"))
    stores = checkpoint_reliably(
        chains.join(counts, "store_id").withColumn("chain", col("chain").cast("string"))
    )

    return (
        stores.withColumn("peers", explode(array("chain", lit(_ALL_STORES))))
        .withColumn("place", explode(sequence(lit(0), col("carried") + top_n - 1)))
        .join(prepare_lookup(_rank_materials(listings, stores)), ["peers", "place"])
        .join(listings, _LISTING_KEY, "left_anti")
        .join(
            prepare_lookup(
                stores.groupBy("chain").agg(count("*").alias("chain_stores"))
            ),
            "chain",
            "left",
        )
        .select(
            *_LISTING_KEY,
            "peers",
            (col("votes") / coalesce("chain_stores", lit(1))).alias("score")
        )
    )


def _rank_materials(listings: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank products by ``votes``: the fraction of all stores carrying each, plus its store count in chain rankings."""
    overall = checkpoint_reliably(
        listings.groupBy("material_id").agg(
            (count("*") / stores.count()).alias("votes")
        )
    )
    by_chain = (
        listings.join(allow_skew_split(stores.dropna()), "store_id")
        .groupBy(col("chain").alias("peers"), "material_id")
        .count()
        .join(broadcast_if_small(overall), "material_id")
        .select("peers", "material_id", (col("count") + col("votes")).alias("votes"))
    )
    votes = by_chain.unionByName(overall.withColumn("peers", lit(_ALL_STORES)))
    ordered_votes = OrderedGroups.of(
        votes.withColumn("lack", -col("votes")), ["peers"], ["lack", "material_id"]
    )
    return ordered_votes.sum_before("place", lit(1)).rows.drop("lack")
