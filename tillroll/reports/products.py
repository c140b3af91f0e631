"""Product distribution and assortment reports based on the matched feed."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    row_number,
)
from pyspark.sql.types import BinaryType

from tillroll.functions.logic import is_active_and_not_null, all_not_null
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.joins import prepare_lookup, tiled_join
from tillroll.plans.calendar import with_period
from tillroll.plans.catalogue import (
    prepare_material_lookup,
    get_material_categories,
    get_own_materials,
)
from tillroll.plans.reporting import get_latest_deliveries
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import INTEGER, TEXT, columns
from tillroll.vocabulary import STORE_DELIVERY_KEY_COLUMNS, STORE_WEEK_KEY

REACH_SKETCH = columns(material_id=INTEGER, quarter_code=TEXT, stores=BinaryType())

# 2^13 buckets: at most 8 KB per sketch, and a standard error of about 1.2 percent.
_SKETCH_BITS = 13


def top_materials_by_reach(
    matched: DataFrame, sku: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's ``top_n`` own and ``top_n`` other products by distinct store count."""
    product_key = ["category_id", "is_own", "material_id"]
    store_counts = checkpoint_reliably(
        matched.where(is_active_and_not_null("store_id", "material_id"))
        .select("store_id", "material_id")
        .distinct()
        .transform(prepare_material_lookup(get_material_categories(sku)).join)
        .groupingSets([product_key, ["category_id"]], *product_key)
        .agg(count_distinct("store_id").alias("stores"))
    )
    category_totals = store_counts.where(isnull("material_id")).selectExpr(
        "category_id", "stores AS category_stores"
    )
    # Spark applies the top-N limit within each task before this window's shuffle.
    rank = row_number().over(
        Window.partitionBy("category_id", "is_own").orderBy(
            desc("stores"), "material_id"
        )
    )
    return (
        store_counts.where(all_not_null("material_id"))
        .withColumn("reach_rank", rank)
        .where(col("reach_rank") <= top_n)
        .join(category_totals, "category_id")
        .select(
            "category_id",
            "is_own",
            col("reach_rank").cast("long"),
            "material_id",
            "stores",
            "category_stores",
        )
        .withColumn("reach", col("stores") / col("category_stores"))
    )


def own_share_by_cycle(
    matched: DataFrame, sku: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Compute own products' share of the distinct materials in each store week's latest delivery, by fiscal cycle."""
    listings = (
        get_latest_deliveries(
            matched.where(
                is_active_and_not_null(*STORE_DELIVERY_KEY_COLUMNS, "material_id")
            )
        )
        .select(*STORE_WEEK_KEY, "material_id")
        .distinct()
        .transform(prepare_material_lookup(get_material_categories(sku)).join)
    )
    return (
        with_period(listings, cycles, "week_end", "cycle_code")
        .groupBy("submitter", "category_id", "cycle_code")
        .agg(count("*").alias("listings"), count_if("is_own").alias("own_listings"))
        .withColumn("own_share", col("own_listings") / col("listings"))
    )


def distribution_voids(
    matched: DataFrame, sku: DataFrame, quarters: DataFrame
) -> DataFrame:
    """Find stores missing an own product that more than half of their chain sold in a fiscal quarter.

    Stores are joined only to those majority products, which keeps the join output below twice the listing count.
    A large chain's stores are split into tiles to spread the join across tasks and mitigate skew.
    """
    chain_key = ["quarter_code", "submitter"]
    own_lookup = prepare_lookup(
        get_own_materials(sku).withColumn("own_id", col("material_id"))
    )
    lines = matched.where(
        is_active_and_not_null("submitter", "store_id", "material_id")
    ).join(own_lookup, "material_id", "left")
    # A store's other products deduplicate to one row with a null material, so it still counts towards its chain.
    listings = checkpoint_reliably(
        with_period(lines, quarters, "week_end", "quarter_code")
        .select(*chain_key, "store_id", col("own_id").alias("material_id"))
        .distinct()
    )
    stores = checkpoint_reliably(listings.select(*chain_key, "store_id").distinct())
    chain_sizes = prepare_lookup(
        stores.groupBy(*chain_key).agg(count("*").alias("chain_stores"))
    )
    majority_products = (
        listings.dropna()
        .groupBy(*chain_key, "material_id")
        .agg(count("*").alias("carrying_stores"))
        .join(chain_sizes, chain_key)
        .where("2 * carrying_stores > chain_stores AND carrying_stores < chain_stores")
    )
    expected = tiled_join(
        majority_products,
        stores.join(chain_sizes, chain_key),
        chain_key,
        "chain_stores",
        "store_id",
    )
    voids = expected.join(
        listings, [*chain_key, "store_id", "material_id"], "left_anti"
    )
    return voids.select(
        *chain_key, "store_id", "material_id", "carrying_stores", "chain_stores"
    )


def frequent_material_sets(
    matched: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent itemsets of two or three materials, treating each store week as a basket."""
    basket_key = ["store_id", "week_end"]
    lines = matched.where(is_active_and_not_null(*basket_key, "material_id"))
    itemsets = frequent_itemsets(lines, basket_key, "material_id", min_support)
    return itemsets.withColumnsRenamed({name: f"material_{name}" for name in "abc"})


def reach_sketches(matched: DataFrame, quarters: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the stores that sold each material in each fiscal quarter."""
    lines = matched.where(is_active_and_not_null("store_id", "material_id"))
    by_quarter = with_period(lines, quarters, "week_end", "quarter_code").groupBy(
        "material_id", "quarter_code"
    )
    return by_quarter.agg(hll_sketch_agg("store_id", _SKETCH_BITS).alias("stores"))


def store_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores per material from the sketches, by quarter and overall (null ``quarter_code``)."""
    overall = sketches.groupBy("material_id").agg(
        hll_union_agg("stores").alias("stores")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "material_id",
        "quarter_code",
        hll_sketch_estimate("stores").alias("approx_stores"),
    )
