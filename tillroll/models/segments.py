"""Segment stores by their reported category mix using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tillroll.functions.logic import is_active_and_not_null
from tillroll.functions.numbers import array_sum
from tillroll.models.training import repartition_deterministically
from tillroll.plans.catalogue import prepare_material_lookup, get_material_categories
from tillroll.session import run_concurrently
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import INTEGER, REAL, TEXT, columns, create_empty_df

# Each category is one dimension of a dense feature vector.
MAX_CATEGORIES = 10_000

SEGMENT_PROFILE = columns(segment_id=INTEGER, category_id=TEXT, mean_share=REAL)
STORE_SEGMENT = columns(
    store_id=TEXT, category_lines=INTEGER, segment_id=INTEGER, segment_distance=REAL
)


def segment_stores(
    matched_lines: DataFrame, sku: DataFrame, n_segments: int = 5, n_runs: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return the store assignments (``STORE_SEGMENT``) and segment profiles (``SEGMENT_PROFILE``).

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_runs`` seeded runs is used.
    """
    spark = matched_lines.sparkSession
    category_mixes = checkpoint_reliably(compute_category_mixes(matched_lines, sku))
    category_rows = (
        category_mixes.select(explode(map_keys("lines")))
        .distinct()
        .take(MAX_CATEGORIES + 1)
    )
    categories = sorted(row[0] for row in category_rows)
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"The catalogue names over {MAX_CATEGORIES} categories; see the orphan_references report"
        )
    if not categories:
        return create_empty_df(spark, STORE_SEGMENT), create_empty_df(
            spark, SEGMENT_PROFILE
        )

    shares = transform(
        lit(categories), lambda c: zeroifnull(col("lines")[c]) / col("category_lines")
    )
    stores = category_mixes.select("store_id", "category_lines", shares.alias("shares"))
    stores = repartition_deterministically(
        stores.withColumn("features", array_to_vector("shares")), "store_id"
    )
    kmeans = partial(
        KMeans, k=n_segments, maxIter=50, tol=1e-3, predictionCol="segment_id"
    )
    models = run_concurrently(
        spark, *(partial(kmeans(seed=seed).fit, stores) for seed in range(n_runs))
    )
    predictions = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ).transform(stores)
    predictions = predictions.withColumn("segment_id", col("segment_id").cast("long"))

    means = array(*(avg(col("shares")[i]) for i in range(len(categories))))
    centroids = checkpoint_reliably(
        predictions.groupBy("segment_id").agg(means.alias("means"))
    )
    distance = sqrt(
        array_sum(zip_with("shares", "means", lambda share, mean: (share - mean) ** 2))
    )
    assignments = predictions.join(broadcast(centroids), "segment_id").withColumn(
        "segment_distance", distance
    )
    profile = explode(map_from_arrays(lit(categories), "means")).alias(
        "category_id", "mean_share"
    )
    return assignments.select(*STORE_SEGMENT.names), centroids.select(
        "segment_id", profile
    )


def compute_category_mixes(matched_lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Return each store's line counts by category as the map ``lines``, along with their total."""
    return (
        matched_lines.where(is_active_and_not_null("store_id"))
        .transform(prepare_material_lookup(get_material_categories(sku)).join)
        .groupBy("store_id", "category_id")
        .count()
        .groupBy("store_id")
        .agg(
            map_from_entries(collect_list(struct("category_id", "count"))).alias(
                "lines"
            ),
            F.sum("count").alias("category_lines"),
        )
    )
