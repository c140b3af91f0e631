"""Suggest categories for materials that are missing from the catalogue.

Sales volume varies widely by category, and a product's volume tends to be close to that of its category in the
same store. A material's log volume in each store is therefore compared with every category's mean there. The
model is Gaussian naive Bayes with a per-material offset, since some products sell well in all stores. Products
are compared only with category aggregates, which avoids pairwise product comparisons.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode_outer,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    struct,
    var_pop,
    zeroifnull,
)

from tillroll.functions.logic import is_active_and_not_null, is_true, total
from tillroll.models.training import select_by_weighted_vote, held_out
from tillroll.operators.joins import allow_skew_split
from tillroll.plans.catalogue import get_unknown_material_lines
from tillroll.sources.folders import checkpoint_reliably

# Variance floor that keeps the fit finite when volumes are constant or the sample is too small.
_MIN_VARIANCE = 0.01


class Variances(NamedTuple):
    """Variances of a material's log volume across stores and of its offset from the category mean."""

    store: float
    offset: float


def suggest_categories(
    lines: DataFrame, roles: DataFrame, company: DataFrame
) -> DataFrame:
    """Return each unknown material's most likely active ``category_id``, its probability and the ``stores`` count.

    Falls back to the largest category if none of the material's stores sells a catalogued product.
    """
    catalogue = _get_active_catalogue(roles, company)
    # Safe to collect: at most one entry per row of the company table.
    sizes = dict(catalogue.groupBy("category_id").count().collect())
    size_map = map_from_arrays(lit(list(sizes)), lit(list(sizes.values()))).cast(
        "map<string, long>"
    )
    labelled = checkpoint_reliably(
        _compute_log_volumes(lines.where(is_active_and_not_null("store_id"))).join(
            catalogue, "material_id"
        )
    )
    store_sums = allow_skew_split(
        checkpoint_reliably(_aggregate_store_volumes(labelled))
    )
    variances = fit_variances(
        labelled.join(store_sums, "store_id").select(
            "material_id", _volume_residual(own=1).alias("gap")
        )
    )

    residual = _volume_residual(own=0)
    store_count = count(residual)
    residual_sum = zeroifnull(F.sum(residual))
    sum_squares = zeroifnull(F.sum(residual * residual))
    adjusted_sum_squares = sum_squares - residual_sum**2 / (
        store_count + variances.store / variances.offset
    )
    # Round to nine decimal places so that ties do not depend on floating-point summation order.
    score = F.round(log("materials") - adjusted_sum_squares / (2 * variances.store), 9)
    category_odds = (
        _compute_log_volumes(get_unknown_material_lines(lines, roles))
        .join(store_sums, "store_id", "left")
        .select("*", explode_outer(size_map).alias("category_id", "materials"))
        .groupBy("material_id", "category_id", "materials")
        .agg(store_count.alias("stores"), score.alias("score"))
        .withColumn(
            "odds",
            exp(col("score") - F.max("score").over(Window.partitionBy("material_id"))),
        )
    )
    predictions = select_by_weighted_vote(
        category_odds, ["material_id", "stores"], "category_id", "odds"
    )
    return predictions.select("material_id", "category_id", "confidence", "stores")


def fit_variances(residuals: DataFrame) -> Variances:
    """Estimate variance components with a one-way ANOVA of per-store residuals (``gap``) by ``material_id``."""
    n, mean = col("stores"), col("mean")
    material_stats = residuals.groupBy("material_id").agg(
        count("*").alias("stores"),
        avg("gap").alias("mean"),
        var_pop("gap").alias("spread"),
    )
    material_count, sample_count, ss_within, ss_between = material_stats.agg(
        count("*"), total(n), total(n * col("spread")), total(n * mean * mean)
    ).first()
    store_variance = ss_within / max(sample_count - material_count, 1)
    offset_variance = (ss_between - material_count * store_variance) / max(
        sample_count, 1
    )
    return Variances(
        *(
            round(max(variance, _MIN_VARIANCE), 6)
            for variance in (store_variance, offset_variance)
        )
    )


def compute_holdout_accuracy(
    lines: DataFrame, roles: DataFrame, company: DataFrame
) -> float | None:
    """Return the category prediction accuracy on a 20% holdout of catalogued materials."""
    is_holdout = held_out("material_id")
    true_categories = collect_set("category_id").alias("right")
    labels = (
        _get_active_catalogue(roles, company)
        .where(is_holdout)
        .groupBy("material_id")
        .agg(true_categories)
    )
    predictions = suggest_categories(lines, roles.where(~is_holdout), company).join(
        labels, "material_id"
    )
    return predictions.agg(
        avg(is_true(array_contains("right", col("category_id"))).cast("int"))
    ).first()[0]


def _get_active_catalogue(roles: DataFrame, company: DataFrame) -> DataFrame:
    active_ids = company.where("active").select(col("company_id").alias("category_id"))
    return (
        roles.where("catalogued")
        .join(active_ids, "category_id", "left_semi")
        .select("material_id", "category_id")
    )


def _compute_log_volumes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_id", "material_id").agg(log(count("*")).alias("volume"))


def _aggregate_store_volumes(labelled: DataFrame) -> DataFrame:
    """Return each store's ``overall`` mean volume per product and a map of its ``sums`` by category."""
    return (
        labelled.groupBy("store_id", "category_id")
        .agg(
            struct(F.sum("volume").alias("volume"), count("*").alias("products")).alias(
                "sums"
            )
        )
        .groupBy("store_id")
        .agg(
            (F.sum("sums.volume") / F.sum("sums.products")).alias("overall"),
            map_from_entries(collect_list(struct("category_id", "sums"))).alias("sums"),
        )
    )


def _volume_residual(own: int) -> Column:
    """Return a volume minus the smoothed mean of the other products in its category and store.

    The store mean counts as one pseudo-observation. ``own`` is 1 if the sums include the volume itself, which is
    then left out, and 0 otherwise.
    """
    category_sums = col("sums")[col("category_id")]
    smoothed_sum = (
        zeroifnull(category_sums["volume"]) - own * col("volume") + col("overall")
    )
    return col("volume") - smoothed_sum / (
        zeroifnull(category_sums["products"]) - own + 1
    )
