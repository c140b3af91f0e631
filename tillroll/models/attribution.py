"""Impute the most likely store for unmatched lines with a null ``store_id``.

Predictions use the same submitter's lines with a known store, taking the most specific ``basis`` that has data:

- ``material``: the store that maximises its line count for that material times its line count for that week;
- ``week``: the store with the most lines that week;
- ``submitter``: the store with the most lines overall.

Lines with the same submitter, week and material are indistinguishable, so one prediction is made per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, struct

from tillroll.functions.logic import is_active_and_not_null, is_true, all_not_null
from tillroll.functions.time import sales_week
from tillroll.models.training import select_by_weighted_vote, held_out
from tillroll.operators.joins import prepare_lookup
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import STORE_DELIVERY_KEY_COLUMNS, UNMATCHED

ATTRIBUTION_BASES = ("material", "week", "submitter")

_LOOKUP_KEYS = ["submitter", "week", "material_id"]


def attribute_storeless_lines(lines: DataFrame) -> DataFrame:
    """Predict ``store_id``, ``basis`` and ``confidence`` for every active unmatched line without a store.

    All three are null if the submitter is null or has no lines with a known store.
    """
    storeless = lines.where(
        col("active") & (col("feed") == UNMATCHED) & isnull("store_id")
    )
    attributed = _attribute_stores(storeless.drop("store_id"), lines, ATTRIBUTION_BASES)
    return attributed.select(
        *STORE_DELIVERY_KEY_COLUMNS, "material_id", "basis", "confidence"
    )


def compute_held_out_accuracy(
    lines: DataFrame, bases: Sequence[str] = ATTRIBUTION_BASES
) -> float | None:
    """Return the attribution accuracy of the given bases on a 20% holdout of unmatched lines with a known store."""
    is_holdout = (
        is_active_and_not_null("store_id")
        & (col("feed") == UNMATCHED)
        & held_out(*STORE_DELIVERY_KEY_COLUMNS, "material_id")
    )
    attributed = _attribute_stores(
        lines.where(is_holdout).withColumnRenamed("store_id", "right"),
        lines.where(~is_holdout),
        bases,
    )
    return attributed.agg(
        avg(is_true(col("store_id") == col("right")).cast("int"))
    ).first()[0]


def _attribute_stores(
    storeless: DataFrame, training_lines: DataFrame, bases: Sequence[str]
) -> DataFrame:
    storeless = storeless.withColumn("week", sales_week())
    labelled = training_lines.where(is_active_and_not_null("submitter", "store_id"))
    weekly_counts = checkpoint_reliably(
        labelled.groupBy("submitter", "store_id", sales_week().alias("week")).count()
    )
    total_counts = weekly_counts.groupBy("submitter", "store_id").agg(
        F.sum("count").alias("count")
    )
    # Join fan-out is bounded: each store-material count matches at most one key per week, regardless of chain size.
    material_scores = (
        labelled.groupBy("submitter", "store_id", "material_id")
        .agg(count("*").alias("of_material"))
        .join(
            prepare_lookup(storeless.select(*_LOOKUP_KEYS).distinct()),
            ["submitter", "material_id"],
        )
        .join(weekly_counts, ["submitter", "store_id", "week"])
        .withColumn("count", col("of_material") * col("count").cast("double"))
    )
    votes_by_basis = {
        "material": (material_scores, _LOOKUP_KEYS),
        "week": (weekly_counts, ["submitter", "week"]),
        "submitter": (total_counts, ["submitter"]),
    }

    attributed = storeless
    for basis in bases:
        counts, join_keys = votes_by_basis[basis]
        prediction_col = struct(
            "store_id", lit(basis).alias("basis"), "confidence"
        ).alias(f"by_{basis}")
        predictions = select_by_weighted_vote(
            counts.where(all_not_null(*join_keys)), join_keys, "store_id", "count"
        )
        attributed = attributed.join(
            prepare_lookup(predictions.select(*join_keys, prediction_col)),
            join_keys,
            "left",
        )
    first_match = coalesce(*(f"by_{basis}" for basis in bases))
    return attributed.withColumn("answer", first_match).select(
        *storeless.columns, "answer.*"
    )
