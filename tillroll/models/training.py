"""Shared helpers for model training and evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, xxhash64

from tillroll.functions.time import sales_week, sales_week_lit, weeks_between
from tillroll.session import training_partitions
from tillroll.sources.folders import checkpoint_reliably


def week_number(week_zero: date) -> Column:
    """Return a line's sales week as an offset from the Saturday ``week_zero``. Earlier weeks are negative."""
    return weeks_between(sales_week(), sales_week_lit(week_zero)).cast("int")


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys``. Seeded MLlib runs are reproducible only with identical partitioning."""
    return checkpoint_reliably(
        df.repartition(
            training_partitions(df.sparkSession), *keys
        ).sortWithinPartitions(*keys)
    )


def held_out(*keys: str, n_buckets: int = 5) -> Column:
    """Deterministically flag about one in ``n_buckets`` keys as the holdout set for model evaluation."""
    return pmod(xxhash64(*keys), lit(n_buckets)) == 0


def select_by_weighted_vote(
    votes: DataFrame, keys: list[str], label_col: str, weight_col: str
) -> DataFrame:
    """Return the highest-weighted label per key, with its share of the total weight as ``confidence``."""
    return votes.groupBy(*keys).agg(
        min_by(label_col, struct(-col(weight_col), label_col)).alias(label_col),
        (F.max(weight_col) / F.sum(weight_col)).alias("confidence"),
    )
