"""Histogram-based quantiles for data with many repeated values."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.functions.numbers import ratio_at_least
from tillroll.operators.joins import prepare_lookup
from tillroll.operators.ordered import OrderedGroups


def weighted_quantiles(
    histogram: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    quantiles: dict[str, Fraction],
) -> DataFrame:
    """Return the total weight and weighted quantiles for each key, including the null key.

    ``histogram`` has one row per key and value, and ``quantiles`` maps output columns to fractions of the total
    weight. Each quantile is the smallest value whose cumulative weight reaches its fraction.
    """
    ordered = OrderedGroups.of(histogram, [key], [value_col])
    totals = ordered.rows.groupBy(col(key).alias("total_key")).agg(
        F.sum(weight_col).alias("total")
    )
    running_totals = ordered.sum_before("below", weight_col).rows
    cumulative_weight = col("below") + col(weight_col)
    quantile_exprs = [
        F.min(
            when(ratio_at_least(fraction, cumulative_weight, "total"), col(value_col))
        ).alias(name)
        for name, fraction in quantiles.items()
    ]
    return (
        running_totals.join(
            prepare_lookup(totals), col(key).eqNullSafe(col("total_key"))
        )
        .groupBy(key)
        .agg(F.sum(weight_col).alias(weight_col), *quantile_exprs)
    )
