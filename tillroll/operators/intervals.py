"""Operators on closed time intervals, with non-negative integer bounds in the columns ``start`` and ``end``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    struct,
    when,
)

from tillroll.operators.joins import prepare_lookup
from tillroll.operators.ordered import OrderedGroups


def merge_intervals(
    intervals: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, computing ``aggregates`` over their distinct rows."""
    other_cols = intervals.drop(*keys, "start").columns
    intervals = intervals.where(col("start") <= col("end")).distinct()
    island_start = when(
        isnull("reach") | (col("start") > col("reach") + 1), col("start")
    )
    return (
        OrderedGroups.of(intervals, keys, ["start", *other_cols])
        .max_before("reach", "end")
        .max_before("last_opening", island_start)
        .rows.groupBy(*keys, coalesce(island_start, "last_opening").alias("start"))
        .agg(F.max("end").alias("end"), *aggregates)
    )


def flatten_intervals(
    intervals: DataFrame, keys: list[str], priority_cols: list[str], value_col: str
) -> DataFrame:
    """Resolve overlaps by selecting the interval with the greatest ``priority_cols`` at each point in time.

    Returns one interval per key and maximal run of the same selected value. ``value_col`` must not be null.
    """
    candidates = (
        intervals.where(col("start") <= col("end"))
        .groupBy(*keys, "start", (col("end") + 1).alias("stop"))
        .agg(F.max(struct(*priority_cols, value_col)).alias("claim"))
    )
    resolved = _find_top_priority_at_bounds(candidates, keys).select(
        *keys, "at", col("claim")[value_col].alias(value_col)
    )
    return (
        OrderedGroups.of(resolved, keys, ["at"])
        .previous("value_before", value_col)
        .where(~col(value_col).eqNullSafe(col("value_before")))
        .min_after("next_change", "at")
        .rows.where(isnotnull(value_col))
        .select(
            *keys,
            col("at").alias("start"),
            (col("next_change") - 1).alias("end"),
            value_col
        )
    )


def _find_top_priority_at_bounds(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Return the maximum ``claim`` covering each bound ``at`` of the half-open intervals ``[start, stop)``.

    Joining bounds to the intervals that cover them is quadratic when many are open-ended, so this uses an
    interval tree layout. An interval's level is the highest bit in which its bounds differ. With time bucketed
    into cells of 2^level units, it runs from ``start`` to the end of an even cell, then from the beginning of
    the next (odd) cell to ``stop``. Within a cell, the top-priority covering interval is then a running maximum:
    forwards in even cells, backwards in odd ones. Each bound is looked up once per level that its key uses.
    """
    intervals = intervals.withColumn(
        "own_level", length(F.bin(col("start").bitwiseXOR(col("stop")))) - 1
    )
    levels = prepare_lookup(
        intervals.select(*keys, col("own_level").alias("level")).distinct()
    )
    is_forward_scan = col("cell") % 2 == 0
    bounds = (
        intervals.join(levels, keys)
        .withColumn("at", explode(array("start", "stop")))
        .groupBy(*keys, "level", "at")
        .agg(F.max(when(col("level") == col("own_level"), col("claim"))).alias("claim"))
        .withColumn("cell", expr("shiftright(at, level)"))
        .withColumn("position", when(is_forward_scan, col("at")).otherwise(-col("at")))
    )
    return (
        OrderedGroups.of(bounds, [*keys, "level", "cell"], ["position"])
        .max_before("passing", "claim")
        .rows.groupBy(*keys, "at")
        .agg(
            F.max(greatest("passing", when(is_forward_scan, col("claim")))).alias(
                "claim"
            )
        )
    )
