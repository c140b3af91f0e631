"""Fiscal calendar lookups. Cycles and quarters are defined in data and need not align with Gregorian months."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit

from tillroll.functions.logic import is_active_and_not_null, to_column, first_row
from tillroll.functions.time import (
    dates_between,
    cast_to_date,
    ceil_to_date,
    shift_timestamp,
)
from tillroll.operators.joins import range_join
from tillroll.plans.config import get_active_types, filter_by_type


@dataclass(frozen=True)
class CalendarContext:
    """The fiscal cycle and quarter boundaries for a run date."""

    run_date: date
    cycle_code: str | None
    cycle_start: datetime
    quarter_start: datetime
    prev_quarter_start: datetime
    prev_quarter_end: datetime
    next_cycle_start: datetime


def get_periods(calendar: DataFrame, type_code: DataFrame, code: str) -> DataFrame:
    """Return all periods, active or not, whose period type is active and has the given ``code``."""
    return filter_by_type(
        calendar, "period_type_id", get_active_types(type_code, "period", code)
    )


def calendar_context(
    cycles: DataFrame, quarters: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the ``CalendarContext`` fields for each day from ``start_date`` to ``end_date`` with all four periods.

    The quarter is the one in which the day's cycle ends, and is the only period that may be inactive. The
    context is computed once per cycle and then exploded to one row per day.
    """

    def prefix_columns(periods: DataFrame, prefix: str) -> DataFrame:
        suffixes = {
            "period_code": "code",
            "period_type_id": "type",
            "start_at": "start",
            "end_at": "end",
        }
        return periods.select(
            *(
                col(name).alias(f"{prefix}_{suffix}")
                for name, suffix in suffixes.items()
            )
        )

    def join_period(
        df: DataFrame, periods: DataFrame, prefix: str, at: Column
    ) -> DataFrame:
        return range_join(
            df, prefix_columns(periods, prefix), at, f"{prefix}_start", f"{prefix}_end"
        )

    cycles = cycles.where("active")
    joined = join_period(
        prefix_columns(cycles, "cycle"), quarters, "quarter", col("cycle_end")
    )
    joined = join_period(
        joined,
        quarters.where("active"),
        "prev_quarter",
        shift_timestamp("quarter_start", -1, "DAY"),
    )
    joined = join_period(
        joined, cycles, "next_cycle", shift_timestamp("cycle_end", 1, "DAY")
    )
    joined = joined.where(
        "prev_quarter_type = quarter_type AND next_cycle_type = cycle_type"
    )

    days = dates_between(
        greatest(ceil_to_date("cycle_start"), lit(start_date)),
        least(cast_to_date("cycle_end"), lit(end_date)),
    )
    context = first_row(
        "cycle_code",
        "cycle_start",
        "quarter_start",
        "prev_quarter_start",
        "prev_quarter_end",
        "next_cycle_start",
    )
    by_day = joined.withColumn("run_date", explode(days)).groupBy("run_date")
    return by_day.agg(context.alias("context")).select("run_date", "context.*")


def get_calendar_contexts(
    cycles: DataFrame, quarters: DataFrame, *run_dates: date
) -> dict[date, CalendarContext]:
    """Collect the context of each run date that has one. Using the values as literals avoids joins to large tables."""
    contexts = calendar_context(cycles, quarters, min(run_dates), max(run_dates))
    rows = contexts.where(col("run_date").isin(*run_dates)).collect()
    return {row.run_date: CalendarContext(**row.asDict()) for row in rows}


def with_period(
    df: DataFrame, calendar: DataFrame, at: Column | str, output_col: str
) -> DataFrame:
    """Join each row to every active period that contains ``at``, adding the period code as ``output_col``.

    Periods that share a code are first trimmed to be disjoint, so no row is counted twice for the same code.
    """
    window = Window.partitionBy("period_code").orderBy("start_at", "end_at")
    prev_max_end = F.max("end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_periods = calendar.where(
        is_active_and_not_null("period_code", "start_at", "end_at")
    ).select(
        col("period_code").alias(output_col),
        greatest("start_at", shift_timestamp(prev_max_end, 1, "MICROSECOND")).alias(
            "period_start"
        ),
        col("end_at").alias("period_end"),
    )
    joined = range_join(
        df, disjoint_periods, to_column(at), "period_start", "period_end"
    )
    return joined.drop("period_start", "period_end")
