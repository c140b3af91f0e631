"""Submitter reports: delivery timeliness, completeness and groups of related submitter ids."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    try_divide,
)

from tillroll.functions.logic import is_active_and_not_null, all_not_null, total
from tillroll.functions.time import (
    cast_to_date,
    hours_between,
    sales_week,
    sales_week_lit,
    weeks_between,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import prepare_lookup, broadcast_if_small
from tillroll.operators.quantiles import weighted_quantiles
from tillroll.plans.calendar import with_period
from tillroll.plans.reporting import any_flag_aggregates
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import DELIVERY_KEY, FLAG_COLUMNS, STORE_WEEK_KEY


def submitter_timeliness(
    deliveries: DataFrame, cycles: DataFrame, on_time_days: int = 3
) -> DataFrame:
    """Summarize the lag in days from week end to first delivery, per submitter and fiscal cycle."""
    submitted_weeks = (
        deliveries.where(is_active_and_not_null(*DELIVERY_KEY))
        .groupBy("submitter", "week_end")
        .agg(
            F.min("submitted_at").alias("first_sent"),
            F.max("submitted_at").alias("last_sent"),
        )
    )
    lag_days = datediff(cast_to_date("first_sent"), cast_to_date("week_end")).cast(
        "long"
    )
    return (
        with_period(submitted_weeks, cycles, "week_end", "cycle_code")
        .groupBy("submitter", "cycle_code")
        .agg(
            count("*").alias("sent_weeks"),
            count_if(lag_days.between(0, on_time_days)).alias("on_time_weeks"),
            count_if(col("first_sent") < col("last_sent")).alias("resent_weeks"),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def lag_quantiles(lines: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 hours from week end to submission, per submitter and overall (null submitter).

    All lines in a delivery have the same lag, so pre-aggregating by delivery gives a small, exact histogram.
    """
    histogram = (
        lines.where(is_active_and_not_null(*DELIVERY_KEY))
        .groupBy(*DELIVERY_KEY)
        .count()
        .withColumn("lag", hours_between("submitted_at", "week_end"))
        .groupingSets([["submitter", "lag"], ["lag"]], "submitter", "lag")
        .agg(F.sum("count").alias("line_count"))
    )
    quantiles = {
        f"p{percent}_hours": Fraction(percent, 100) for percent in (50, 90, 99)
    }
    return weighted_quantiles(histogram, "submitter", "lag", "line_count", quantiles)


def missing_weeks(lines: DataFrame, last_week: date) -> DataFrame:
    """Find ranges of weeks with no lines, from each submitter's first week through ``last_week`` (a Saturday)."""
    submitter_window = Window.partitionBy("submitter").orderBy("week")
    next_week = coalesce(
        lead("week").over(submitter_window), date_add(sales_week_lit(last_week), 7)
    )
    return (
        lines.where(is_active_and_not_null("submitter", "week_end"))
        .select("submitter", sales_week().alias("week"))
        .distinct()
        .where(col("week") <= last_week)
        .select(
            "submitter",
            date_add("week", 7).alias("from_week"),
            date_sub(next_week, 7).alias("to_week"),
        )
        .where("from_week <= to_week")
        .withColumn("missed_weeks", weeks_between("to_week", "from_week") + 1)
        .withColumn("ongoing", col("to_week") == last_week)
    )


def submitter_flag_coverage(reporting: DataFrame) -> DataFrame:
    """Compute how often each submitter reports own and other products per category, compared with its peers."""
    has_own, has_other = map(col, FLAG_COLUMNS)
    coverage = checkpoint_reliably(
        reporting.where(is_active_and_not_null(*STORE_WEEK_KEY, "category_id"))
        .groupBy(*STORE_WEEK_KEY, "category_id")
        .agg(*any_flag_aggregates())
        .groupBy("submitter", "category_id")
        .agg(
            count("*").alias("store_weeks"),
            count_if(has_own & has_other).alias("both_weeks"),
            count_if(has_own & ~has_other).alias("own_only_weeks"),
            count_if(~has_own & has_other).alias("other_only_weeks"),
            count_if(~has_own & ~has_other).alias("neither_weeks"),
        )
    )
    weeks = col("store_weeks")
    other_weeks = col("both_weeks") + col("other_only_weeks")
    category_totals = coverage.groupBy("category_id").agg(
        F.sum(weeks).alias("all_weeks"), F.sum(other_weeks).alias("all_other_weeks")
    )
    return coverage.join(prepare_lookup(category_totals), "category_id").select(
        *coverage.columns,
        (other_weeks / weeks).alias("other_rate"),
        try_divide(
            col("all_other_weeks") - other_weeks, col("all_weeks") - weeks
        ).alias("peer_other_rate"),
    )


def submitter_groups(lines: DataFrame) -> DataFrame:
    """Group submitters into connected components, linking those that submitted lines for the same store.

    Each submitter is linked only to the store's minimum submitter id (``anchor``), so edges never outnumber rows.
    """
    submitter_stores = checkpoint_reliably(
        lines.where(is_active_and_not_null("submitter"))
        .select("submitter", "store_id")
        .distinct()
    )
    stores = checkpoint_reliably(
        submitter_stores.where(all_not_null("store_id"))
        .groupBy("store_id")
        .agg(F.min("submitter").alias("anchor"), (count("*") > 1).alias("shared"))
    )
    edges = submitter_stores.join(
        broadcast_if_small(stores.where("shared")), "store_id"
    )
    components = connected_components(edges, "submitter", "anchor")

    members = checkpoint_reliably(
        stores.select(col("anchor").alias("submitter"), lit(1).alias("anchored"))
        .unionByName(submitter_stores.select("submitter"), allowMissingColumns=True)
        .groupBy("submitter")
        .agg(total("anchored").alias("anchored"))
        .join(components, col("submitter") == col("node"), "left")
        .select(
            "submitter",
            coalesce("component", "submitter").alias("group_id"),
            "anchored",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_submitters"), F.sum("anchored").alias("group_stores")
    )
    groups = members.join(prepare_lookup(group_sizes), "group_id")
    return groups.select("submitter", "group_id", "group_submitters", "group_stores")
