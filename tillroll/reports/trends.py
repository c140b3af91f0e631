"""Trend reports that control for changes in the set of reporting stores.

Each report first aggregates to store-week grain, so window and array sizes are bounded by the number of weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions.logic import (
    is_active_and_not_null,
    is_true,
    all_not_null,
    total,
)
from tillroll.functions.time import (
    sales_week,
    sales_week_lit,
    to_seconds,
    weeks_between,
)
from tillroll.operators.joins import prepare_lookup
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.catalogue import prepare_material_lookup, get_material_categories
from tillroll.plans.reporting import aggregate_weekly_flags
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import STORE_CATEGORY_KEY

_DAYS_IN_FISCAL_YEAR = 52 * 7


def impute_store_weeks(matched: DataFrame, last_week: date) -> DataFrame:
    """Count distinct materials per store and week, filling gaps between reported weeks by linear interpolation."""
    weekly_counts = (
        _get_weekly_lines(matched)
        .distinct()
        .where(col("week") <= sales_week_lit(last_week))
        .groupBy("store_id", "week")
        .agg(count("*").alias("reported"))
    )
    store_window = Window.partitionBy("store_id").orderBy("week")
    intervals = weekly_counts.withColumns(
        {
            "weeks": coalesce(
                weeks_between(lead("week").over(store_window), "week"), lit(1)
            ),
            "rise": zeroifnull(lead("reported").over(store_window) - col("reported")),
        }
    )
    step, weeks = col("step"), col("weeks")
    return intervals.withColumn(
        "step", explode(sequence(lit(0), weeks.cast("int") - 1))
    ).select(
        "store_id",
        date_add("week", 7 * step).alias("week_date"),
        (col("reported") + col("rise") * step / weeks).alias("listings"),
        (step > 0).alias("imputed"),
        when(step > 0, weeks - 1).otherwise(0).alias("gap_weeks"),
    )


def same_store_growth(matched: DataFrame, sku: DataFrame) -> DataFrame:
    """Compute 52-week growth in own and other listings per category and week, for stores that reported both weeks."""
    is_prior = col("is_prior")
    # Weeks a fiscal year apart share a season value, so all steps before the final aggregation reuse one shuffle.
    partition_key = ["store_id", "season"]
    lines = _get_weekly_lines(matched).withColumn(
        "season", pmod(unix_date("week"), lit(_DAYS_IN_FISCAL_YEAR))
    )
    listings = repartition_for_size(lines, matched.count(), *partition_key).distinct()
    store_week_window = Window.partitionBy(*partition_key, "week_date")
    # Keep uncategorized products as a single row so that their store still counts as comparable.
    comparable_listings = (
        prepare_material_lookup(get_material_categories(sku))
        .join(listings, "left")
        .groupBy(*partition_key, "week", "category_id", "is_own")
        .count()
        .withColumn("is_prior", explode(lit([False, True])))
        .withColumn(
            "week_date", date_add("week", is_prior.cast("int") * _DAYS_IN_FISCAL_YEAR)
        )
        .withColumn(
            "in_both",
            F.min(is_prior).over(store_week_window)
            != F.max(is_prior).over(store_week_window),
        )
        .where("in_both")
        .withColumn(
            "stands_for_store",
            row_number().over(store_week_window.orderBy("is_prior")) == 1,
        )
    )
    group_key = ["week_date", "category_id", "is_own"]
    return (
        comparable_listings.groupBy(*group_key)
        .agg(
            count_if("stands_for_store").alias("stores"),
            total("count", ~is_prior).alias("listings"),
            total("count", is_prior).alias("prior_listings"),
        )
        .withColumn(
            "comparable_stores", F.sum("stores").over(Window.partitionBy("week_date"))
        )
        .where(all_not_null("category_id"))
        .select(*group_key, "comparable_stores", "listings", "prior_listings")
        .withColumn("growth_factor", try_divide("listings", "prior_listings"))
    )


def opt_in_effect(
    reporting: DataFrame,
    enrollments: DataFrame,
    cutoffs: DataFrame,
    last_due_week: date,
    span_weeks: int = 8,
) -> DataFrame:
    """Estimate the effect of opting in on the number of complete weeks reported, using difference-in-differences.

    Each weekly opt-in cohort is compared, over ``span_weeks`` weeks before and after, with control stores that had
    not opted in by the end of that period. Both groups must have reported the category by the start of the period.
    """
    opt_in_weeks = (
        enrollments.where(to_seconds("valid_from") <= to_seconds("valid_to"))
        .groupBy("store_id", "company_id")
        .agg(sales_week(F.min("valid_from")).alias("joined"))
    )
    complete_weeks = collect_list(
        when(col("own_reported") & col("other_reported"), col("week"))
    )
    stores = checkpoint_reliably(
        aggregate_weekly_flags(reporting)
        .join(cutoffs, "category_id")
        .groupBy(*STORE_CATEGORY_KEY, "company_id")
        .agg(F.min("week").alias("first_week"), complete_weeks.alias("complete"))
        .join(opt_in_weeks, ["store_id", "company_id"], "left")
    )

    def get_week_offset(week: Column | str) -> Column:
        return weeks_between(week, "join_week")

    def count_complete_weeks(start_offset: int, end_offset: int) -> Column:
        return size(
            F.filter(
                "complete",
                lambda week: get_week_offset(week).between(start_offset, end_offset),
            )
        )

    is_eligible = get_week_offset("first_week") <= -span_weeks
    is_treated = is_true(get_week_offset("joined") == 0)
    is_control = ~is_true(get_week_offset("joined") <= span_weeks)
    cohorts = stores.withColumn("join_week", col("joined"))
    cohorts = cohorts.where(
        is_eligible & (get_week_offset(sales_week_lit(last_due_week)) >= span_weeks)
    ).select("category_id", "join_week")
    return (
        stores.join(prepare_lookup(cohorts.distinct()), "category_id")
        .where(is_eligible)
        .withColumn(
            "change",
            count_complete_weeks(1, span_weeks) - count_complete_weeks(-span_weeks, -1),
        )
        .groupBy("category_id", "join_week")
        .agg(
            count_if(is_treated).alias("joiners"),
            count_if(is_control).alias("controls"),
            avg(when(is_treated, col("change"))).alias("joiner_change"),
            avg(when(is_control, col("change"))).alias("control_change"),
        )
        .withColumn("effect", col("joiner_change") - col("control_change"))
    )


def _get_weekly_lines(matched: DataFrame) -> DataFrame:
    lines = matched.where(is_active_and_not_null("store_id", "week_end", "material_id"))
    return lines.select("store_id", sales_week().alias("week"), "material_id")
