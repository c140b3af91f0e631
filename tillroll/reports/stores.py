"""Store reporting activity over time.

Each report first aggregates its input to one row per store and week. Window partition sizes are therefore
bounded by the number of weeks, regardless of how many lines a store has.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
)

from tillroll.functions.logic import is_active_and_not_null, total
from tillroll.functions.time import (
    dates_between,
    sales_week,
    sales_week_lit,
    weeks_between,
)
from tillroll.operators.similarity import similar_sets
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.calendar import with_period
from tillroll.plans.reporting import any_flag_aggregates, aggregate_weekly_flags
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import DEFAULT_CODES, STORE_CATEGORY_KEY, STORE_WEEK_KEY, Codes


def store_submitter_history(matched: DataFrame) -> DataFrame:
    """Build each store's submitter history, with a new version whenever the top weekly submitter by lines changes."""
    week_window = Window.partitionBy("store_id").orderBy("week")
    weekly_submitters = (
        matched.where(is_active_and_not_null(*STORE_WEEK_KEY))
        .groupBy("store_id", sales_week().alias("week"), "submitter")
        .count()
        .groupBy("store_id", "week")
        .agg(min_by("submitter", struct(-col("count"), "submitter")).alias("submitter"))
        .withColumns(
            {
                "changed": ~col("submitter").eqNullSafe(
                    lag("submitter").over(week_window)
                ),
                "position": F.row_number().over(week_window),
                "end_position": count("*").over(Window.partitionBy("store_id")) + 1,
            }
        )
    )
    next_position = coalesce(lead("position").over(week_window), "end_position")
    return weekly_submitters.where("changed").select(
        "store_id",
        F.row_number().over(week_window).cast("long").alias("version_number"),
        "submitter",
        col("week").alias("from_week"),
        date_sub(lead("week").over(week_window), 1).alias("until_date"),
        (next_position - col("position")).alias("reported_weeks"),
    )


def store_reporting_streaks(reporting: DataFrame, last_due_week: date) -> DataFrame:
    """Compute each store's longest and current streak of weeks with both flags set, per category."""
    row_number = F.row_number().over(
        Window.partitionBy(*STORE_CATEGORY_KEY).orderBy("week")
    )
    streaks = (
        aggregate_weekly_flags(reporting)
        .where(
            col("own_reported") & col("other_reported") & (col("week") <= last_due_week)
        )
        .withColumn("streak", date_sub("week", 7 * row_number))
        .groupBy(*STORE_CATEGORY_KEY, "streak")
        .agg(
            count("*").alias("weeks"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )
    return streaks.groupBy(*STORE_CATEGORY_KEY).agg(
        F.sum("weeks").alias("complete_weeks"),
        count("*").alias("streaks"),
        F.max("weeks").alias("longest_weeks"),
        min_by("first_week", struct(-col("weeks"), "first_week")).alias("longest_from"),
        total("weeks", col("last_week") == sales_week_lit(last_due_week)).alias(
            "current_weeks"
        ),
    )


def rolling_reporting_stores(
    reporting: DataFrame,
    first_week: date,
    last_week: date,
    window_sizes: tuple[int, ...] = (1, 4, 13),
) -> DataFrame:
    """Compute exact distinct store counts per category over trailing windows of ``window_sizes`` weeks.

    Only a store's latest report is counted: each report is forward-filled until the next one, or until it falls
    outside the largest window. This turns the distinct counts into sums over a small histogram.
    """
    week_window = Window.partitionBy(*STORE_CATEGORY_KEY).orderBy("week")
    fill_weeks = least(
        weeks_between(lead("week").over(week_window), "week"), lit(max(window_sizes))
    )
    histogram = checkpoint_reliably(
        aggregate_weekly_flags(reporting)
        .withColumns(
            {
                "stands_for": fill_weeks.cast("int"),
                "is_first": F.row_number().over(week_window) == 1,
            }
        )
        .groupBy("category_id", "week", "stands_for", "is_first")
        .agg(count("*").alias("stores"))
    )
    age = col("age")
    forward_filled = histogram.withColumn(
        "age", explode(sequence(lit(0), col("stands_for") - 1))
    )
    all_weeks = explode(
        dates_between(sales_week_lit(first_week), sales_week_lit(last_week), 7)
    )
    date_spine = (
        histogram.select("category_id").distinct().withColumn("week_date", all_weeks)
    )
    return (
        forward_filled.withColumn("week_date", date_add("week", 7 * age))
        .where(col("week_date").between(first_week, last_week))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category_id", "week_date")
        .agg(
            total("stores", col("is_first") & (age == 0)).alias("new_stores"),
            *(
                total("stores", age < size).alias(f"stores_{size}w")
                for size in window_sizes
            ),
        )
    )


def store_cohort_retention(lines: DataFrame, last_week: date) -> DataFrame:
    """Compute weekly retention for store cohorts defined by their first reported week."""
    cohort_counts = checkpoint_reliably(
        lines.where(is_active_and_not_null("store_id", "week_end"))
        .select("store_id", sales_week().alias("week"))
        .distinct()
        .where(col("week") <= last_week)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("store_id")))
        .groupBy("cohort_week", weeks_between("week", "cohort_week").alias("age_weeks"))
        .agg(count("*").alias("reporting_stores"))
    )
    ages = explode(
        sequence(lit(0), weeks_between(sales_week_lit(last_week), "cohort_week"))
    )
    return (
        cohort_counts.where("age_weeks = 0")
        .select(
            "cohort_week",
            ages.alias("age_weeks"),
            col("reporting_stores").alias("cohort_stores"),
        )
        .join(cohort_counts, ["cohort_week", "age_weeks"], "left")
        .fillna({"reporting_stores": 0})
        .withColumn("retention", col("reporting_stores") / col("cohort_stores"))
    )


def category_coverage_rollup(
    reporting: DataFrame,
    company: DataFrame,
    quarters: DataFrame,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Count distinct reporting stores per fiscal quarter: by category, by company and overall."""
    categories = company.where(is_active_and_not_null("code")).select(
        col("company_id").alias("category_id"),
        substring("code", 1, codes.company_code_length).alias("company_code"),
        col("code").alias("category_code"),
    )
    active_rows = reporting.where(is_active_and_not_null("store_id")).join(
        categories, "category_id"
    )

    store_week_key = ["quarter_code", "store_id", "week_end"]
    levels = ["company_code", "category_code"]
    grain = when(isnull("company_code"), "total").when(
        isnull("category_code"), "company"
    )
    depths = list(range(len(levels) + 1))
    rows_with_quarter = with_period(active_rows, quarters, "week_end", "quarter_code")
    # Explode to one row per grain only after repartitioning. Grouping sets would require another shuffle.
    return (
        repartition_for_size(
            rows_with_quarter,
            len(depths) * reporting.count(),
            "quarter_code",
            "store_id",
        )
        .withColumn("depth", explode(lit(depths)))
        .withColumns(
            {
                level: when(col("depth") > index, col(level))
                for index, level in enumerate(levels)
            }
        )
        .groupBy(*store_week_key, *levels)
        .agg(*any_flag_aggregates())
        .groupBy("quarter_code", *levels, "store_id")
        .agg(*any_flag_aggregates(), count("*").alias("weeks"))
        .groupBy("quarter_code", grain.otherwise("category").alias("grain"), *levels)
        .agg(
            count("*").alias("stores"),
            count_if("own_reported").alias("own_stores"),
            count_if("other_reported").alias("other_stores"),
            F.sum("weeks").alias("store_weeks"),
        )
    )


def similar_store_assortments(
    matched: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_materials: int = 20
) -> DataFrame:
    """Find all store pairs with similar material sets (Jaccard), which can indicate sister stores or copied files."""
    lines = matched.where(is_active_and_not_null("store_id", "material_id"))
    pairs = similar_sets(lines, "store_id", "material_id", min_jaccard, min_materials)
    return pairs.withColumnsRenamed(
        {"a": "store_a", "b": "store_b", "shared": "shared_materials"}
    )
