"""Reports on scan incentive enrolment and reporting compliance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from tillroll.functions.logic import is_active_and_not_null, is_true, all_not_null
from tillroll.functions.time import (
    dates_between,
    cast_to_date,
    ceil_to_date,
    from_seconds,
    is_in_effect,
    timestamp_lit,
    start_of_day,
    sales_week,
    to_seconds,
)
from tillroll.operators.intervals import merge_intervals
from tillroll.operators.joins import prepare_lookup, flag_if_exists
from tillroll.plans.calendar import with_period
from tillroll.plans.reporting import any_flag_aggregates
from tillroll.vocabulary import DEFAULT_CODES, FLAG_COLUMNS, STORE_CATEGORY_KEY, Codes


def daily_opted_in_stores(
    enrolments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each company's opted-in stores at the start of every day, with joiners and leavers.

    Each interval emits one join and one leave event regardless of length. The daily count is their net running total.
    """
    base_date = lit(first_day - timedelta(days=1))
    num_days = (last_day - first_day).days + 1
    intervals = enrolments.where(all_not_null("valid_from", "valid_to")).select(
        "store_id",
        "company_id",
        greatest(datediff(ceil_to_date("valid_from"), base_date), lit(0)).alias(
            "start"
        ),
        least(datediff(cast_to_date("valid_to"), base_date), lit(num_days)).alias(
            "end"
        ),
    )
    events = merge_intervals(intervals, ["store_id", "company_id"]).unpivot(
        "company_id",
        [col("start").alias("joined"), (col("end") + 1).alias("left")],
        "move",
        "day",
    )
    day_offsets = explode(sequence(lit(0), lit(num_days)))
    date_spine = (
        enrolments.select("company_id").distinct().withColumn("day", day_offsets)
    )
    net_change = F.sum(col("joined_stores") - col("left_stores"))
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("company_id", date_add(base_date, "day").alias("run_date"))
        .agg(
            *(
                count_if(col("move") == event).alias(f"{event}_stores")
                for event in ("joined", "left")
            )
        )
        .withColumn(
            "stores",
            net_change.over(Window.partitionBy("company_id").orderBy("run_date")),
        )
        .where(col("run_date").between(first_day, last_day))
        .select("company_id", "run_date", "stores", "joined_stores", "left_stores")
    )


def opted_in_silent_stores(
    opt_ins: DataFrame,
    reporting: DataFrame,
    run_date: date,
    max_inactive_days: int = 28,
) -> DataFrame:
    """Find opted-in stores that ``never`` reported a category or have ``lapsed``, which their status does not show."""
    latest_submissions = (
        reporting.where(
            col("active") & (col("submitted_at") <= timestamp_lit(run_date))
        )
        .groupBy(*STORE_CATEGORY_KEY)
        .agg(F.max("submitted_at").alias("last_submitted_at"))
    )
    inactive_days = datediff(lit(run_date), cast_to_date("last_submitted_at")).cast(
        "long"
    )
    finding = when(inactive_days.isNull(), "never").when(
        inactive_days > max_inactive_days, "lapsed"
    )
    return (
        opt_ins.join(latest_submissions, STORE_CATEGORY_KEY, "left")
        .select(
            *STORE_CATEGORY_KEY,
            finding.alias("finding"),
            "last_submitted_at",
            inactive_days.alias("silent_days"),
        )
        .where(all_not_null("finding"))
    )


def quarterly_reporting_compliance(
    enrolments: DataFrame,
    cutoffs: DataFrame,
    reporting: DataFrame,
    quarters: DataFrame,
    last_due_week: date,
) -> DataFrame:
    """Compare required and reported weeks for each opted-in store, per category and fiscal quarter."""
    required_from = greatest(from_seconds(to_seconds("valid_from")), "cutoff")
    required_weeks = (
        enrolments.where(all_not_null("valid_from", "valid_to"))
        .join(cutoffs, "company_id")
        .groupBy(
            *STORE_CATEGORY_KEY,
            sales_week(ceil_to_date(required_from)).alias("first_week"),
        )
        .agg(
            least(cast_to_date(F.max("valid_to")), lit(last_due_week)).alias("last_day")
        )
        .select(
            *STORE_CATEGORY_KEY,
            explode(dates_between("first_week", "last_day", 7)).alias("week"),
        )
        .withColumn("owed", lit(True))
    )
    reported_weeks = reporting.where("active").select(
        *STORE_CATEGORY_KEY, sales_week().alias("week"), *FLAG_COLUMNS
    )
    weekly_flags = (
        required_weeks.unionByName(reported_weeks, allowMissingColumns=True)
        .groupBy(*STORE_CATEGORY_KEY, "week")
        .agg(
            bool_or("owed").alias("owed"),
            bool_or(isnull("owed")).alias("reported"),
            *any_flag_aggregates(),
        )
        .where("owed")
    )
    return (
        with_period(weekly_flags, quarters, start_of_day("week"), "quarter_code")
        .groupBy("quarter_code", *STORE_CATEGORY_KEY)
        .agg(
            count("*").alias("owed_weeks"),
            count_if("reported").alias("reported_weeks"),
            count_if(col("own_reported") & col("other_reported")).alias(
                "complete_weeks"
            ),
        )
        .withColumn("compliance", col("complete_weeks") / col("owed_weeks"))
    )


def ineffective_enrolments(
    options: DataFrame,
    incentives: DataFrame,
    cutoffs: DataFrame,
    run_date: date,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Find stores that enrolled in a company's incentive but are not opted in on the run date, with the reasons.

    Each option is labelled with its first failed check. A store is excluded if any of its options passes them all.
    """
    as_of = timestamp_lit(run_date)
    incentive_lookup = flag_if_exists(
        incentives, cutoffs, ["company_id"], "configured"
    ).select(
        "initiative_id",
        col("company_id").alias("offered_by"),
        "configured",
        (col("active") & is_in_effect(as_of, "end_sell_at", "end_at")).alias("running"),
    )
    checks = {
        "option_not_valid": col("option_status") == codes.valid_option,
        "wrong_company": col("company_id") == col("offered_by"),
        "option_not_in_effect": is_in_effect(as_of),
        "initiative_not_running": col("running"),
        "no_category_configured": col("configured"),
    }
    return (
        options.where(is_active_and_not_null("store_id"))
        .join(prepare_lookup(incentive_lookup), "initiative_id")
        .withColumn(
            "reason",
            coalesce(
                *(when(~is_true(check), reason) for reason, check in checks.items())
            ),
        )
        .groupBy("store_id", col("offered_by").alias("company_id"))
        .agg(
            count("*").alias("options"),
            array_join(sort_array(collect_set("reason")), ",").alias("reasons"),
            bool_or(isnull("reason")).alias("opted_in"),
        )
        .where("NOT opted_in")
        .drop("opted_in")
    )
