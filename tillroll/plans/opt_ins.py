"""Store opt-ins to each company's scan incentive, and their effective periods."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, greatest, least, when

from tillroll.functions.logic import is_active_and_not_null, all_not_null
from tillroll.functions.time import (
    from_seconds,
    is_in_effect,
    timestamp_lit,
    to_seconds,
)
from tillroll.operators.intervals import merge_intervals
from tillroll.plans.config import get_active_types, filter_by_type
from tillroll.vocabulary import DEFAULT_CODES, STORE_CATEGORY_KEY, Codes


def get_scan_incentives(
    initiatives: DataFrame, type_code: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Return the scan incentive opt-in initiatives, including inactive ones."""
    incentives = filter_by_type(
        initiatives,
        "type_id",
        get_active_types(type_code, "initiative", codes.incentive_type),
    )
    return filter_by_type(
        incentives,
        "subtype_id",
        get_active_types(type_code, "initiative_subtype", codes.opt_in_subtype),
    )


def enrolments(
    options: DataFrame, incentives: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Return the valid store options for scan incentives, each clipped to its initiative's effective period.

    An option with a missing date is kept with null bounds, so it is never in effect.
    """
    incentives = incentives.where("active").select(
        "initiative_id", "company_id", "end_sell_at", "end_at"
    )
    has_all_dates = all_not_null("valid_from", "valid_to", "end_sell_at", "end_at")
    return (
        options.where(
            is_active_and_not_null("store_id")
            & (col("option_status") == codes.valid_option)
        )
        .join(incentives, ["initiative_id", "company_id"])
        .select(
            "store_id",
            "company_id",
            "initiative_id",
            when(has_all_dates, greatest("valid_from", "end_sell_at")).alias(
                "valid_from"
            ),
            when(has_all_dates, least("valid_to", "end_at")).alias("valid_to"),
        )
    )


def get_effective_opt_ins(
    store_enrolments: DataFrame, cutoffs: DataFrame, run_date: date
) -> DataFrame:
    """Return the store-category pairs opted in on ``run_date``. An enrolment covers all categories of its company."""
    current_enrolments = store_enrolments.where(is_in_effect(timestamp_lit(run_date)))
    return (
        current_enrolments.join(cutoffs, "company_id")
        .select(*STORE_CATEGORY_KEY)
        .distinct()
    )


def merge_opt_in_intervals(store_enrolments: DataFrame) -> DataFrame:
    """Merge enrolments across initiatives into contiguous intervals per store and company, at second precision."""
    keys = ["store_id", "company_id"]
    intervals = store_enrolments.select(
        *keys,
        to_seconds("valid_from").alias("start"),
        to_seconds("valid_to").alias("end"),
        "initiative_id"
    )
    merged_intervals = merge_intervals(
        intervals, keys, count_distinct("initiative_id").alias("initiatives")
    )
    return merged_intervals.select(
        *keys,
        from_seconds("start").alias("spell_from"),
        from_seconds("end").alias("spell_to"),
        "initiatives"
    )
