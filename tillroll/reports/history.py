"""Queries and audits on the effective-dated history. ``versions`` holds the active status versions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    least,
    when,
)

from tillroll.functions.logic import is_active_and_not_null, is_true, all_not_null
from tillroll.functions.time import (
    cast_to_date,
    is_in_effect,
    timestamp_lit,
    shift_timestamp,
)
from tillroll.operators.joins import (
    prepare_lookup,
    point_in_time_join,
    range_join,
    allow_skew_split,
)
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.versions import latest_value
from tillroll.plans.config import get_active_types
from tillroll.vocabulary import (
    DEFAULT_CODES,
    REPORTING_KEY,
    STATUSES,
    STORE_CATEGORY_KEY,
    Codes,
)


def store_attributes_as_of(
    history: DataFrame,
    type_code: DataFrame,
    as_of: date | datetime,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Pivot the status, format and remark in effect at ``as_of`` into one row per store and category."""
    attribute_codes = {
        "store_status": codes.status_attribute,
        "store_format": codes.format_attribute,
        "remark": codes.remark_attribute,
    }
    aggregates = [
        latest_value("attribute_value", col("code") == code).alias(name)
        for name, code in attribute_codes.items()
    ]
    return (
        history.where(
            is_active_and_not_null(*STORE_CATEGORY_KEY)
            & is_in_effect(timestamp_lit(as_of))
        )
        .join(
            get_active_types(type_code, "attribute", *attribute_codes.values()),
            "type_id",
        )
        .groupBy(*STORE_CATEGORY_KEY)
        .agg(*aggregates, count("*").alias("version_count"))
    )


def reporting_with_status(reporting: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each active reporting row to every status version in effect at its submission time."""
    statuses = versions.select(
        *STORE_CATEGORY_KEY,
        "valid_from",
        "valid_to",
        "version_id",
        col("attribute_value").alias("store_status")
    )
    active_rows = reporting.where("active").select(*REPORTING_KEY)
    return point_in_time_join(active_rows, statuses, STORE_CATEGORY_KEY, "submitted_at")


def status_history_faults(versions: DataFrame) -> DataFrame:
    """Validate the status history and return one row per version and failed check.

    Overlap detection avoids pairwise comparison. A version overlaps another if they share a start time, if an
    earlier version ends at or after its start, or if the next version starts at or before its end.
    """
    start_key = [*STORE_CATEGORY_KEY, "valid_from"]
    is_well_formed = all_not_null(*STORE_CATEGORY_KEY) & (
        col("valid_from") <= col("valid_to")
    )
    version_starts = (
        versions.where(is_well_formed)
        .groupBy(*start_key)
        .agg(count("*").alias("starting"), F.max("valid_to").alias("latest_end"))
    )
    neighbour_bounds = (
        OrderedGroups.of(version_starts, STORE_CATEGORY_KEY, ["valid_from"])
        .max_before("reach", "latest_end")
        .min_after("next_start", "valid_from")
    )
    fault_conditions = {
        "incomplete": ~all_not_null(*start_key, "valid_to"),
        "inverted": col("valid_to") < col("valid_from"),
        "bad_value": ~is_true(col("attribute_value").isin(STATUSES)),
        "overlap": is_well_formed
        & expr("starting > 1 OR reach >= valid_from OR next_start <= valid_to"),
        "gap_before": is_well_formed
        & (col("reach") < shift_timestamp("valid_from", -1, "SECOND")),
    }
    faults = array_compact(
        array(*(when(condition, name) for name, condition in fault_conditions.items()))
    )
    versions_with_bounds = versions.join(
        allow_skew_split(neighbour_bounds.rows), start_key, "left"
    )
    return versions_with_bounds.select(
        "version_id", explode(faults).alias("fault"), *STORE_CATEGORY_KEY
    )


def unrefreshed_statuses(
    versions: DataFrame, statuses: DataFrame, cutoffs: DataFrame, run_date: date
) -> DataFrame:
    """Find current versions that the refresh neither confirms nor replaces because it computes no status for them."""
    current_versions = versions.where(
        all_not_null(*STORE_CATEGORY_KEY) & is_in_effect(timestamp_lit(run_date))
    )
    reason = (
        when(isnull("cutoff"), "category_not_configured")
        .when(isnull("first_submitted_at"), "no_submission_since_cutoff")
        .otherwise("no_rule_applies")
    )
    return (
        current_versions.join(allow_skew_split(statuses), STORE_CATEGORY_KEY, "left")
        .where(isnull("store_status"))
        .join(cutoffs, "category_id", "left")
        .select(
            "version_id",
            *STORE_CATEGORY_KEY,
            col("attribute_value").alias("store_status"),
            reason.alias("reason")
        )
    )


def status_counts_by_cycle(
    versions: DataFrame, cycles: DataFrame, until: date
) -> DataFrame:
    """Compute the count and share of each category's stores by status at the start of every fiscal cycle."""
    started_cycles = cycles.where(
        col("active") & (col("start_at") <= timestamp_lit(until))
    )
    cycle_starts = prepare_lookup(
        started_cycles.select(col("start_at").alias("cycle_start")).distinct()
    )
    # Clamp open-ended versions to the reporting range, so the range join expands them over only a few years.
    min_start = started_cycles.agg(F.min("start_at")).first()[0] or until
    clamped_versions = versions.where(
        all_not_null(*STORE_CATEGORY_KEY, "valid_from", "valid_to")
    ).withColumns(
        {
            "since": greatest("valid_from", timestamp_lit(min_start)),
            "till": least("valid_to", timestamp_lit(until)),
        }
    )
    category_stores = F.sum("stores").over(
        Window.partitionBy("cycle_start", "category_id")
    )
    return (
        range_join(cycle_starts, clamped_versions, col("cycle_start"), "since", "till")
        .groupBy("cycle_start", *STORE_CATEGORY_KEY)
        .agg(latest_value("attribute_value").alias("store_status"))
        .groupBy("cycle_start", "category_id", "store_status")
        .agg(count("*").alias("stores"))
        .withColumn("store_share", col("stores") / category_stores)
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Count status transitions per category, with the mean number of days spent in the previous status."""
    valid_versions = versions.where(
        all_not_null(*STORE_CATEGORY_KEY)
        & col("attribute_value").isin(STATUSES)
        & expr("valid_from <= valid_to")
    ).select(
        *STORE_CATEGORY_KEY,
        "valid_from",
        "version_id",
        col("attribute_value").alias("to_status")
    )
    status_changes = (
        OrderedGroups.of(
            valid_versions, STORE_CATEGORY_KEY, ["valid_from", "version_id"]
        )
        .previous("from_status", "to_status")
        .where(~col("to_status").eqNullSafe(col("from_status")))
        .max_before("stayed_since", "valid_from")
    )
    days_in_status = datediff(cast_to_date("valid_from"), cast_to_date("stayed_since"))
    outgoing_transitions = F.sum("moves").over(
        Window.partitionBy("category_id", "from_status")
    )
    return (
        status_changes.rows.where(all_not_null("from_status"))
        .groupBy("category_id", "from_status", "to_status")
        .agg(count("*").alias("moves"), avg(days_in_status).alias("mean_days"))
        .withColumn("move_share", col("moves") / outgoing_transitions)
    )
