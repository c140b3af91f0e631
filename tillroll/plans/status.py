"""Compute each store's programme status per category and detect changes against the stored history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillroll.functions.audit import AuditContext
from tillroll.functions.logic import all_not_null
from tillroll.functions.time import is_in_effect, timestamp_lit
from tillroll.operators.joins import anti_join, allow_skew_split
from tillroll.operators.versions import changed_versions
from tillroll.plans.calendar import CalendarContext
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import TEXT, TIME, columns, create_empty_df
from tillroll.vocabulary import (
    AUTOMATED,
    ONBOARDING,
    STORE_CATEGORY_KEY,
    SUBMITTED,
    TRANSITION,
)

STATUS_CHANGE = columns(
    store_id=TEXT,
    category_id=TEXT,
    replaced_version_id=TEXT,
    type_id=TEXT,
    old_status=TEXT,
    new_status=TEXT,
    valid_from=TIME,
)


def first_submissions(reporting: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each store's earliest submission per configured category, at or after the category's cutoff."""
    return (
        reporting.where("active")
        .join(cutoffs, "category_id")
        .where("submitted_at >= cutoff")
        .groupBy(*STORE_CATEGORY_KEY, "company_id")
        .agg(F.min("submitted_at").alias("first_submitted_at"))
    )


def first_submission_since_cutoff() -> Column:
    """Return a conditional aggregate for ``first_submitted_at``, which is null if all rows precede ``cutoff``.

    Use this when rows before the cutoff are also needed and cannot be filtered out.
    """
    return F.min(when(col("submitted_at") >= col("cutoff"), col("submitted_at"))).alias(
        "first_submitted_at"
    )


def mark_opt_ins(earliest_submissions: DataFrame, opt_ins: DataFrame) -> DataFrame:
    """Add ``opted_in`` to the first submissions. Both inputs have one row per store and category."""
    joined = earliest_submissions.join(
        opt_ins.withColumn("opted_in", lit(True)), STORE_CATEGORY_KEY, "left"
    )
    return joined.drop("company_id").withColumn("opted_in", isnotnull("opted_in"))


def classify_status(
    earliest_submissions: DataFrame, opt_ins: DataFrame, context: CalendarContext | None
) -> DataFrame:
    """Add ``opted_in`` and ``store_status`` to the first submissions.

    A store that has not opted in is ``SUBMITTED``. An opted-in store is ``ONBOARDING`` if it first submitted in the
    current cycle, ``TRANSITION`` if in the previous quarter, and ``AUTOMATED`` if before that. The status is null
    if it first submitted in an earlier cycle of the current quarter. Without a calendar context, all statuses are null.
    """
    status = _status_column(context) if context else lit(None).cast("string")
    return mark_opt_ins(earliest_submissions, opt_ins).withColumn(
        "store_status", status
    )


def status_changes(
    statuses: DataFrame,
    history: DataFrame,
    type_id: str | None,
    context: CalendarContext | None,
) -> DataFrame:
    """Return the statuses that differ from a version in effect on the run date, or that have no such version.

    Overlapping versions are compared individually. A future-dated version is not yet in effect, so a change
    scheduled for the next cycle is detected again on every run until that cycle starts.
    """
    if context is None or type_id is None:
        return create_empty_df(statuses.sparkSession, STATUS_CHANGE)
    current_versions = (
        history.where(col("active") & (col("type_id") == type_id))
        .where(is_in_effect(timestamp_lit(context.run_date)))
        .selectExpr(
            *STORE_CATEGORY_KEY,
            "version_id AS replaced_version_id",
            "attribute_value AS old_status"
        )
    )
    new_statuses = checkpoint_reliably(
        statuses.where(all_not_null("store_status")).selectExpr(
            *STORE_CATEGORY_KEY, "store_status AS new_status"
        )
    )
    # Use an inner join plus an anti join: with an outer join, Spark could not split the skewed partition of a store
    # that has a very large number of versions.
    updates = current_versions.join(
        allow_skew_split(new_statuses), STORE_CATEGORY_KEY
    ).where("NOT new_status <=> old_status")
    return (
        updates.unionByName(
            anti_join(
                new_statuses, current_versions, STORE_CATEGORY_KEY, hot_keys=False
            ),
            allowMissingColumns=True,
        )
        .withColumns({"type_id": lit(type_id), "valid_from": _effective_date(context)})
        .select(*STATUS_CHANGE.names)
    )


def build_status_version_changes(
    history: DataFrame, changes: DataFrame, audit: AuditContext
) -> DataFrame:
    """Return the SCD Type 2 versions closed or opened by the status changes, with the changes applied."""
    return changed_versions(
        history, changes.withColumnRenamed("new_status", "attribute_value"), audit
    )


def _status_column(context: CalendarContext) -> Column:
    first_submitted_at = col("first_submitted_at")
    prev_quarter_bounds = timestamp_lit(context.prev_quarter_start), timestamp_lit(
        context.prev_quarter_end
    )
    return (
        when(~col("opted_in"), SUBMITTED)
        .when(first_submitted_at >= timestamp_lit(context.cycle_start), ONBOARDING)
        .when(first_submitted_at.between(*prev_quarter_bounds), TRANSITION)
        .when(first_submitted_at < timestamp_lit(context.prev_quarter_start), AUTOMATED)
    )


def _effective_date(context: CalendarContext) -> Column:
    """Return the first cycle start on or after the run date for ``AUTOMATED``, and the run date for other statuses."""
    cycle_starts_today = context.cycle_start.date() == context.run_date
    cycle_boundary = (
        context.cycle_start if cycle_starts_today else context.next_cycle_start
    )
    return when(
        col("new_status") == AUTOMATED, timestamp_lit(cycle_boundary)
    ).otherwise(timestamp_lit(context.run_date))
