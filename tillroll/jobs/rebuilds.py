"""Backfills and incremental rebuilds of the retail target by date range.

``week_end`` is part of every key that the flags depend on, so a week's flags can be computed from that
week's lines alone, and the filter is pushed down to the feed scans.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trunc

from tillroll.functions.audit import AuditContext
from tillroll.functions.logic import all_not_null
from tillroll.functions.time import cast_to_date, timestamp_lit, shift_timestamp
from tillroll.jobs.results import WriteResult, report_inserts
from tillroll.plans.reporting import reportable_lines, store_category_flags
from tillroll.plans.warehouse import FLAG_INPUTS, Warehouse
from tillroll.sources.stored import BY_WEEK, StoredTable

LOAD_WATERMARK_KEY = "loaded until"
_BACKFILL_LABEL = "backfill"


def backfill_retail_reporting(
    warehouse: Warehouse,
    target: StoredTable | None = None,
    *,
    user: str | None = None,
    clock: datetime | None = None,
) -> list[WriteResult]:
    """Backfill an empty retail target by calendar quarter, oldest first and lines with a null week last.

    Each chunk is a separate labelled commit, so a restart resumes from the first uncommitted chunk.
    """
    target = target or warehouse.target("retail_reporting")
    if (
        not any(key.startswith(_BACKFILL_LABEL) for key in target.head.marks)
        and not target.read().isEmpty()
    ):
        raise ValueError(
            f"A backfill needs an empty target, but {target.location} has rows"
        )
    warehouse.check(*FLAG_INPUTS)
    audit = AuditContext.of(warehouse.spark, user, clock)
    lines_df = warehouse.lines
    results = []
    for quarter, quarter_filter in _build_quarter_filters(lines_df).items():
        label = f"{_BACKFILL_LABEL} {quarter}"
        if not target.find(label):
            flags_df = store_category_flags(
                lines_df.where(quarter_filter), warehouse.role_lookup
            )
            commit = target.append(flags_df.withColumns(audit.created_active()), label)
            results.append(
                report_inserts("retail_reporting", target, commit, note=quarter)
            )
    return results


def rebuild_touched_weeks(
    warehouse: Warehouse, *, user: str | None = None, clock: datetime | None = None
) -> tuple[WriteResult, list[date]]:
    """Overwrite the weeks with lines submitted since the last run, and return the write result and those weeks.

    The target must be partitioned by week. Its watermark advances to the clock in the same commit that overwrites
    the partitions. If there is no watermark, all weeks are rebuilt.
    """
    warehouse.check(*FLAG_INPUTS)
    audit = AuditContext.of(warehouse.spark, user, clock)
    target = warehouse.target("retail_reporting")
    if target.partitioning != BY_WEEK:
        raise ValueError(f"{target.location} is not stored by week")
    watermark = datetime.fromisoformat(
        target.head.marks.get(LOAD_WATERMARK_KEY, datetime.min.isoformat())
    )

    lines_df = warehouse.lines
    is_new = (col("submitted_at") > timestamp_lit(watermark)) & (
        col("submitted_at") <= timestamp_lit(audit.at)
    )
    affected_partitions = BY_WEEK.values_in(
        lines_df.where(is_new & all_not_null("week_end"))
    )
    week_end_dates = [date.fromisoformat(value) for value in affected_partitions]

    flags_df = store_category_flags(
        lines_df.where(_build_week_end_filter(week_end_dates)), warehouse.role_lookup
    )
    metadata = {LOAD_WATERMARK_KEY: max(watermark, audit.at).isoformat()}
    commit = target.replace(
        flags_df.withColumns(audit.created_active()),
        affected_partitions,
        marks=metadata,
    )
    return (
        report_inserts(
            "retail_reporting",
            target,
            commit,
            note=f"{len(week_end_dates)} weeks rebuilt",
        ),
        week_end_dates,
    )


def _build_quarter_filters(lines_df: DataFrame) -> dict[str, Column]:
    week_end = col("week_end")
    quarters_df = (
        reportable_lines(lines_df)
        .select(trunc(cast_to_date(week_end), "quarter"))
        .distinct()
    )
    quarter_starts = {row[0] for row in quarters_df.collect()}
    filters = {}
    for start in sorted(quarter_starts - {None}):
        quarter_filter = (week_end >= timestamp_lit(start)) & (
            week_end < shift_timestamp(timestamp_lit(start), 1, "QUARTER")
        )
        filters[f"{start.year}-Q{(start.month + 2) // 3}"] = quarter_filter
    if None in quarter_starts:
        filters["no week"] = week_end.isNull()
    return filters


def _build_week_end_filter(week_end_dates: list[date]) -> Column:
    if not week_end_dates:
        return lit(False)
    week_end = col("week_end")
    # The range filter is logically redundant, but unlike the isin filter it lets Parquet skip row groups.
    range_filter = (week_end >= timestamp_lit(min(week_end_dates))) & (
        week_end < shift_timestamp(timestamp_lit(max(week_end_dates)), 1, "DAY")
    )
    return range_filter & cast_to_date(week_end).isin(week_end_dates)
