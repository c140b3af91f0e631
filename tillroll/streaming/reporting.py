"""Streaming versions of the reporting loads and status classification, using the same rules as the batch jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.audit import AuditContext
from tillroll.functions.logic import is_active_and_not_null, first_row, all_not_null
from tillroll.operators.joins import prepare_lookup
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.reporting import (
    PLACEHOLDER_KEY,
    copartition_with_flags,
    combine_evidence,
    build_flag_evidence,
    match_placeholders,
    find_new_deliveries,
    new_retail_rows,
    reportable_lines,
    drop_absorbed_placeholders,
    store_category_flags,
)
from tillroll.plans.status import classify_status, first_submission_since_cutoff
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.schemas import CATEGORY_FLAGS, FLAG, INTEGER, TEXT, TIME, columns
from tillroll.sources.stored import BY_MONTH, BY_WEEK, StoredTable
from tillroll.streaming.runner import Stream, append_batch, cached
from tillroll.vocabulary import DELIVERY_KEY, FEEDS, STORE_CATEGORY_KEY

LIVE_FLAGS = columns(CATEGORY_FLAGS, catalogued=FLAG, absorbed=FLAG)
STORE_STATUS = columns(
    store_id=TEXT,
    category_id=TEXT,
    first_submitted_at=TIME,
    opted_in=FLAG,
    store_status=TEXT,
    followed_rows=INTEGER,
)


def stream_submitter_reporting(
    warehouse: Warehouse,
    target: StoredTable,
    stream: Stream,
    *,
    user: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Append each active delivery once. If the target is partitioned by week, only affected weeks are read."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        audit = AuditContext.of(warehouse.spark, user, clock)
        with cached(lines.distinct()) as deliveries:
            append_batch(
                target,
                find_new_deliveries(
                    deliveries, target.read_near(deliveries)
                ).withColumns(audit.created()),
            )

    def transform(lines: DataFrame) -> DataFrame:
        return lines.where(is_active_and_not_null(*DELIVERY_KEY)).select(
            "feed", *DELIVERY_KEY, "active"
        )

    return stream.follow(warehouse, FEEDS, transform, write_batch)


def stream_retail_load(
    warehouse: Warehouse,
    target: StoredTable,
    stream: Stream,
    *,
    user: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Run the retail load on each micro-batch, writing to the same target as the scheduled load.

    The load never updates an existing store delivery, so all of its lines must arrive in one batch. If that is not
    guaranteed, use ``stream_retail_reporting``. If the target is partitioned by week, only affected weeks are read.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        if progress_markers := stream.progress(target, batch_id):
            audit_columns = AuditContext.of(
                warehouse.spark, user, clock
            ).created_active()
            with cached(store_category_flags(lines, warehouse.role_lookup)) as flags:
                existing_df = copartition_with_flags(
                    target.read_near(flags), lines, warehouse.role_lookup
                )
                append_batch(
                    target,
                    new_retail_rows(flags, existing_df).withColumns(audit_columns),
                    progress_markers,
                )

    return stream.follow(warehouse, FEEDS, reportable_lines, write_batch)


def stream_retail_reporting(
    warehouse: Warehouse, target: StoredTable, stream: Stream
) -> StreamingQuery:
    """Incrementally update a ``LIVE_FLAGS`` table, which must be partitioned by week or month of ``week_end``.

    One submitter's line can set flags on or supersede another submitter's row. The table therefore also retains
    superseded evidence, and each batch recomputes the affected partitions. Read it with ``current_flags``.
    """
    if target.partitioning not in (BY_WEEK, BY_MONTH):
        raise ValueError(f"{target.location} is not stored by week or month")
    role_lookup = warehouse.role_lookup

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(
            build_flag_evidence(lines, role_lookup).where(
                all_not_null(*PLACEHOLDER_KEY)
            )
        ) as new_evidence:
            affected_partitions = target.partitioning.values_in(new_evidence)
            evidence = (
                target.read(affected_partitions)
                .drop("absorbed")
                .unionByName(new_evidence)
            )
            # Range partitioning gives each task contiguous weeks, so the merge, window and write share one shuffle.
            evidence = repartition_for_size(
                evidence, evidence.count(), "week_end", "store_id", by_range=True
            )
            target.replace(
                match_placeholders(combine_evidence(evidence)),
                affected_partitions,
                rebalance=False,
            )

    return stream.follow(warehouse, FEEDS, reportable_lines, write_batch)


def current_flags(live_flags: DataFrame) -> DataFrame:
    """Return the current flags from a ``LIVE_FLAGS`` table, one row per store delivery and category."""
    return drop_absorbed_placeholders(live_flags).where(all_not_null("submitter"))


def stream_store_status(
    warehouse: Warehouse,
    target: StoredTable,
    stream: Stream,
    run_date: date | None = None,
) -> StreamingQuery:
    """Incrementally update a ``STORE_STATUS`` table.

    Late-arriving rows can move the first submission earlier and change the status. Each batch writes one row per
    store and category it contains, and ``current_statuses`` selects the row with the earliest submission. Statuses
    are as of ``run_date`` (default: today). A later date requires a new checkpoint so that all stores are
    reclassified, not just those with new rows.
    """
    run_date = run_date or AuditContext.of(warehouse.spark).at.date()
    opt_ins = prepare_lookup(warehouse.load_status_rules(run_date).opt_ins(run_date))
    context = warehouse.calendar_context(run_date)

    def transform(reporting_df: DataFrame) -> DataFrame:
        return reporting_df.where(is_active_and_not_null("store_id")).select(
            *STORE_CATEGORY_KEY, "submitted_at"
        )

    def write_batch(reporting_df: DataFrame, batch_id: int) -> None:
        grouped = reporting_df.join(warehouse.cutoffs, "category_id").groupBy(
            *STORE_CATEGORY_KEY
        )
        first_submissions = grouped.agg(
            first_submission_since_cutoff(), count("*").alias("followed_rows")
        )
        stream.accumulate(
            target,
            classify_status(first_submissions, opt_ins, context),
            batch_id,
            _combine_statuses,
        )

    return stream.follow(warehouse, ["retail_reporting"], transform, write_batch)


def current_statuses(stored: DataFrame) -> DataFrame:
    """Return one ``STORE_STATUS`` row per store and category with a submission since the cutoff.

    ``followed_rows`` counts the group's active reporting rows, including those before the cutoff.
    """
    return _combine_statuses(stored).where(all_not_null("first_submitted_at"))


def _combine_statuses(stored: DataFrame) -> DataFrame:
    earliest = first_row("first_submitted_at", "opted_in", "store_status").alias(
        "earliest"
    )
    combined = stored.groupBy(*STORE_CATEGORY_KEY).agg(
        earliest, F.sum("followed_rows").alias("followed_rows")
    )
    return combined.select(*STORE_CATEGORY_KEY, "earliest.*", "followed_rows")
