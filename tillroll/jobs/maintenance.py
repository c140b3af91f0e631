"""Maintenance jobs that fix stale flags, withdrawn rows and duplicates left by append-only loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.audit import AuditContext
from tillroll.functions.logic import is_active_and_not_null, all_not_null
from tillroll.jobs.results import (
    WriteResult,
    report_changes,
    report_inserts,
    log_result,
)
from tillroll.operators.changes import CHANGE_KIND, update_where, upsert
from tillroll.operators.joins import flag_if_exists
from tillroll.plans import cleanup
from tillroll.plans.warehouse import FLAG_INPUTS, Warehouse
from tillroll.sources.stored import Commit, StoredTable
from tillroll.vocabulary import (
    DELIVERY_KEY,
    FEEDS,
    FLAG_COLUMNS,
    MATCHED,
    REPORTING_KEY,
    STORE_DELIVERY_KEY_COLUMNS,
    UNMATCHED,
)

_REMATCH_LABEL = "rematch"


def upsert_retail_reporting(
    warehouse: Warehouse, *, user: str | None = None, clock: datetime | None = None
) -> WriteResult:
    """Update stale flags and insert missing categories, neither of which the retail load does."""
    warehouse.check(*FLAG_INPUTS)
    target = warehouse.target("retail_reporting")
    source_df = warehouse.flags().where(all_not_null(*REPORTING_KEY))
    audit = AuditContext.of(warehouse.spark, user, clock)
    merged_df = upsert(
        target.read(),
        source_df,
        REPORTING_KEY,
        FLAG_COLUMNS,
        audit,
        together=STORE_DELIVERY_KEY_COLUMNS,
    )
    return report_changes("retail_reporting", target, _write_changes(target, merged_df))


def retract_withdrawn_deliveries(
    warehouse: Warehouse, *, user: str | None = None, clock: datetime | None = None
) -> list[WriteResult]:
    """Soft-delete rows in both reporting targets whose source lines have all been withdrawn."""
    warehouse.check(*FEEDS)
    soft_delete_values = {"active": lit(False)} | AuditContext.of(
        warehouse.spark, user, clock
    ).updated()
    deliveries_df, store_deliveries_df = cleanup.find_withdrawn_deliveries(
        warehouse.lines
    )
    results = []
    for target_name, withdrawn_df, join_keys in (
        ("submitter_reporting", deliveries_df, DELIVERY_KEY),
        ("retail_reporting", store_deliveries_df, STORE_DELIVERY_KEY_COLUMNS),
    ):
        target = warehouse.target(target_name)
        flagged_df = flag_if_exists(target.read(), withdrawn_df, join_keys, "withdrawn")
        updated_df = update_where(
            flagged_df, col("active") & col("withdrawn"), soft_delete_values
        ).drop("withdrawn")
        results.append(
            report_changes(target_name, target, _write_changes(target, updated_df))
        )
    return results


def dedupe_submitter_reporting(warehouse: Warehouse) -> WriteResult:
    """Remove duplicates appended by reruns of the submitter load, keeping the first occurrence."""
    target = warehouse.target("submitter_reporting")
    original_df = target.read()
    commit = target.replace(cleanup.deduplicate_deliveries(original_df))
    return log_result(
        WriteResult(
            "submitter_reporting",
            commit,
            removed=original_df.count() - target.read().count(),
        )
    )


def rematch_unmatched_lines(warehouse: Warehouse) -> WriteResult:
    """Move the unmatched lines whose store and product are now known into the matched feed.

    Each feed gets its own commit, and the second records the first's version. If a run is interrupted between them,
    the next run only soft-deletes the lines already appended, even if the catalogue or feed has since changed.
    """
    matched_table = warehouse.target(MATCHED)
    unmatched_table = warehouse.target(UNMATCHED)
    commit = matched_table.find(_REMATCH_LABEL)
    if commit and unmatched_table.head.marks.get(_REMATCH_LABEL) != commit.version:
        rematched_df = matched_table.written(commit)
        deactivated_df = update_where(rematched_df, lit(True), {"active": lit(False)})
        updated_df = (
            unmatched_table.read()
            .exceptAll(rematched_df)
            .unionByName(deactivated_df, allowMissingColumns=True)
        )
    else:
        lines_df = flag_if_exists(
            unmatched_table.read(),
            warehouse["sku"].dropna(),
            ["material_id"],
            "catalogued",
        )
        can_rematch = is_active_and_not_null("store_id") & col("catalogued")
        commit = matched_table.append(
            lines_df.where(can_rematch).drop("catalogued"), _REMATCH_LABEL
        )
        updated_df = update_where(lines_df, can_rematch, {"active": lit(False)}).drop(
            "catalogued"
        )
    _write_changes(unmatched_table, updated_df, marks={_REMATCH_LABEL: commit.version})
    return report_inserts(MATCHED, matched_table, commit)


def repair_status_history(warehouse: Warehouse, location: str) -> WriteResult:
    """Write a non-overlapping status timeline per store and category to ``location``, leaving the history unchanged."""
    timeline_table = StoredTable.open_or_create(
        warehouse.spark, location, cleanup.STATUS_TIMELINE
    )
    commit = timeline_table.replace(
        cleanup.build_status_timeline(warehouse.status_versions())
    )
    return report_inserts("status_timeline", timeline_table, commit)


def _write_changes(
    target: StoredTable, df: DataFrame, marks: dict | None = None
) -> Commit:
    """Commit ``df`` as the table's full new state. For a partitioned table, overwrite only the changed partitions."""
    if target.partitioning is None:
        return target.replace(df, marks=marks)
    changed_partitions = target.partitioning.values_in(
        df.where(all_not_null(CHANGE_KIND))
    )
    return target.replace(
        df.where(target.partitioning.value().isin(changed_partitions)),
        changed_partitions,
        marks=marks,
    )
