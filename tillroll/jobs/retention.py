"""Archive expired weeks from the feed and reporting tables."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list, lit, struct

from tillroll.functions.logic import is_true
from tillroll.functions.time import timestamp_lit
from tillroll.jobs.results import WriteResult, log_result
from tillroll.operators.joins import prepare_lookup
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_concurrently
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored import BY_MONTH, Commit, StoredTable
from tillroll.vocabulary import FEEDS

log = logging.getLogger(__name__)

_RETAIL_TABLE = "retail_reporting"
_TARGETS = ["submitter_reporting", _RETAIL_TABLE]
_LAST_ARCHIVE_KEY = "last move"
RETENTION_TABLES = [*FEEDS, *_TARGETS]


def archive_expired_weeks(
    warehouse: Warehouse, location: str, run_date: date, weeks: int = 52
) -> list[WriteResult]:
    """Move expired rows from the feed and reporting tables to archive tables under ``location``.

    Retail rows containing a store's first submission are retained so that statuses do not change. An interrupted
    run is completed by the next run; until then, other jobs may append to these tables but must not update them.
    No files are deleted: superseded folders are logged and can be removed to reclaim space.
    """
    if weeks < 0:
        raise ValueError("Retention cannot be negative")
    live_tables = {name: warehouse.target(name) for name in RETENTION_TABLES}
    first_submissions = warehouse.first_submissions()

    def archive_table(name: str) -> WriteResult:
        archive = get_archive_table(warehouse.spark, location, name)
        pin_rows = (
            partial(_pin_first_submissions, first_submissions)
            if name == _RETAIL_TABLE
            else _pin_nothing
        )
        commits = [
            _recover_interrupted_move(live_tables[name], archive),
            _move_to_archive(
                live_tables[name], archive, has_expired(run_date, weeks), pin_rows
            ),
        ]
        for folder in live_tables[name].superseded():
            log.info("%s no longer needs %s", name, folder)
        if not any(commits):
            return log_result(WriteResult(name, note="nothing to archive"))
        removed_count = sum(
            archive.written(commit).count() for commit in commits if commit
        )
        return log_result(
            WriteResult(
                name,
                live_tables[name].head,
                removed=removed_count,
                note=f"moved to {archive.location}",
            )
        )

    # Archive the feeds first. Otherwise, a load running between the two stages would reinsert archived deliveries.
    stages = [
        [partial(archive_table, name) for name in names] for names in (FEEDS, _TARGETS)
    ]
    return [
        result
        for tasks in stages
        for result in run_concurrently(warehouse.spark, *tasks)
    ]


def has_expired(run_date: date, weeks: int = 52) -> Column:
    """Return whether ``week_end`` precedes midnight ``weeks`` weeks before ``run_date``, or null if it is null."""
    return col("week_end") < timestamp_lit(run_date - timedelta(weeks=weeks))


def get_archive_table(spark: SparkSession, location: str, name: str) -> StoredTable:
    """Open or create a table's archive, which has the same schema and is partitioned by month."""
    return StoredTable.open_or_create(
        spark, f"{location}/{name}_archive", SCHEMAS[name], BY_MONTH
    )


def _move_to_archive(
    live_table: StoredTable,
    archive: StoredTable,
    is_expired: Column,
    pin_rows: Callable[[DataFrame], DataFrame],
) -> Commit | None:
    """Archive expired, unpinned rows, then delete them. Only partitions with expired rows are rewritten."""
    partitions = live_table.partitions_of(live_table.read().where(is_expired))
    df = live_table.read(partitions)
    expired_df = pin_rows(df.where(is_expired))
    to_archive_df = expired_df.where("NOT pinned").drop("pinned")
    if to_archive_df.isEmpty():
        return None
    commit = archive.append(to_archive_df, _LAST_ARCHIVE_KEY)
    retained_df = df.where(~is_true(is_expired)).unionByName(
        expired_df.where("pinned").drop("pinned")
    )
    live_table.replace(
        retained_df, partitions, marks=_build_archive_marker(archive, commit)
    )
    return commit


def _recover_interrupted_move(
    live_table: StoredTable, archive: StoredTable
) -> Commit | None:
    """Finish a move interrupted between its two commits by deleting one live row for each row it archived."""
    commit = archive.find(_LAST_ARCHIVE_KEY)
    if (
        commit is None
        or _build_archive_marker(archive, commit).items()
        <= live_table.head.marks.items()
    ):
        return None
    archived_df = archive.written(commit)
    partitions = live_table.partitions_of(archived_df)
    live_table.replace(
        live_table.read(partitions).exceptAll(archived_df),
        partitions,
        marks=_build_archive_marker(archive, commit),
    )
    return commit


def _build_archive_marker(archive: StoredTable, commit: Commit) -> dict[str, int]:
    """Build the marker recording that an archive commit's rows have been deleted from the live table."""
    return {f"moved to {Folder(archive.spark, archive.location).uri}": commit.version}


def _pin_nothing(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pinned", lit(False))


def _pin_first_submissions(firsts: DataFrame, rows: DataFrame) -> DataFrame:
    """Flag active rows that match a store's first submission in a category as ``pinned``.

    The store is the only join key, which keeps its rows colocated. A store has one pin per configured category.
    """
    submission = struct("category_id", "submitted_at")
    submissions_df = firsts.selectExpr(
        "store_id AS pinned_store", "category_id", "first_submitted_at AS submitted_at"
    )
    pins_df = submissions_df.groupBy("pinned_store").agg(
        collect_list(submission).alias("pins")
    )
    joined_df = rows.join(
        prepare_lookup(pins_df), col("store_id").eqNullSafe(col("pinned_store")), "left"
    )
    return joined_df.select(
        *rows.columns,
        is_true(col("active") & array_contains("pins", submission)).alias("pinned"),
    )
