"""Raw feed ingestion. Invalid records are quarantined, never discarded."""

from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, unix_millis, when, xxhash64

from tillroll.functions.audit import AuditContext
from tillroll.functions.time import timestamp_lit
from tillroll.jobs.results import WriteResult, report_inserts, log_result
from tillroll.session import run_concurrently
from tillroll.sources.delimited import REJECTED_RECORD, read_extract
from tillroll.sources.folders import Folder, checkpoint_reliably
from tillroll.sources.schemas import INTEGER, LINE, TEXT, columns
from tillroll.sources.stored import BY_WEEK, Commit, StoredTable
from tillroll.sources.tables import CATALOG_PREFIX, Tables, union_feeds
from tillroll.vocabulary import FEEDS, MATCHED

ACCEPTED = "accepted"
QUARANTINE_SCHEMA = columns(LINE, outcome=TEXT)
# File manifest. Files ingested by one run form a batch; its ID (`drop`) is the manifest version that added them.
LANDED_FILE_SCHEMA = columns(
    source_file=TEXT, file_size=INTEGER, modified_ms=INTEGER, drop=INTEGER
)


class LandingZone:
    """Per-feed tables: accepted lines (partitioned by week, usable as the feed), a quarantine and a file manifest."""

    def __init__(self, spark: SparkSession, location: str):
        open_table = partial(StoredTable.open_or_create, spark)
        self.accepted = {
            feed: open_table(f"{location}/accepted/{feed}", LINE, BY_WEEK)
            for feed in FEEDS
        }
        self.quarantine = {
            feed: open_table(f"{location}/quarantine/{feed}", QUARANTINE_SCHEMA)
            for feed in FEEDS
        }
        self.files = {
            feed: open_table(f"{location}/files/{feed}", LANDED_FILE_SCHEMA)
            for feed in FEEDS
        }

    def lines(self) -> DataFrame:
        """Return all accepted and quarantined lines with their feed and validation outcome."""
        accepted_df = union_feeds(*(self.accepted[feed].read() for feed in FEEDS))
        quarantined_df = union_feeds(*(self.quarantine[feed].read() for feed in FEEDS))
        return accepted_df.withColumn("outcome", lit(ACCEPTED)).unionByName(
            quarantined_df
        )


def validate_line(feed: str, clock: datetime) -> Column:
    """Return a line's first failed check, or ``ACCEPTED``. Only the matched feed requires a store and a material."""
    is_matched_feed = lit(feed == MATCHED)
    return (
        when(isnull("submitter"), "no_submitter")
        .when(isnull("week_end"), "no_week_end")
        .when(isnull("submitted_at"), "no_submitted_at")
        .when(isnull("active"), "no_active")
        .when(is_matched_feed & isnull("store_id"), "no_store")
        .when(is_matched_feed & isnull("material_id"), "no_material")
        .when(col("submitted_at") < col("week_end"), "early")
        .when(col("submitted_at") > timestamp_lit(clock), "future")
        .otherwise(ACCEPTED)
    )


def land_feeds(
    raw_tables: Tables, zone: LandingZone, clock: datetime | None = None
) -> list[WriteResult]:
    """Validate new Parquet files from both feeds and append their lines to the landing zone.

    A rewritten file adds only the lines not already ingested from it. A feed that duplicates an earlier batch is
    skipped as long as its files are unchanged. The file list and clock are committed before any lines are written,
    so an interrupted run resumes with the same inputs.
    """
    raw_tables.check(*FEEDS)
    clock = clock or AuditContext.of(raw_tables.spark).at

    def ingest_feed(feed: str) -> list[WriteResult]:
        resumed_results = _ingest_latest_batch(zone, feed)
        _register_file_batch(zone, feed, raw_tables, clock)
        return resumed_results + _ingest_latest_batch(zone, feed) or [
            log_result(WriteResult(feed, note="nothing new to land"))
        ]

    for feed in FEEDS:
        if raw_tables.location(feed).startswith(CATALOG_PREFIX) or StoredTable.exists(
            raw_tables.spark, raw_tables.location(feed)
        ):
            raise ValueError(
                f"Landing takes plain Parquet files, which {raw_tables.location(feed)} is not"
            )
    return list(
        chain.from_iterable(
            run_concurrently(
                raw_tables.spark, *(partial(ingest_feed, feed) for feed in FEEDS)
            )
        )
    )


def import_extract(
    spark: SparkSession,
    extract_path: str,
    target_path: str,
    quarantine_path: str,
    line_breaks: bool = True,
) -> list[WriteResult]:
    """Idempotently append a delimited extract's parsed records to the target and quarantine malformed ones."""
    lines_df, rejected_df = read_extract(spark, extract_path, line_breaks)
    target_table = StoredTable.open_or_create(spark, target_path, LINE)
    quarantine_table = StoredTable.open_or_create(
        spark, quarantine_path, REJECTED_RECORD
    )
    return [
        _append_idempotent(
            "imported lines",
            target_table,
            lines_df,
            f"import {_compute_fingerprint(lines_df)}",
        ),
        _append_idempotent(
            "quarantined records",
            quarantine_table,
            rejected_df,
            f"import {_compute_fingerprint(rejected_df)}",
        ),
    ]


def _register_file_batch(
    zone: LandingZone, feed: str, raw_tables: Tables, clock: datetime
) -> None:
    """Record the feed's new and modified files, if any, in the manifest as the next batch."""
    manifest = zone.files[feed]
    lines_df = raw_tables[feed]
    files_df = _list_files(raw_tables.spark, raw_tables.location(feed))
    new_files_df = checkpoint_reliably(
        files_df.join(manifest.read(), files_df.columns, "left_anti")
    )
    if new_file_count := new_files_df.count():
        metadata = {
            "location": Folder(raw_tables.spark, raw_tables.location(feed)).uri,
            "clock": clock.isoformat(),
            "is_copy": False,
        }
        batch_id = manifest.head.version + 1
        if new_file_count == len(lines_df.inputFiles()):
            # Only compare fingerprints against earlier batches with the same row count.
            row_count_key = f"drops of {lines_df.count()} lines"
            candidate_ids = manifest.head.marks.get(row_count_key, [])
            is_duplicate = any(
                _compute_fingerprint(lines_df)
                == _compute_fingerprint(
                    _read_batch_lines(zone, feed, candidate_id).to(LINE)
                )
                for candidate_id in candidate_ids
            )
            metadata |= {
                "is_copy": is_duplicate,
                row_count_key: (
                    candidate_ids if is_duplicate else [*candidate_ids, batch_id]
                ),
            }
        manifest.append(
            new_files_df.withColumn("drop", lit(batch_id).cast(INTEGER)).repartition(1),
            marks=metadata,
        )


def _ingest_latest_batch(zone: LandingZone, feed: str) -> list[WriteResult]:
    """Validate and write any lines from the latest batch that have not been committed yet."""
    manifest = zone.files[feed]
    batch_commit = manifest.head
    label = f"drop {manifest.head.version}"
    if (
        not batch_commit.version
        or batch_commit.marks["is_copy"]
        or zone.quarantine[feed].find(label)
    ):
        return []
    files_df = manifest.written(batch_commit).select("source_file")
    if missing_file := files_df.join(
        _list_files(manifest.spark, batch_commit.marks["location"]),
        "source_file",
        "left_anti",
    ).first():
        raise FileNotFoundError(
            f"{missing_file.source_file} was removed before all its lines were landed"
        )
    # The driver already holds the scan's file list. Filtering on literal paths lets Spark prune the other files.
    is_in_batch = col("source_file").isin(
        [row.source_file for row in files_df.collect()]
    )
    lines_df = (
        manifest.spark.read.schema(LINE)
        .parquet(batch_commit.marks["location"])
        .select(*LINE.names, _source_file())
    )
    lines_df = lines_df.where(is_in_batch)
    rewritten_files_df = manifest.read(version=batch_commit.version - 1).join(
        files_df, "source_file"
    )
    for (previous_batch_id,) in rewritten_files_df.select("drop").distinct().collect():
        lines_df = lines_df.exceptAll(_read_batch_lines(zone, feed, previous_batch_id))
    validated_df = lines_df.withColumn(
        "outcome",
        validate_line(feed, datetime.fromisoformat(batch_commit.marks["clock"])),
    )
    is_valid = col("outcome") == ACCEPTED
    return [
        _append_idempotent(
            feed,
            zone.accepted[feed],
            validated_df.where(is_valid).drop("outcome"),
            label,
        ),
        _append_idempotent(
            f"{feed} quarantine",
            zone.quarantine[feed],
            validated_df.where(~is_valid),
            label,
        ),
    ]


def _read_batch_lines(zone: LandingZone, feed: str, batch_id: int) -> DataFrame:
    """Return the accepted and quarantined lines written by a batch, with their ``source_file``."""
    accepted_df, quarantined_df = (
        table.written(
            table.find(f"drop {batch_id}") or Commit(), source_file=TEXT
        ).drop("outcome")
        for table in (zone.accepted[feed], zone.quarantine[feed])
    )
    return accepted_df.unionByName(quarantined_df)


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    metadata_cols = [
        _source_file(),
        "_metadata.file_size",
        unix_millis("_metadata.file_modification_time"),
    ]
    return (
        spark.read.load(location, "binaryFile")
        .select(*metadata_cols)
        .toDF(*LANDED_FILE_SCHEMA.names[:-1])
    )


def _source_file() -> Column:
    return col("_metadata.file_path").alias("source_file")


def _append_idempotent(
    target_name: str, table: StoredTable, df: DataFrame, label: str
) -> WriteResult:
    if existing_commit := table.find(label):
        return log_result(
            WriteResult(target_name, existing_commit, note="already landed")
        )
    return report_inserts(target_name, table, table.append(df, label))


def _compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, checksum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{checksum}"
