"""Exact deduplication as a stateful streaming query over Parquet files.

The RocksDB state store maps each digest to the id and locator of its first occurrence. State never expires and never
contains text. When a digest recurs, both texts are fetched by locator and compared byte for byte, so the source files
must not be moved or deleted. Each row's result is appended to a ledger exactly once, even if its batch is replayed.
Duplicates are partially aggregated before the state update, so even a very large group costs one small update per task.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType

from tillroll.llm.staging import StagedDocuments, get_locator_file, row_locator
from tillroll.operators.joins import broadcast_if_small, allow_skew_split
from tillroll.session import session_settings
from tillroll.sources.folders import checkpoint_reliably, new_scratch_location
from tillroll.sources.schemas import columns
from tillroll.sources.stored import StoredTable
from tillroll.streaming.runner import Stream

# ``first_id`` and ``first_locator`` identify the digest's first occurrence. ``collision`` is null if this row has the
# same bytes; otherwise it holds this row's bytes, so texts can be distinguished despite a hash collision.
LEDGER_SCHEMA = columns(
    doc_id=LongType(),
    locator=StringType(),
    digest=StringType(),
    first_id=LongType(),
    first_locator=StringType(),
    collision=BinaryType(),
)

_DOCUMENT_SCHEMA = "doc_id long, text string"
_MAX_FILES_PER_TRIGGER = 2**31 - 1
# An executor may host hundreds of state partitions. Keep each one loaded only while its task runs, share a single
# memory limit across them, and disable disk preallocation.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
}


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Process the Parquet files at ``source`` in one batch with fresh state and return their ``duplicate_groups``."""
    location = new_scratch_location(spark, "exact-dedup")
    ledger = StoredTable.open_or_create(spark, f"{location}/ledger", LEDGER_SCHEMA)
    stream_exact_dedup(
        source, ledger, Stream(location, files_per_batch=_MAX_FILES_PER_TRIGGER)
    ).awaitTermination()
    return duplicate_groups(ledger.read())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, returning all columns of the rows that ``duplicate_groups`` marks as kept."""
    staged = StagedDocuments.of(docs)
    return staged.without(
        find_exact_duplicates(docs.sparkSession, staged.location).where("NOT kept")
    )


def duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest, locator)`` for every ledger row.

    Among identical texts, the row with the largest id is kept regardless of arrival order. Null text is treated as
    empty, and null ids sort lowest. If several rows share the largest id, only one is kept.
    """
    keyed_df = ledger.withColumn("group", struct("first_locator", "collision"))
    groups_df = keyed_df.groupBy("group").agg(
        F.max(struct("doc_id", "locator")).alias("keeper"), count("*").alias("size")
    )
    return keyed_df.join(
        allow_skew_split(groups_df.where("size > 1")), "group", "left"
    ).select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce(col("keeper.locator") == col("locator"), lit(True)).alias("kept"),
        "digest",
        "locator",
    )


def stream_exact_dedup(
    source: str,
    ledger: StoredTable,
    stream: Stream,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Append a ``LEDGER_SCHEMA`` row for each document arriving at ``source``. A new checkpoint resets the ledger.

    Parquet does not support single-row lookups, so a batch scans every earlier file containing the first occurrence
    of one of its digests. A few large batches are therefore much cheaper than many small ones.
    """
    spark = ledger.spark
    source_df = stream.read_files(spark, source, _DOCUMENT_SCHEMA)
    # The state aggregation and the ledger reuse this shuffle, so each text is hashed only once.
    hashed_df = source_df.select(
        "doc_id", row_locator(), digest(_text_as_binary()).alias("digest")
    ).repartition("locator")
    # Order by batch time first so that a later batch never replaces the first occurrence.
    timestamped_df = hashed_df.withColumn("batch_time", current_timestamp())
    first_occurrence = F.min(struct("batch_time", "doc_id", "locator")).alias("first")
    state_df = timestamped_df.groupBy("digest").agg(
        first_occurrence, count("*").alias("seen")
    )
    duplicate_state_df = state_df.where("seen > 1").select(
        "first.doc_id", "first.locator", "digest", lit(True).alias("is_state")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Writing commits the state. Read back outside the streaming session, which would not split skewed join keys.
        location = new_scratch_location(spark, "exact-dedup-batch")
        batch_df.write.parquet(location)
        stream.accumulate(
            ledger,
            _build_ledger_rows(spark.read.schema(batch_df.schema).parquet(location)),
            batch_id,
            combine=None,
        )

    with session_settings(spark, _STATE_STORE_CONF):
        return stream.start_aggregation(
            duplicate_state_df.unionByName(
                hashed_df.withColumn("is_state", lit(False))
            ),
            write_batch,
        )


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _build_ledger_rows(batch_df: DataFrame) -> DataFrame:
    """Build ledger rows from a batch of incoming documents and their matching state entries."""
    spark = batch_df.sparkSession
    state_df = batch_df.where("is_state").selectExpr(
        "digest", "doc_id AS first_id", "locator AS first_locator"
    )
    joined_df = (
        batch_df.where("NOT is_state").drop("is_state").join(state_df, "digest", "left")
    )
    first_id = when(isnull("first_locator"), col("doc_id")).otherwise(col("first_id"))
    ledger_df = joined_df.withColumns(
        {"first_id": first_id, "first_locator": coalesce("first_locator", "locator")}
    )
    ledger_df = checkpoint_reliably(ledger_df)

    candidate_pairs_df = ledger_df.where("locator != first_locator").select(
        "locator", "first_locator"
    )
    locators_df = checkpoint_reliably(
        candidate_pairs_df.select(
            explode(array(*candidate_pairs_df.columns)).alias("locator")
        ).distinct()
    )
    # This collect is bounded by the file names that the streaming source already tracks.
    paths = [
        unquote(row[0])
        for row in locators_df.select(get_locator_file("locator")).distinct().collect()
    ]
    if not paths:
        return ledger_df.withColumn("collision", lit(None).cast("binary"))
    source_df = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .parquet(*paths)
        .select(row_locator(), _text_as_binary().alias("content"))
    )
    contents_df = checkpoint_reliably(
        source_df.join(broadcast_if_small(locators_df), "locator", "left_semi")
    )
    if contents_df.count() != locators_df.count():
        raise RuntimeError(
            "Some documents are no longer where the stream first read them"
        )
    collisions_df = (
        candidate_pairs_df.join(contents_df, "locator")
        .join(contents_df.toDF("first_locator", "first_content"), "first_locator")
        .where("content != first_content")
    )
    return ledger_df.join(
        collisions_df.select("locator", col("content").alias("collision")),
        "locator",
        "left",
    )
