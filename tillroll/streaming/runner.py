"""Helpers for reading tables as streams, starting queries, and appending micro-batches to stored tables."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import session_settings
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored import COMMIT_FILES, Commit, Partitioning, StoredTable
from tillroll.sources.tables import Tables

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

_FOLDERS_BEFORE_COMPACTION = 100
# Without this, AQE cannot coalesce the shuffle partitions of a small cached batch.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stream:
    """Configures and runs one streaming query. Restarting with the same ``checkpoint`` resumes where it stopped.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available files and terminates.
    ``state_partitions`` defaults to the cluster's core count and cannot change after the first run.
    """

    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def follow(
        self,
        tables: Tables,
        table_names: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        sink: Sink,
    ) -> StreamingQuery:
        """Stream each row appended to the named tables to ``sink`` once, with its source table name in ``feed``.

        ``transform`` filters and projects the rows first. The tables must be all plain Parquet or all stored tables.
        Stored tables are read through their commit log, so uncommitted rows are never visible. Their first batch is
        a full snapshot, and any later commit other than an append or a compaction fails the query.
        """
        spark = tables.spark
        tables.check(*table_names)
        is_stored = [
            StoredTable.exists(spark, tables.location(name)) for name in table_names
        ]
        if not any(is_stored):
            file_streams = {
                name: self.read_files(spark, tables.location(name), SCHEMAS[name])
                for name in table_names
            }
            return self.start(transform(_union_feeds(file_streams)), sink)
        if not all(is_stored):
            raise ValueError(
                f"Of {' and '.join(table_names)}, only some are stored tables"
            )

        def process_commits(commits: DataFrame, batch_id: int) -> None:
            new_rows = {}
            for name, first, last in (
                commits.groupBy("feed")
                .agg(F.min("version"), F.max("version"))
                .collect()
            ):
                table = tables.target(name)
                new_rows[name] = (
                    table.added_since(first - 1, until=last)
                    if first
                    else table.read(version=last)
                )
            sink(transform(_union_feeds(new_rows)), batch_id)

        reader = spark.readStream.schema("version long")
        commit_streams = {
            name: reader.json(f"{tables.location(name)}/{COMMIT_FILES}")
            for name in table_names
        }
        return self.start(_union_feeds(commit_streams), process_commits)

    def read_files(
        self, spark: SparkSession, location: str, schema: StructType | str
    ) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files at ``location``."""
        # Use a glob so that the location can be either a single file or a directory.
        parent, separator, basename = location.rstrip("/").rpartition("/")
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(parent + separator + "{" + basename + "}")

    def start(self, rows: DataFrame, sink: Sink) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows and batch ID to ``sink``. The last batch may be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, batch_id)
            log.info("Stored batch %d of the stream at %s", batch_id, self.checkpoint)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
        with session_settings(rows.sparkSession, _ADAPTIVE_CACHING):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.checkpoint}/query")
                .start()
            )

    def start_aggregation(self, aggregated_df: DataFrame, sink: Sink) -> StreamingQuery:
        """Like ``start``, but for a stateful aggregation. The query retains the configuration it starts with."""
        spark = aggregated_df.sparkSession
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with session_settings(
            spark,
            _ROCKSDB_STATE_CONFIG
            | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return self.start(aggregated_df, sink)

    def progress(self, target: StoredTable, batch_id: int) -> dict[str, int] | None:
        """Return the progress markers to commit with a batch, or None if it is already committed to the target."""
        query_id = json.loads(
            Folder(target.spark, self.checkpoint).read_text("query/metadata")
        )["id"]
        marker_key = f"last batch of {query_id}"
        return (
            {marker_key: batch_id}
            if batch_id > target.head.marks.get(marker_key, -1)
            else None
        )

    def accumulate(
        self,
        target: StoredTable,
        partial_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame] | None,
    ) -> None:
        """Idempotently append a batch's partial aggregates without reading existing rows.

        Readers merge the partial aggregates with ``combine``, as does periodic compaction. A new checkpoint
        reprocesses all input, so its first batch overwrites the table.
        """
        if progress_markers := self.progress(target, batch_id):
            (target.append if batch_id else target.replace)(
                partial_df, marks=progress_markers
            )
            target.compact(_FOLDERS_BEFORE_COMPACTION, combine)

    def memory(
        self, spark: SparkSession, schema: StructType, partitioning: Partitioning
    ) -> StoredTable:
        """Open or create a state table next to the checkpoint, for state with too many keys for point lookups."""
        return StoredTable.open_or_create(
            spark, f"{self.checkpoint}/memory", schema, partitioning
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(
    target: StoredTable, rows: DataFrame, progress_markers: dict | None = None
) -> Commit:
    """Append the rows and periodically compact the small files produced by a long-running stream."""
    commit = target.append(rows, marks=progress_markers)
    target.compact(min_folders=_FOLDERS_BEFORE_COMPACTION)
    return commit


def _union_feeds(feed_dfs: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("feed", lit(name)) for name, df in feed_dfs.items()),
    )
