"""Versioned Parquet target tables with atomic commits.

A plain Parquet append is not atomic, and overwriting a path that the job also reads destroys its data. Each
write therefore goes to a new folder, and a small JSON commit file then lists the folders that make up the table::

    <location>/data/<write id>/part-*.parquet
    <location>/commits/0000000002.json

Readers use the latest commit and never see uncommitted files from a failed run. Job progress is saved in
the same commit as the data, so the two stay consistent. Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DataType, StructType

from tillroll.sources.folders import Folder
from tillroll.sources.schemas import columns, create_empty_df, require_columns

COMMIT_FILES = "commits/*.json"

_UNPARTITIONED = ""
_NULL_PARTITION = "none"


class StaleTableError(RuntimeError):
    """Raised when another writer has committed since this handle was opened."""


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with one folder per value of a SQL date expression, allowing per-partition overwrites."""

    name: str
    expression: str

    def value(self) -> Column:
        return coalesce(expr(self.expression).cast("string"), lit(_NULL_PARTITION))

    def values_in(self, df: DataFrame) -> list[str]:
        """Collect the sorted distinct partition values in ``df``. They are dates, so cardinality is bounded."""
        return sorted(row[0] for row in df.select(self.value()).distinct().collect())


BY_WEEK = Partitioning("week_date", "CAST(week_end AS DATE)")
BY_MONTH = Partitioning("week_month", "trunc(CAST(week_end AS DATE), 'MONTH')")


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``folders`` lists each partition's live folders, ``written`` the folder this commit added to each, and
    ``marks`` the progress markers saved by jobs so far. A ``compaction`` rewrites files without changing the data.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    written: dict[str, str] = field(default_factory=dict)
    marks: dict[str, str | int | list] = field(default_factory=dict)
    partitioning: dict[str, str] | None = None
    compaction: bool = False

    @property
    def paths(self) -> list[str]:
        return list(chain.from_iterable(self.folders.values()))


class StoredTable:
    """A table handle that sees the snapshot that was current when it was opened, plus its own writes.

    The ``before_commit`` hook is called with each pending commit after its files are written. If it raises, the
    commit is aborted, which is useful for final data validation and for testing failure recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        before_commit: Callable[[Commit], None] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._before_commit = before_commit
        self._folder = Folder(spark, location)
        if not self._folder.has(_commit_file_path(0)):
            raise FileNotFoundError(f"No stored table has been created at {location}")
        self.head = self.commit(
            int(self._folder.last_name(COMMIT_FILES).removesuffix(".json"))
        )

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return Folder(spark, location).has(_commit_file_path(0))

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> Self:
        """Open the table, creating an empty one if it does not exist."""
        if not cls.exists(spark, location):
            _publish_commit(
                Folder(spark, location),
                Commit(partitioning=partitioning and asdict(partitioning)),
            )
        return cls(spark, location, schema)

    @classmethod
    def clone(
        cls, spark: SparkSession, source: str, location: str, schema: StructType
    ) -> Self:
        """Create a shallow clone of a plain Parquet dataset or another stored table.

        Data files are immutable, so the clone references the source's files without copying them. They must
        stay in place until a ``replace`` has given the clone its own files.
        """
        source = Folder(spark, source).uri
        if cls.exists(spark, source):
            source_table = cls(spark, source, schema)
            folders = {
                key: source_table._absolute(paths)
                for key, paths in source_table.head.folders.items()
            }
            initial_commit = replace(
                source_table.head, version=0, folders=folders, written={}, marks={}
            )
        else:
            require_columns(spark.read.parquet(source).schema, schema, source)
            initial_commit = Commit(folders={_UNPARTITIONED: [source]})
        _publish_commit(Folder(spark, location), initial_commit)
        return cls(spark, location, schema)

    @property
    def partitioning(self) -> Partitioning | None:
        return self.head.partitioning and Partitioning(**self.head.partitioning)

    def commit(self, version: int) -> Commit:
        metadata = json.loads(self._folder.read_text(_commit_file_path(version)))
        # Legacy commit files have a "key" field and list folders appended by refreshes under "amendments".
        metadata.pop("key", None)
        if appended_paths := metadata.pop("amendments", None):
            metadata["folders"].setdefault(_UNPARTITIONED, []).extend(appended_paths)
        return Commit(**metadata)

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with the given label, or None. Jobs use this to skip work that is already committed."""
        return self.commit(self.head.marks[label]) if label in self.head.marks else None

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions, at the current or an earlier version."""
        commit = self.head if version is None else self.commit(version)
        partition_keys = commit.folders if partitions is None else partitions
        return self._scan(
            [path for key in partition_keys for path in commit.folders.get(key, [])],
            self.schema,
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in ``df``, or None if the table is unpartitioned."""
        return self.partitioning and self.partitioning.values_in(df)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that occur in ``df``, or the whole table if it is unpartitioned."""
        return self.read(self.partitions_of(df))

    def superseded(self) -> list[str]:
        """List the table's own folders that this version does not reference.

        Earlier versions and their clones may still reference them.
        """
        live_paths = set(self.head.paths)
        live_parent_paths = {path.rpartition("/")[0] for path in live_paths}
        folders = []
        for write_path in (f"data/{name}" for name in self._folder.names("data/*")):
            if write_path in live_parent_paths:
                folders.extend(
                    f"{write_path}/{name}"
                    for name in self._folder.names(f"{write_path}/*=*")
                )
            else:
                folders.append(write_path)
        return self._absolute(folder for folder in folders if folder not in live_paths)

    def written(self, commit: Commit, **extra_columns: DataType) -> DataFrame:
        """Read the rows written by a commit, including ``extra_columns`` that it stored outside the table schema."""
        return self._scan(
            list(commit.written.values()), columns(self.schema, **extra_columns)
        )

    def added_since(self, version: int, until: int | None = None) -> DataFrame:
        """Read the rows appended after ``version``, through ``until`` or the current version.

        Raise ``ValueError`` if any commit in that range updated or deleted rows.
        """
        paths = []
        end_version = self.head.version if until is None else until
        for previous_commit, commit in pairwise(
            map(self.commit, range(version, end_version + 1))
        ):
            if commit.compaction:
                continue
            if not set(previous_commit.paths) <= set(commit.paths):
                raise ValueError(
                    f"Version {commit.version} of {self.location} is not an append"
                )
            paths.extend(commit.written.values())
        return self._scan(paths, self.schema)

    def append(
        self, df: DataFrame, label: str | None = None, marks: dict | None = None
    ) -> Commit:
        """Append rows. Columns outside the table schema are stored, but can only be read through ``written``."""
        return self._add(df, self.head.folders, label, marks)

    def mark(self, label: str | None) -> Commit:
        """Create an empty commit to record that a job ran and had nothing to write."""
        return self._commit(label, None, written={})

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        label: str | None = None,
        marks: dict | None = None,
        rebalance: bool = True,
    ) -> Commit:
        """Overwrite the whole table or the given partitions with ``df``, which may be derived from this table.

        If each task already holds rows for only a few partitions, disable ``rebalance`` to avoid a shuffle.
        """
        return self._add(df, self._all_but(partitions), label, marks, rebalance)

    def compact(
        self,
        min_folders: int = 2,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Commit | None:
        """Compact partitions with at least ``min_folders`` folders. All rows are kept unless ``combine`` merges any."""
        fragmented_partitions = [
            key for key, paths in self.head.folders.items() if len(paths) >= min_folders
        ]
        if not fragmented_partitions:
            return None
        df = (
            combine(self.read(fragmented_partitions))
            if combine
            else self.read(fragmented_partitions)
        ).hint("rebalance")
        return self._add(
            df,
            self._all_but(fragmented_partitions),
            None,
            None,
            compaction=combine is None,
        )

    def _all_but(self, partitions: Collection[str] | None) -> dict[str, list[str]]:
        folders = self.head.folders
        return (
            {}
            if partitions is None
            else {key: folders[key] for key in folders if key not in partitions}
        )

    def _add(
        self,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        label: str | None,
        marks: dict | None,
        rebalance: bool = True,
        **changes,
    ) -> Commit:
        new_folders = self._write(df, rebalance)
        folders = retained_folders | {
            key: [*retained_folders.get(key, []), path]
            for key, path in new_folders.items()
        }
        return self._commit(
            label, marks, written=new_folders, folders=folders, **changes
        )

    def _commit(
        self, label: str | None, marks: dict | None, compaction: bool = False, **changes
    ) -> Commit:
        version = self.head.version + 1
        marks = self.head.marks | (marks or {}) | ({label: version} if label else {})
        pending_commit = replace(
            self.head, version=version, marks=marks, compaction=compaction, **changes
        )
        if self._before_commit:
            self._before_commit(pending_commit)
        _publish_commit(self._folder, pending_commit)
        self.head = pending_commit
        return pending_commit

    def _write(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        """Write ``df`` to a new, uncommitted path and return the folder written for each partition."""
        require_columns(df.schema, self.schema, f"rows for {self.location}")
        df = df.select(*self.schema.names, *df.drop(*self.schema.names).columns)
        path = f"data/{uuid.uuid4().hex}"
        if not self.partitioning:
            df.write.parquet(f"{self.location}/{path}")
            return {_UNPARTITIONED: path}
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        partition_column = self.partitioning.name
        df = df.withColumn(partition_column, self.partitioning.value())
        if rebalance:
            df = df.hint("rebalance", partition_column)
        df.write.partitionBy(partition_column).parquet(f"{self.location}/{path}")
        folders = self._folder.names(f"{path}/{partition_column}=*")
        return {
            folder.removeprefix(f"{partition_column}="): f"{path}/{folder}"
            for folder in folders
        }

    def _absolute(self, paths: Iterable[str]) -> list[str]:
        return [
            f"{self.location}/{path}" if path.startswith("data/") else path
            for path in paths
        ]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._absolute(paths))


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _publish_commit(folder: Folder, commit: Commit) -> None:
    try:
        folder.publish_text(
            _commit_file_path(commit.version), json.dumps(asdict(commit))
        )
    except FileExistsError as error:
        raise StaleTableError(
            f"Version {commit.version} of {folder.uri} has already been committed"
        ) from error
