"""Resolve table locations and read tables with schema validation."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.session import run_concurrently
from tillroll.sources.history import HISTORY, get_current_versions, get_stored_schema
from tillroll.sources.schemas import SCHEMAS, require_columns
from tillroll.sources.stored import StoredTable
from tillroll.vocabulary import MATCHED, UNMATCHED

CATALOG_PREFIX = "table:"


class Tables:
    """Registry of tables, located at ``<folder>/<name>.parquet`` unless overridden in ``locations``.

    A location holds either plain Parquet or a ``StoredTable``. An input may also be ``table:<name>``, a table
    or view in the session catalog, which allows reading directly from a database.
    """

    def __init__(
        self, spark: SparkSession, folder: str, locations: dict[str, str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.locations = dict(locations or {})
        self._checked_at: dict[str, str] = {}
        if unknown_tables := sorted(set(self.locations) - set(SCHEMAS)):
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")

    def location(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current contents of a table with its declared schema."""
        self.check(name)
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX)).to(
                SCHEMAS[name]
            )
        if StoredTable.exists(self.spark, location):
            return self.read_target(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def target(self, name: str) -> StoredTable:
        """Open a table for writing. It must already exist, so that a mistyped location cannot trigger a full load."""
        return StoredTable(self.spark, self.location(name), get_stored_schema(name))

    def read_target(self, name: str, version: int | None = None) -> DataFrame:
        """Read a target table with its declared schema, at the current or an earlier version."""
        df = self.target(name).read(version=version)
        return get_current_versions(df) if name == HISTORY else df

    @property
    def lines(self) -> DataFrame:
        self.check(MATCHED, UNMATCHED)
        return union_feeds(self[MATCHED], self[UNMATCHED])

    def check(self, *names: str) -> None:
        """Raise if a table does not exist or has a missing or mistyped column.

        Reading with a declared schema would fill a missing column with nulls, so every table is validated on first
        read, and jobs validate all inputs before writing. Stored tables are already validated on every write.
        """
        unchecked_names = [
            name for name in names if self._checked_at.get(name) != self.location(name)
        ]
        run_concurrently(
            self.spark, *(partial(self._check, name) for name in unchecked_names)
        )

    def _check(self, name: str) -> None:
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            require_columns(
                self.spark.table(location.removeprefix(CATALOG_PREFIX)).schema,
                SCHEMAS[name],
                name,
            )
        elif not StoredTable.exists(self.spark, location):
            try:
                require_columns(
                    self.spark.read.parquet(location).schema, SCHEMAS[name], name
                )
            except AnalysisException as error:
                # Treat a folder with no data files yet as an empty table.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        self._checked_at[name] = location


def union_feeds(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Union the matched and unmatched lines, adding a ``feed`` column with the source table name."""
    return matched.withColumn("feed", lit(MATCHED)).unionByName(
        unmatched.withColumn("feed", lit(UNMATCHED))
    )
