"""Row locators (Parquet file path and row index) that uniquely identify rows with null or duplicate ids."""

from dataclasses import dataclass
from fnmatch import fnmatch
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, substring_index

from tillroll.operators.joins import prepare_lookup
from tillroll.sources.folders import new_scratch_location


def row_locator() -> Column:
    """Build a ``<file>#<row>`` locator column. Only valid for rows read directly from Parquet."""
    return concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias("locator")


def get_locator_file(locator_col: str) -> Column:
    """Extract the file URI from a locator."""
    return substring_index(locator_col, "#", 1)


@dataclass(frozen=True)
class StagedDocuments:
    """Documents staged in a Parquet folder, so that individual rows can be fetched and removed by locator."""

    location: str
    stored: DataFrame
    names: list[str]

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Reuse the source folder if ``docs`` is a plain Parquet scan, otherwise write to shared scratch storage."""
        # Rename the other columns by position to avoid collisions with intermediate column names.
        staged_names = [
            name if name in ("doc_id", "text") else f"c{i}"
            for i, name in enumerate(docs.columns)
        ]
        location = _find_source_folder(docs)
        scan_df = docs
        if location is None:
            location = new_scratch_location(docs.sparkSession, "documents")
            renamed_df = docs.toDF(*staged_names)
            renamed_df.write.parquet(location)
            scan_df = docs.sparkSession.read.schema(renamed_df.schema).parquet(location)
        return cls(
            location,
            scan_df.select("*", row_locator()).toDF(*staged_names, "locator"),
            docs.columns,
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the documents whose ``locator`` is not in ``excluded_df``, with their original columns."""
        remaining_df = self.stored.join(
            prepare_lookup(excluded_df.select("locator")), "locator", "left_anti"
        )
        return remaining_df.drop("locator").toDF(*self.names)


def _find_source_folder(docs: DataFrame) -> str | None:
    """Return the source folder if ``docs`` is an unmodified scan of it and no column shadows ``_metadata``."""
    files = docs.inputFiles()
    folder, _, file_name = unquote(min(files, default="")).rpartition("/")
    if not fnmatch(file_name, "part-*.parquet") or "_metadata" in map(
        str.lower, docs.columns
    ):
        return None
    for path in (folder, folder.removeprefix("file://")):
        candidate_df = docs.sparkSession.read.schema(docs.schema).parquet(path)
        if candidate_df.sameSemantics(docs) and sorted(
            candidate_df.inputFiles()
        ) == sorted(files):
            return path
    return None
