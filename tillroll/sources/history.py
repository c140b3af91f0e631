"""Merge-on-read storage for the attribute history: each run appends changed versions, and readers keep the latest.

``amendment`` is the number of the run that appended a row. It is null for the initial rows and after compaction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, row_number
from pyspark.sql.types import StructType

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.schemas import INTEGER, SCHEMAS, columns

HISTORY = "store_attribute"
AMENDMENT = "amendment"


def get_stored_schema(table_name: str) -> StructType:
    """Return a target's storage schema: its declared columns, plus the run number for the history table."""
    return (
        columns(SCHEMAS[table_name], **{AMENDMENT: INTEGER})
        if table_name == HISTORY
        else SCHEMAS[table_name]
    )


def with_next_run_number(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the next run number to the updates so that they supersede stored rows with the same version id."""
    last_run_number = stored.agg(F.max(AMENDMENT)).first()[0] or 0
    return updates.withColumn(AMENDMENT, lit(last_run_number + 1).cast(INTEGER))


def get_current_versions(stored: DataFrame) -> DataFrame:
    """Return the latest row per version id. Rows never updated are all kept, even with null or duplicate ids.

    The size of the updated id set is checked first so that it can be broadcast. The planner estimates it to be as
    large as the stored id set, and would otherwise shuffle the whole history every time the result is used.
    """
    updates = stored.where(isnotnull(AMENDMENT))
    recency_rank = row_number().over(
        Window.partitionBy("version_id").orderBy(desc(AMENDMENT))
    )
    latest_updates = updates.withColumn(AMENDMENT, recency_rank).where(
        col(AMENDMENT) == 1
    )
    updated_ids = broadcast_if_small(updates.select("version_id"))
    unchanged = stored.where(isnull(AMENDMENT)).join(
        updated_ids, "version_id", "left_anti"
    )
    return latest_updates.unionByName(unchanged).drop(AMENDMENT)


def folded(stored: DataFrame) -> DataFrame:
    """Return the compacted history: the current versions with a null run number, to replace all stored rows."""
    return get_current_versions(stored).withColumn(AMENDMENT, lit(None).cast(INTEGER))
