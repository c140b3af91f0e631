"""Cleanup transformations for the target tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping

from tillroll.functions.logic import any_true, first_row, all_not_null
from tillroll.functions.time import from_seconds, to_seconds
from tillroll.operators.intervals import flatten_intervals
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import TEXT, TIME, columns
from tillroll.vocabulary import (
    DELIVERY_KEY,
    STORE_CATEGORY_KEY,
    STORE_DELIVERY_KEY_COLUMNS,
)

STATUS_TIMELINE = columns(
    store_id=TEXT, category_id=TEXT, valid_from=TIME, valid_to=TIME, store_status=TEXT
)


def find_withdrawn_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries and store deliveries that have lines but no active ones, computed in a single pass."""
    withdrawn = checkpoint_reliably(
        lines.where(all_not_null(*DELIVERY_KEY))
        .groupingSets(
            [DELIVERY_KEY, STORE_DELIVERY_KEY_COLUMNS], *STORE_DELIVERY_KEY_COLUMNS
        )
        .agg(
            any_true("active").alias("live"),
            (grouping("store_id") == 1).alias("all_stores"),
        )
        .where("NOT live")
    )
    return (
        withdrawn.where("all_stores").select(*DELIVERY_KEY),
        withdrawn.where(all_not_null("store_id")).select(*STORE_DELIVERY_KEY_COLUMNS),
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest row for each combination of delivery key and soft-delete flag."""
    earliest_row = first_row("created_at", "updated_at", "created_by", "updated_by")
    return (
        deliveries.groupBy(*DELIVERY_KEY, "active")
        .agg(earliest_row.alias("first"))
        .select(*DELIVERY_KEY, "first.*", "active")
    )


def build_status_timeline(versions: DataFrame) -> DataFrame:
    """Build non-overlapping status intervals at second precision. On overlap, use the version with the latest start."""
    intervals = versions.where(
        all_not_null(*STORE_CATEGORY_KEY, "attribute_value")
    ).withColumns({"start": to_seconds("valid_from"), "end": to_seconds("valid_to")})
    priority_columns = ["start", "created_at", "version_id"]
    return flatten_intervals(
        intervals, STORE_CATEGORY_KEY, priority_columns, "attribute_value"
    ).select(
        *STORE_CATEGORY_KEY,
        from_seconds("start").alias("valid_from"),
        from_seconds("end").alias("valid_to"),
        col("attribute_value").alias("store_status"),
    )
