"""Named queries that run each job on copies of its targets and return the job's output."""

from contextlib import suppress
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll import snapshot
from tillroll.functions.logic import is_true
from tillroll.functions.time import cast_to_date, format_timestamp
from tillroll.jobs import landing, maintenance, rebuilds, retention
from tillroll.jobs.results import WriteResult
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.cleanup import STATUS_TIMELINE
from tillroll.plans.status import STATUS_CHANGE
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.folders import new_scratch_location
from tillroll.sources.schemas import SCHEMAS, TEXT, create_empty_df
from tillroll.sources.stored import BY_WEEK, StoredTable
from tillroll.sources.tables import Tables
from tillroll.vocabulary import DELIVERY_KEY, FEEDS, FLAG_COLUMNS, STORE_CATEGORY_KEY

_AUDIT_ARGS = {"user": snapshot.USER, "clock": snapshot.CLOCK}
_RUN_DATE = str(snapshot.RUN_DATE)
_RETAIL_TABLE = "retail_reporting"


def repair_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a non-overlapping status timeline per store and category."""
    location = new_scratch_location(spark, "timeline")
    maintenance.repair_status_history(Warehouse(spark, data_dir), location)
    timeline_df = StoredTable(spark, location, STATUS_TIMELINE).read()
    return timeline_df.withColumn("valid_to", format_timestamp("valid_to"))


def validate_and_land_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by feed, week and validation outcome (accepted or the quarantine reason)."""
    zone = landing.LandingZone(spark, new_scratch_location(spark, "landing"))
    landing.land_feeds(Tables(spark, data_dir), zone, snapshot.CLOCK)
    by_outcome = zone.lines().groupBy(
        "feed", cast_to_date("week_end").alias("week_date"), "outcome"
    )
    return by_outcome.agg(count("*").alias("line_count"))


def _read_written_rows(tables: Tables, result: WriteResult, **extra_cols) -> DataFrame:
    return tables.target(result.target_name).written(result.commit, **extra_cols)
