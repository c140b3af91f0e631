"""Incremental pipeline from incoming files to store statuses. Each stage reads the previous stage's output."""

from datetime import date, datetime

from tillroll.functions.audit import AuditContext
from tillroll.jobs.landing import LandingZone, land_feeds
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.stored import StoredTable
from tillroll.streaming.reporting import (
    STORE_STATUS,
    stream_retail_load,
    stream_store_status,
)
from tillroll.streaming.runner import Stream

STAGES = ["landing", "load", "status"]


def run_status_pipeline(
    warehouse: Warehouse,
    location: str,
    run_date: date | None = None,
    *,
    user: str | None = None,
    clock: datetime | None = None,
    stop_after: str = STAGES[-1],
) -> StoredTable:
    """Ingest new feed files, load the accepted lines into the retail target, and update store statuses.

    Call this after each batch of files arrives, or to resume an interrupted run. Each batch must contain complete
    deliveries, because the load never updates an existing one. The landing zone, the checkpoints and one
    ``STORE_STATUS`` table per run date are stored under ``location``. Returns the status table for ``run_date``.
    """
    spark = warehouse.spark
    audit = AuditContext.of(spark, user, clock)
    run_date = run_date or audit.at.date()
    zone = LandingZone(spark, f"{location}/landed")
    accepted_locations = {feed: table.location for feed, table in zone.accepted.items()}
    source = Warehouse(
        spark,
        warehouse.folder,
        warehouse.locations | accepted_locations,
        warehouse.codes,
    )
    retail_table = warehouse.target("retail_reporting")
    status_table = StoredTable.open_or_create(
        spark, f"{location}/statuses/{run_date}", STORE_STATUS
    )
    load_stream, status_stream = (
        Stream(f"{location}/progress/{name}")
        for name in ("load", f"statuses/{run_date}")
    )

    stages = [
        lambda: land_feeds(warehouse, zone, audit.at),
        lambda: stream_retail_load(
            source, retail_table, load_stream, user=audit.user, clock=audit.at
        ).awaitTermination(),
        lambda: stream_store_status(
            source, status_table, status_stream, run_date
        ).awaitTermination(),
    ]
    for stage in stages[: STAGES.index(stop_after) + 1]:
        stage()
    return status_table
