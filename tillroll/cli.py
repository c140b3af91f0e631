"""Command-line interface: ``python -m tillroll COMMAND --data FOLDER``. A failed job exits with an error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillroll.functions.audit import AuditContext
from tillroll.jobs import (
    batch,
    landing,
    loads,
    maintenance,
    rebuilds,
    refresh,
    retention,
    targets,
)
from tillroll.plans.warehouse import Warehouse
from tillroll.plans.what_if import assess_setting_change
from tillroll.registry import get_named_queries
from tillroll.session import build_session
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored import BY_WEEK, StoredTable
from tillroll.streaming import monitors, reporting
from tillroll.streaming.chain import run_status_pipeline
from tillroll.streaming.runner import Stream


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _run_land(warehouse: Warehouse, location: str, clock: datetime | None) -> None:
    """Validate both raw feeds, write valid lines partitioned by week, and quarantine the rest."""
    landing.land_feeds(warehouse, landing.LandingZone(warehouse.spark, location), clock)


def _run_import(
    warehouse: Warehouse, extract: str, name: str, quarantine: str, line_breaks: bool
) -> None:
    """Append records from CSV files to a feed and quarantine malformed records."""
    landing.import_extract(
        warehouse.spark, extract, warehouse.location(name), quarantine, line_breaks
    )


def _run_query(
    warehouse: Warehouse, query: str, parameters: list[tuple[str, str]], out: str | None
) -> None:
    """Run a named query against the tables in the data folder without modifying them."""
    if warehouse.locations:
        raise SystemExit(
            "Named queries read every table from --data and take no --table."
        )
    options = {
        name: value if name == "location" else date.fromisoformat(value)
        for name, value in parameters
    }
    _show_or_export(
        get_named_queries()[query](warehouse.spark, warehouse.folder, **options), out
    )


def _run_read(
    warehouse: Warehouse, name: str, version: int | None, out: str | None
) -> None:
    """Show a table, or export it as plain Parquet for other tools."""
    _show_or_export(
        warehouse[name] if version is None else warehouse.read_target(name, version),
        out,
    )


def _run_changes(warehouse: Warehouse, label: str | None, out: str | None) -> None:
    """Show or export the status versions closed and opened by the refresh with the given label."""
    history = warehouse.target(refresh.HISTORY)
    if not history.find(label):
        raise SystemExit(f"No refresh has committed under the label {label!r}.")
    _show_or_export(refresh.stored_changes(history, label), out)


def _run_impact_analysis(
    warehouse: Warehouse, live: str, draft: str, run_date: str | None, out: str | None
) -> None:
    """Show which stores' flags and statuses would change if the draft setting replaced the live one."""
    _show_or_export(
        assess_setting_change(
            warehouse, live, draft, _resolve_run_date(warehouse, run_date)
        ),
        out,
    )


def _run_incremental_pipeline(
    warehouse: Warehouse,
    location: str,
    run_date: str | None,
    user: str | None,
    clock: datetime | None,
) -> None:
    """Ingest new feed files, load them into the retail target, and refresh the statuses."""
    run_status_pipeline(
        warehouse,
        location,
        _resolve_run_date(warehouse, run_date, clock),
        user=user,
        clock=clock,
    )


def _run_archive(
    warehouse: Warehouse, location: str, run_date: str | None, weeks: int
) -> None:
    """Archive expired weeks of the feeds and reporting targets, and list the folders that can be deleted."""
    retention.archive_expired_weeks(
        warehouse, location, _resolve_run_date(warehouse, run_date), weeks
    )


def _resolve_run_date(
    warehouse: Warehouse, run_date: str | None, clock: datetime | None = None
) -> date:
    return refresh.parse_run_date(
        run_date, AuditContext.of(warehouse.spark, clock=clock).at.date()
    )


def _show_or_export(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=80)


# Stream name -> (start function, sink schema, sink partitioning, optional transform applied on read).
_STREAMS = {
    "submitters": (
        reporting.stream_submitter_reporting,
        SCHEMAS["submitter_reporting"],
        BY_WEEK,
        None,
    ),
    "retail": (
        reporting.stream_retail_reporting,
        reporting.LIVE_FLAGS,
        BY_WEEK,
        reporting.current_flags,
    ),
    "status": (
        reporting.stream_store_status,
        reporting.STORE_STATUS,
        None,
        reporting.current_statuses,
    ),
    "daily-volume": (
        monitors.stream_daily_volume,
        monitors.DAILY_VOLUME,
        monitors.BY_VOLUME_MONTH,
        monitors.daily_volume,
    ),
    "resends": (monitors.stream_pair_feeds, monitors.RESEND_PAIR, BY_WEEK, None),
    "silences": (
        monitors.stream_store_silences,
        monitors.ACTIVE_INTERVAL,
        None,
        monitors.silence_alerts,
    ),
}


def _run_stream(
    warehouse: Warehouse,
    stream: str,
    location: str,
    checkpoint: str,
    interval: str | None,
) -> None:
    """Run a stream that updates a table from new input files or rows appended to stored input tables."""
    start_stream, schema, partitioning, _ = _STREAMS[stream]
    target = StoredTable.open_or_create(warehouse.spark, location, schema, partitioning)
    start_stream(
        warehouse, target, Stream(checkpoint, interval=interval)
    ).awaitTermination()


def _run_read_stream(
    warehouse: Warehouse, stream: str, location: str, out: str | None
) -> None:
    """Show or export the current results of a stream."""
    _, schema, _, transform = _STREAMS[stream]
    df = StoredTable(warehouse.spark, location, schema).read()
    _show_or_export(transform(df) if transform else df, out)


_KEY_VALUE_OPTIONS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--table": _KEY_VALUE_OPTIONS
    | {"help": "the location of a table that is kept elsewhere"},
    "--conf": _KEY_VALUE_OPTIONS | {"help": "a Spark setting"},
    "--interface": {
        "default": "manual",
        "help": "who is calling, for the exception table",
    },
    "--user": {"help": "user for the audit columns (default: the session's)"},
    "--clock": {"type": datetime.fromisoformat, "help": "the time to take as now"},
    "--run-date": {"help": "ISO 8601 date (default: today)"},
    "--batch-id": {
        "help": "jobs that have committed under this id are skipped (default: the run date)"
    },
    "--label": {
        "help": "names a refresh, which then runs at most once; that of a batch is 'batch BATCH_ID'"
    },
    "--weeks": {
        "type": int,
        "default": 52,
        "help": "weeks of retention (default: %(default)s)",
    },
    "--source": {"help": "Parquet location or table:NAME with the rows to start from"},
    "--by-week": {
        "dest": "partitioning",
        "action": "store_const",
        "const": BY_WEEK,
        "help": "one folder per week",
    },
    "--single-line": {
        "dest": "line_breaks",
        "action": "store_false",
        "help": "no field holds a line break",
    },
    "--quarantine": {
        "required": True,
        "help": "location of the table of unreadable records",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--interval": {
        "help": "such as '5 minutes' (default: work off what is there and end)"
    },
    "--set": _KEY_VALUE_OPTIONS
    | {"dest": "parameters", "help": "a date or location parameter of the query"},
    "--version": {"type": int, "help": "an earlier version of a target"},
    "--out": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "name": {"choices": SCHEMAS, "metavar": "TABLE", "help": "one of: %(choices)s"},
    "query": {
        "choices": get_named_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": _STREAMS},
    "live": {"help": "name of the setting in use"},
    "draft": {"help": "name of the setting to compare with it"},
    "extract": {"help": "file or folder to read"},
    "location": {"help": "where the result is stored"},
    "run_dates": {"type": date.fromisoformat, "nargs": "+"},
}
_AUDIT_FLAGS = ["--user", "--clock"]

# Command name -> (handler, CLI arguments). The handler receives a warehouse, then the arguments by keyword.
_COMMANDS = {
    "batch": (
        batch.run_all_jobs,
        ["--interface", "--run-date", "--batch-id", *_AUDIT_FLAGS],
    ),
    "load-submitters": (loads.load_submitter_reporting, ["--interface", *_AUDIT_FLAGS]),
    "load-retail": (loads.load_retail_reporting, ["--interface", *_AUDIT_FLAGS]),
    "refresh-status": (
        refresh.refresh_store_status,
        ["--interface", "--run-date", "--label", *_AUDIT_FLAGS],
    ),
    "changes": (_run_changes, ["--label", "--out"]),
    "assess-setting": (_run_impact_analysis, ["live", "draft", "--run-date", "--out"]),
    "backfill-retail": (rebuilds.backfill_retail_reporting, _AUDIT_FLAGS),
    "rebuild-weeks": (rebuilds.rebuild_touched_weeks, _AUDIT_FLAGS),
    "replay-status": (refresh.replay_status_refresh, ["run_dates", "--user"]),
    "upsert-retail": (maintenance.upsert_retail_reporting, _AUDIT_FLAGS),
    "retract": (maintenance.retract_withdrawn_deliveries, _AUDIT_FLAGS),
    "dedupe-submitters": (maintenance.dedupe_submitter_reporting, []),
    "rematch": (maintenance.rematch_unmatched_lines, []),
    "repair-history": (maintenance.repair_status_history, ["location"]),
    "archive": (_run_archive, ["location", "--run-date", "--weeks"]),
    "land": (_run_land, ["location", "--clock"]),
    "import": (_run_import, ["extract", "name", "--quarantine", "--single-line"]),
    "stream": (_run_stream, ["stream", "location", "--checkpoint", "--interval"]),
    "read-stream": (_run_read_stream, ["stream", "location", "--out"]),
    "carry": (_run_incremental_pipeline, ["location", "--run-date", *_AUDIT_FLAGS]),
    "create": (targets.create_target, ["name", "--source", "--by-week"]),
    "compact": (targets.compact_target, ["name"]),
    "read": (_run_read, ["name", "--version", "--out"]),
    "query": (_run_query, ["query", "--set", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, conf, data_dir, locations = (
        options.pop(name) for name in ("command", "conf", "data", "table")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    spark = build_session(f"tillroll {command}", dict(conf))
    handler, _ = _COMMANDS[command]
    handler(Warehouse(spark, data_dir, dict(locations)), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Jobs and reports on point-of-sale submissions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument in ("--data", "--table", "--conf", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
