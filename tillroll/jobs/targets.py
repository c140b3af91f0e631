"""Create and compact target tables."""

from tillroll.jobs.results import WriteResult, log_result
from tillroll.sources.history import HISTORY, folded
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored import Partitioning, StoredTable
from tillroll.sources.tables import Tables


def create_target(
    tables: Tables,
    name: str,
    source: str | None = None,
    partitioning: Partitioning | None = None,
) -> WriteResult:
    """Create a target table at its configured location, optionally seeded with a copy of the rows at ``source``."""
    target = StoredTable.open_or_create(
        tables.spark, tables.location(name), SCHEMAS[name], partitioning
    )
    if target.head.folders or target.partitioning != partitioning:
        raise FileExistsError(f"There is already a table at {target.location}")
    if source:
        source_tables = Tables(tables.spark, tables.folder, {name: source})
        source_tables.check(name)
        target.append(source_tables[name])
    return log_result(WriteResult(name, target.head, inserted=target.read().count()))


def compact_target(tables: Tables, name: str) -> WriteResult:
    """Compact the small files left by previous appends into larger files without changing the data."""
    commit = tables.target(name).compact(combine=folded if name == HISTORY else None)
    return log_result(
        WriteResult(name, commit, note="compacted" if commit else "already compact")
    )
