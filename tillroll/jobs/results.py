"""Write metrics and result logging for jobs."""

import logging
from dataclasses import dataclass

from tillroll.operators.changes import CHANGE_KIND, INSERTED, UPDATED
from tillroll.sources.schemas import TEXT
from tillroll.sources.stored import Commit, StoredTable

log = logging.getLogger(__name__)

ALREADY_COMMITTED_NOTE = "by an earlier run; nothing was written now"


@dataclass(frozen=True)
class WriteResult:
    """The result of a job's write to one target. If ``commit`` is None, nothing was written and ``note`` says why.

    Counts come from the committed files, so they are unaffected by task retries.
    """

    target_name: str
    commit: Commit | None = None
    inserted: int = 0
    updated: int = 0
    removed: int = 0
    note: str = ""

    def __str__(self) -> str:
        counts = (
            f"{self.inserted} inserted, {self.updated} updated, {self.removed} removed"
        )
        return f"{self.target_name}: {counts}" + (
            f" ({self.note})" if self.note else ""
        )


def log_result(result: WriteResult) -> WriteResult:
    log.log(logging.INFO if result.commit else logging.WARNING, "%s", result)
    return result


def report_inserts(
    target_name: str, table: StoredTable, commit: Commit, note: str = ""
) -> WriteResult:
    """Log and return the result of an insert-only commit."""
    return log_result(
        WriteResult(
            target_name, commit, inserted=table.written(commit).count(), note=note
        )
    )


def report_changes(
    target_name: str, table: StoredTable, commit: Commit, note: str = ""
) -> WriteResult:
    """Log and return the result of a commit, counting inserts and updates by ``change_kind``."""
    counts = dict(
        table.written(commit, change_kind=TEXT).groupBy(CHANGE_KIND).count().collect()
    )
    return log_result(
        WriteResult(
            target_name,
            commit,
            counts.get(INSERTED, 0),
            counts.get(UPDATED, 0),
            note=note,
        )
    )
