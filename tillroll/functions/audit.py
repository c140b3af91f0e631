"""Audit columns that record who wrote a row and when."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from tillroll.functions.time import timestamp_lit


@dataclass(frozen=True)
class AuditContext:
    """The user and timestamp for a run, fixed so that all its rows get the same audit values."""

    user: str
    at: date | datetime

    @classmethod
    def of(
        cls, spark: SparkSession, user: str | None = None, clock: datetime | None = None
    ) -> Self:
        """Create a context, defaulting to the session's user and current local time."""
        if user is None or clock is None:
            session_user, now = spark.sql(
                "SELECT current_user(), localtimestamp()"
            ).first()
            return cls(session_user if user is None else user, clock or now)
        return cls(user, clock)

    def updated(self) -> dict[str, Column]:
        """Return the audit columns for an updated row."""
        return {"updated_at": timestamp_lit(self.at), "updated_by": lit(self.user)}

    def created(self) -> dict[str, Column]:
        """Return the audit columns for a new row."""
        return {
            "created_at": timestamp_lit(self.at),
            "created_by": lit(self.user),
        } | self.updated()

    def created_active(self) -> dict[str, Column]:
        """Return the audit columns and soft-delete flag for a new, active row."""
        return self.created() | {"active": lit(True)}
