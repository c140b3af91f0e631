"""Load the DuckDB reference SQL that defines the expected results of the named queries.

Each package stores its statements in its ``sql`` folder, one file per result. A ``${name}`` placeholder refers to
the result of the statement with that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _list_sql_files()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_sql(_list_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])}\n)", sql)
