import pytest

from tests.builders import write_tables
from tests.compare import assert_rows
from tests.report_cases import CASES
from tillroll.registry import get_named_queries
from tillroll.reports import queries

REPORTS = [
    name
    for name, query in get_named_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows(spark, tmp_path, name):
    expected, tables = CASES[name]
    assert_rows(
        getattr(queries, name)(spark, write_tables(tmp_path, **tables)), expected
    )
