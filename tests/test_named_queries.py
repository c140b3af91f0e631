"""Test the named queries against their reference DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import INPUT_TABLES, write_tables
from tillroll.registry import get_named_queries
from tillroll.session import session_settings
from tillroll.sql_text import has_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
SLOW_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "CollectLimit",
]
EMPTY_INPUT_ROW_COUNTS = {"orphan_references": 6}


@pytest.fixture(scope="class")
def result_of(request, spark, folder):
    """Run a test class's selected queries concurrently, since on small tables they spend most of their time waiting."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        result_df.collect()
        return result_df

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


class TestEmptyTables:
    settings = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(tmp_path_factory):
        return write_tables(
            tmp_path_factory.mktemp("empty"), **{table: [] for table in INPUT_TABLES}
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_empty_input(self, result_of, name):
        assert len(result_of(name).collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
