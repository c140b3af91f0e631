"""Test shuffle behaviour and result correctness when lookups are too large to broadcast directly."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_scan_line, make_dataframe, make_sku, write_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import generate_edge_case_tables
from tillroll.operators.lookups import Lookup
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.catalogue import get_unknown_material_lines
from tillroll.plans.reporting import reportable_lines
from tillroll.plans.warehouse import Warehouse
from tillroll.registry import get_named_queries
from tillroll.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    PACKED_BYTES,
    TASK_ROWS,
    session_settings,
)
from tillroll.sources.history import get_current_versions
from tillroll.sources.stored import BY_MONTH, StoredTable
from tillroll.sql_text import load_sql
from tillroll.streaming import reporting as streams
from tillroll.streaming.runner import Stream

CATALOGUE_QUERIES = [
    "catalog_flags",
    "raise_placeholder_flags",
    "placeholder_reliance",
    "placeholder_only_rows",
    "retail_load_funnel",
    "same_store_growth",
]


@pytest.fixture
def large_catalogue(spark, tmp_path):
    """Edge-case tables with a material catalogue too large to broadcast as plain rows."""
    tables = generate_edge_case_tables(seed=1)
    unsold_skus = [make_sku(10**12 + i, "cat-0", i % 2 == 0) for i in range(2000)]
    with session_settings(
        spark, {BROADCAST_BYTES: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield write_tables(
            tmp_path / "large", **tables | {"sku": tables["sku"] + unsold_skus}
        )


@pytest.fixture
def many_lines(spark, odd_folder):
    """Edge-case tables with a small catalogue but enough lines to exceed the row limit per shuffle partition."""
    with session_settings(
        spark, {TASK_ROWS: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield odd_folder


@pytest.fixture
def shuffles(capsys, monkeypatch):
    """Return a function that lists shuffles in the given DataFrames and prior writes, without expression IDs."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    def get_shuffles(*dfs):
        for df in dfs:
            df.explain()
        return re.findall(
            r"\bExchange (.*)", re.sub(r"#\d+L?", "", capsys.readouterr().out)
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    return get_shuffles


def filter_shuffles(substring, exchanges):
    return [exchange for exchange in exchanges if substring in exchange]


def verify_query_and_get_shuffles(spark, name, data_dir, shuffles):
    """Assert that a named query matches its reference SQL and return its shuffles."""
    result_df = get_named_queries()[name](spark, data_dir)
    exchanges = shuffles(result_df)
    assert assert_matches_sql(result_df, load_sql(name), data_dir) > 0 and exchanges
    return exchanges


@pytest.mark.parametrize("limit", [{}, {PACKED_BYTES: "0"}], ids=["packed", "shuffled"])
def test_large_lookup_join_matches_dataframe_join(spark, limit):
    entries = [(key * 7, f"v{key % 3}") for key in range(-50, 50)]
    entries += [
        (0, "v0"),
        (7, None),
        (1, None),
        (None, "v1"),
        (2**63 - 1, "v2"),
        (-(2**63), "v0"),
    ]
    lookup_df = make_dataframe(spark, entries, "key long, value string")
    df = make_dataframe(
        spark,
        [("r", key) for key, _ in entries] + [("r", 2), (None, 3)],
        "name string, key long",
    )
    with session_settings(spark, {BROADCAST_ROWS: "20"} | limit):
        lookup = Lookup(lookup_df, "key")
        assert not lookup.is_small
        for how in ("inner", "left", "left_semi", "left_anti"):
            assert_rows(
                lookup.join(df, how, together=["name"]),
                df.join(lookup_df, "key", how).collect(),
            )


def test_partition_count_scales_with_row_count(spark):
    with session_settings(spark, {TASK_ROWS: "100"}):
        for n_rows in (2000, 4000):
            partition_ids_df = repartition_for_size(
                spark.range(n_rows), n_rows, "id"
            ).select(spark_partition_id())
            assert len(set(partition_ids_df.collect())) == n_rows // 100


@pytest.mark.parametrize("name", CATALOGUE_QUERIES)
def test_lines_are_not_shuffled_by_material_or_category(
    spark, large_catalogue, shuffles, name
):
    exchanges = verify_query_and_get_shuffles(spark, name, large_catalogue, shuffles)
    assert not filter_shuffles("material_id", exchanges) and not filter_shuffles(
        "submitted_at, category_id", exchanges
    )


def test_stream_merges_and_writes_flags_with_one_shuffle(
    spark, large_catalogue, shuffles, tmp_path
):
    target = StoredTable.open_or_create(
        spark, str(tmp_path / "flags"), streams.LIVE_FLAGS, BY_MONTH
    )
    stream = Stream(str(tmp_path / "progress"))
    streams.stream_retail_reporting(
        Warehouse(spark, large_catalogue), target, stream
    ).awaitTermination()
    exchanges = shuffles()
    assert len(filter_shuffles("rangepartitioning", exchanges)) == 1
    assert not filter_shuffles("material_id", exchanges) and not filter_shuffles(
        "REBALANCE", exchanges
    )
    flags_df = streams.current_flags(target.read())
    assert (
        assert_matches_sql(flags_df, load_sql("keyed_category_flags"), large_catalogue)
        > 0
    )


def test_flags_use_one_shuffle(spark, large_catalogue, shuffles):
    assert (
        len(
            verify_query_and_get_shuffles(
                spark, "store_category_flags", large_catalogue, shuffles
            )
        )
        == 1
    )


@pytest.mark.parametrize("task_rows", ["20", "500000"])
def test_new_retail_rows_shuffles_lines_and_target_once_each(
    spark, large_catalogue, shuffles, task_rows
):
    with session_settings(spark, {TASK_ROWS: task_rows}):
        assert (
            len(
                verify_query_and_get_shuffles(
                    spark, "new_retail_rows", large_catalogue, shuffles
                )
            )
            == 2
        )


def test_known_material_lines_are_filtered_out_before_shuffle(
    spark, large_catalogue, shuffles
):
    tables = Warehouse(spark, large_catalogue)
    assert (
        shuffles(get_unknown_material_lines(tables.lines, tables.material_roles)) == []
    )
    verify_query_and_get_shuffles(spark, "unknown_materials", large_catalogue, shuffles)


def test_rollup_groups_store_weeks_in_bounded_partitions(spark, odd_folder, shuffles):
    n_rows = Warehouse(spark, odd_folder)["retail_reporting"].count()
    with session_settings(spark, {TASK_ROWS: str(n_rows // 10)}):
        (store_exchange,) = filter_shuffles(
            "store_id",
            verify_query_and_get_shuffles(
                spark, "category_coverage_rollup", odd_folder, shuffles
            ),
        )
    assert (
        "week_end" not in store_exchange
        and int(re.search(r"store_id, (\d+)", store_exchange)[1]) >= 30
    )


@pytest.mark.parametrize(
    ("limit", "n_shuffles"), [("2", 1), ("1", 3)], ids=["few", "many"]
)
def test_unchanged_versions_are_shuffled_only_when_changes_exceed_broadcast_limit(
    spark, shuffles, limit, n_shuffles
):
    unchanged = [(f"v-{i % 50}", "S") for i in range(60)] + [(None, "S")]
    rows = [(*row, None) for row in unchanged] + [
        ("v", "S", None),
        ("v", "T", 1),
        ("v", "C", 2),
    ]
    history_df = make_dataframe(
        spark, rows, "version_id string, attribute_value string, amendment long"
    )
    with session_settings(
        spark, {BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        versions_df = get_current_versions(history_df)
        assert len(shuffles(versions_df)) == n_shuffles
        assert_rows(versions_df, [*unchanged, ("v", "C")])


def test_large_input_with_small_catalogue_is_matched_in_bounded_partitions(
    spark, many_lines, shuffles
):
    (exchange,) = verify_query_and_get_shuffles(
        spark, "raise_placeholder_flags", many_lines, shuffles
    )
    n_lines = reportable_lines(Warehouse(spark, many_lines).lines).count()
    assert "category_id" not in exchange and f", {math.ceil(n_lines / 20)})" in exchange


def test_placeholder_reliance_shuffles_large_input_once(spark, many_lines, shuffles):
    (delivery_exchange,) = filter_shuffles(
        "store_id",
        verify_query_and_get_shuffles(
            spark, "placeholder_reliance", many_lines, shuffles
        ),
    )
    assert "category_id" not in delivery_exchange


def test_flags_use_one_shuffle_for_large_input_with_small_catalogue(
    spark, many_lines, shuffles
):
    assert (
        len(
            verify_query_and_get_shuffles(
                spark, "store_category_flags", many_lines, shuffles
            )
        )
        == 1
    )
