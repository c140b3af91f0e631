import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import at, frame, make_scan_line, version, write_tables
from tests.compare import stores_in
from tillroll.jobs.targets import compact_target
from tillroll.sources.history import HISTORY, with_next_run_number
from tillroll.sources.schemas import LINE, SchemaMismatchError
from tillroll.sources.stored import BY_WEEK, StaleTableError, StoredTable
from tillroll.sources.tables import Tables


@pytest.fixture
def lines(spark):
    return lambda *stores, **overrides: frame(
        spark, "scan_matched", [make_scan_line(store, **overrides) for store in stores]
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.open_or_create(spark, str(tmp_path / "table"), LINE)


def reopen_table(table, **options):
    return StoredTable(table.spark, table.location, table.schema, **options)


def test_every_version_stays_readable(table, lines):
    table.append(lines("a", "b"), label="first")
    table.replace(table.read().where("store_id = 'b'"))
    table.append(lines("c"))

    table = reopen_table(table)
    assert [stores_in(table.read(version=v)) for v in range(4)] == [
        [],
        ["a", "b"],
        ["b"],
        ["b", "c"],
    ]
    assert stores_in(table.written(table.find("first"))) == ["a", "b"]
    assert stores_in(table.added_since(2)) == ["c"]


def test_failed_write_leaves_table_unchanged(table, lines):
    table.append(lines("a", "b"))
    with pytest.raises(PySparkException):
        table.replace(table.read().where(assert_true(col("store_id") == "a").isNull()))
    assert stores_in(reopen_table(table).read()) == ["a", "b"]


def test_stale_concurrent_write_is_rejected(table, lines):
    reopen_table(table).append(lines("a"))
    with pytest.raises(StaleTableError):
        table.append(lines("b"))
    assert stores_in(reopen_table(table).read()) == ["a"]


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, tmp_path, lines
):
    table = StoredTable.open_or_create(spark, str(tmp_path), LINE, BY_WEEK)
    first_commit = table.append(
        lines("a")
        .union(lines("b", week_end=at("2024-04-27")))
        .union(lines("c", week_end=None))
    )
    second_commit = table.replace(lines("d"), partitions=["2024-05-04", "2024-04-27"])

    assert stores_in(table.read()) == ["c", "d"]
    assert stores_in(table.read(["2024-05-04"])) == ["d"]
    assert second_commit.folders["none"] == first_commit.folders["none"]


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, lines):
    table = StoredTable.open_or_create(spark, str(tmp_path), LINE, BY_WEEK)
    first_commit = table.append(
        lines("a").union(lines("b", week_end=None)), label="first"
    )
    table.append(lines("c"))

    assert list(table.compact().written) == ["2024-05-04"]
    assert table.compact() is None
    assert (
        stores_in(table.read()) == ["a", "b", "c"]
        and len(table.read().inputFiles()) == 2
    )
    assert table.find("first") == first_commit


def append_run(tables, value, *stores):
    history = tables.target(HISTORY)
    changes_df = frame(
        tables.spark, HISTORY, [version(store, value) for store in stores]
    )
    return history.written(
        history.append(with_next_run_number(changes_df, history.read()))
    )


def test_missing_column_raises_on_read(spark, tmp_path, lines):
    lines("a").drop("active").write.parquet(str(tmp_path / "scan_matched.parquet"))
    with pytest.raises(SchemaMismatchError, match="active is missing"):
        Tables(spark, str(tmp_path))["scan_matched"]


def test_appending_to_clone_leaves_source_unchanged(spark, tmp_path, lines):
    source_path = (
        write_tables(tmp_path / "plain", scan_matched=[make_scan_line("a")])
        + "/scan_matched.parquet"
    )
    first_clone = StoredTable.clone(spark, source_path, str(tmp_path / "first"), LINE)
    first_clone.append(lines("b"))
    second_clone = StoredTable.clone(
        spark, first_clone.location, str(tmp_path / "second"), LINE
    )
    second_clone.append(lines("c"))

    dfs = [
        spark.read.parquet(source_path),
        reopen_table(first_clone).read(),
        second_clone.read(),
    ]
    assert list(map(stores_in, dfs)) == [["a"], ["a", "b"], ["a", "b", "c"]]


def test_append_enforces_schema(table, lines):
    with pytest.raises(
        SchemaMismatchError, match="submitter is string, not bigint; active is missing"
    ):
        table.append(lines("a").drop("active").withColumn("submitter", lit("1")))


def test_missing_target_is_not_created_implicitly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Tables(spark, str(tmp_path)).target("retail_reporting")


def test_inputs_support_id_type_widening_and_catalog_tables(spark, tmp_path, lines):
    int_id_df = (
        lines("a")
        .withColumn("submitter", col("submitter").cast("int"))
        .withColumn("note", lit(""))
    )
    int_id_df.write.parquet(str(tmp_path / "scan_matched.parquet"))
    int_id_df.createOrReplaceTempView("unmatched_view")

    tables = Tables(spark, str(tmp_path), {"scan_unmatched": "table:unmatched_view"})
    tables.check("scan_matched", "scan_unmatched")
    assert tables.lines.drop("feed").dtypes == lines().dtypes
    assert [row.submitter for row in tables.lines.collect()] == [1, 1]
