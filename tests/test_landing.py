import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import (
    SUBMITTED_AT,
    AUDIT_ARGS,
    WEEK_END,
    at,
    make_scan_line,
    write_tables,
)
from tests.compare import assert_rows, stores_in
from tillroll.jobs.landing import LandingZone, import_extract, land_feeds
from tillroll.session import session_settings
from tillroll.sources.delimited import REJECTED_RECORD, read_extract
from tillroll.sources.schemas import LINE, SchemaMismatchError
from tillroll.sources.stored import StoredTable
from tillroll.sources.tables import Tables

HEADER = ",".join(LINE.names)
CSV_TIMESTAMPS = "2024-05-04T00:00:00,2024-05-06T09:00:00.000000"


def test_land_feeds_appends_only_new_input(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    lines = [make_scan_line("a"), make_scan_line("a"), make_scan_line("b", None)]
    for name, matched in (
        ("first", lines),
        ("reordered", lines[::-1]),
        ("next", [make_scan_line("c")]),
    ):
        raw_dir = write_tables(
            tmp_path / name,
            scan_matched=matched,
            scan_unmatched=[make_scan_line("u", None)],
        )
        land_feeds(Tables(spark, raw_dir), zone, AUDIT_ARGS["clock"])

    assert stores_in(zone.lines()) == ["a", "a", "b", "c", "u"]
    assert_rows(
        zone.quarantine["scan_matched"].read().select("store_id", "outcome"),
        [("b", "no_material")],
    )
    assert list(zone.accepted["scan_matched"].head.folders) == ["2024-05-04"]


def test_land_feeds_appends_only_new_lines_from_rewritten_file(spark, tmp_path):
    zone, lines = LandingZone(spark, str(tmp_path / "zone")), []
    for new_lines in (
        [make_scan_line("a"), make_scan_line("b", None)],
        [make_scan_line("a")],
        [],
        [make_scan_line("b", None), make_scan_line("c")],
    ):
        lines += new_lines
        land_feeds(
            Tables(spark, write_tables(tmp_path / "raw", scan_matched=lines)),
            zone,
            AUDIT_ARGS["clock"],
        )
        assert stores_in(zone.lines()) == sorted(row["store_id"] for row in lines)


def test_schema_mismatch_raises_before_any_feed_is_landed(spark, tmp_path):
    raw_tables = Tables(
        spark, write_tables(tmp_path / "raw", scan_matched=[make_scan_line()])
    )
    raw_tables["scan_matched"].withColumn("active", lit(1)).write.parquet(
        str(tmp_path / "mistyped")
    )
    raw_tables.locations["scan_unmatched"] = str(tmp_path / "mistyped")

    zone = LandingZone(spark, str(tmp_path / "zone"))
    with pytest.raises(SchemaMismatchError, match="scan_unmatched: active is int"):
        land_feeds(raw_tables, zone)
    assert zone.lines().isEmpty()


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, newline):
    valid_records = [
        f"1,AB-É,{CSV_TIMESTAMPS},10,1",
        f'2," Q""x,\nY ",{CSV_TIMESTAMPS},5000000000,0',
        ',"",2024-03-10T02:30:00.250000,,,',
    ]
    # Synthetic records, each with one intentional defect.
    malformed_records = [
        f"3,a,{CSV_TIMESTAMPS},n/a,1",
        f"4,a,{CSV_TIMESTAMPS},10,2",
        f"5,a,{CSV_TIMESTAMPS},10",
        f"6,a,{CSV_TIMESTAMPS},10,1,extra",
        "7,a,2024-02-30T00:00:00,,10,1",
        "8 rows affected",
    ]
    extract_path, target_path, quarantine_path = (
        str(tmp_path / name) for name in ("week.csv", "lines", "quarantine")
    )
    (tmp_path / "week.csv").write_bytes(
        newline.join([HEADER, *valid_records, *malformed_records, ""]).encode()
    )

    runs = [
        import_extract(spark, extract_path, target_path, quarantine_path)
        for _ in range(2)
    ]
    assert [[result.inserted for result in run] for run in runs] == [[3, 6], [0, 0]]
    assert_rows(
        StoredTable(spark, target_path, LINE).read(),
        [
            (1, "ab-É", WEEK_END, SUBMITTED_AT, 10, True),
            (2, ' q"x,\ny ', WEEK_END, SUBMITTED_AT, 5_000_000_000, False),
            (None, None, at("2024-03-10 02:30:00.25"), None, None, None),
        ],
    )
    rejected_rows = (
        StoredTable(spark, quarantine_path, REJECTED_RECORD).read().collect()
    )
    assert sorted(row.raw_text for row in rejected_rows) == malformed_records
    assert all(row.file_name.endswith("/week.csv") for row in rejected_rows)


def test_import_extract_rejects_mismatched_header(spark, tmp_path):
    swapped_header = HEADER.replace("week_end,submitted_at", "submitted_at,week_end")
    (tmp_path / "week.csv").write_text(f"{swapped_header}\n1,a,{CSV_TIMESTAMPS},10,1\n")
    with pytest.raises(SchemaMismatchError, match="header"):
        import_extract(
            spark,
            *(str(tmp_path / name) for name in ("week.csv", "lines", "quarantine")),
        )
    assert not (tmp_path / "lines").exists()


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    records = [f"{submitter},a,{CSV_TIMESTAMPS},10,1" for submitter in range(500)]
    (tmp_path / "week.csv").write_text("\n".join([HEADER, *records, "", "junk"]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df, rejected_df = read_extract(
            spark, str(tmp_path / "week.csv"), line_breaks=False
        )
    assert lines_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(
        lines_df.select("submitter"), [(submitter,) for submitter in range(500)]
    )
    assert_rows(rejected_df.select("raw_text"), [("junk",)])
