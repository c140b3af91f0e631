import pytest

from tests.builders import make_scan_line, make_reporting_row, write_tables
from tests.compare import assert_rows
from tillroll.cli import main
from tillroll.sources.stored import StoredTable
from tillroll.streaming.monitors import DAILY_VOLUME
from tillroll.vocabulary import DEFAULT_CODES


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        scan_matched=[make_scan_line("new")],
        retail_reporting=[make_reporting_row("old")],
    )


def test_assess_setting_and_carry_commands_write_store_statuses(spark, data, tmp_path):
    common_args = ["--data", data, f"--table=retail_reporting={tmp_path}/retail"]
    live_setting = DEFAULT_CODES.setting_name
    main(
        [
            "assess-setting",
            live_setting,
            "none",
            "--run-date=2024-05-15",
            f"--out={tmp_path}/a",
            *common_args,
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/a").select("live_status", "draft_status"),
        [("S", None)],
    )

    main(["create", "retail_reporting", *common_args])
    main(["carry", f"{tmp_path}/chain", "--clock", "2024-05-15T12:00", *common_args])
    main(
        [
            "read-stream",
            "status",
            f"{tmp_path}/chain/statuses/2024-05-15",
            f"--out={tmp_path}/b",
            *common_args,
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/b").select("store_id", "store_status"),
        [("new", "S")],
    )


def test_query_accepts_date_parameters_and_writes_parquet(spark, data, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "query",
            "missing_weeks",
            "--data",
            data,
            "--set",
            "last_week=2024-05-25",
            "--out",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path).select("submitter", "missed_weeks"), [(1, 3)]
    )


def test_stream_processes_single_file_and_read_stream_exports_result(
    spark, data, tmp_path
):
    target_path = str(tmp_path / "target")
    output_path = str(tmp_path / "out")
    main(
        [
            "stream",
            "daily-volume",
            target_path,
            "--checkpoint",
            str(tmp_path / "progress"),
            "--data",
            data,
        ]
    )
    assert_rows(
        StoredTable(spark, target_path, DAILY_VOLUME)
        .read()
        .select("submitter", "line_count"),
        [(1, 1)],
    )
    main(
        [
            "read-stream",
            "daily-volume",
            target_path,
            "--out",
            output_path,
            "--data",
            data,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path).select("submitter", "line_count"), [(1, 1)]
    )
