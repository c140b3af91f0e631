from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import builders as b
from tests.builders import at, make_scan_data_xml, make_config_xml, frame, make_setting
from tests.compare import assert_rows
from tillroll.plans import config


@pytest.fixture
def companies(spark):
    return frame(spark, "company", b.make_master_data()["company"])


def test_shred_settings_handles_xml_edge_cases(spark):
    # Synthetic documents, several of them intentionally malformed.
    documents = {
        "deep": f"<A><B>{make_scan_data_xml(make_config_xml('deep'))}</B></A>",
        "nested": make_scan_data_xml(
            make_config_xml("outer"),
            make_scan_data_xml(make_config_xml("inner")),
            f"<Other>{make_config_xml('stray')}</Other>",
        ),
        "hidden": make_scan_data_xml(
            f"<!-- {make_config_xml('comment')} -->",
            f"<![CDATA[{make_config_xml('text')}]]>",
            make_config_xml("shown"),
        ),
        "quoted": "<ScanData><Config\n CategoryCompanyObjectCode = ' R&amp;D &#233; > \"x\" '></Config></ScanData>",
        "declared": '\ufeff<?xml version="1.0" encoding="utf-16"?>'
        + make_scan_data_xml(make_config_xml("declared")),
        "wrong case": f"<scandata>{make_config_xml('lost')}</scandata>",
        "cut off": make_scan_data_xml(make_config_xml("lost"))[:-3],
        "two roots": make_scan_data_xml(make_config_xml("lost")) * 2,
        "trailing text": make_scan_data_xml(make_config_xml("lost")) + "junk",
        "empty": "",
        "null": None,
    }
    settings_df = frame(
        spark,
        "system_setting",
        [make_setting(xml, name) for name, xml in documents.items()],
    )
    codes = [row.category_code for row in config.shred_settings(settings_df).collect()]
    assert sorted(codes) == [
        ' R&D é > "x" ',
        "declared",
        "deep",
        "inner",
        "outer",
        "shown",
    ]


def test_missing_or_invalid_attributes_do_not_misalign_values(spark):
    xml = make_scan_data_xml(
        make_config_xml("a", other=2),
        "<Config/>",
        make_config_xml("b", " ", "tbd", "soon"),
        make_config_xml(None, 5, 6, "2024-01-02"),
    )
    shredded_df = config.shred_settings(
        frame(spark, "system_setting", [make_setting(xml)])
    ).drop("setting_name", "active")
    assert_rows(
        shredded_df,
        [
            ("a", None, 2, None),
            (None,) * 4,
            ("b", 0, None, None),
            (None, 5, 6, at("2024-01-02")),
        ],
    )


@pytest.mark.parametrize(
    ("read", "xml", "message"),
    [
        (config.placeholder_config, "<ScanData>", "not well-formed"),
        (config.cutoff_config, "", "not well-formed"),
        (
            config.placeholder_config,
            make_scan_data_xml(make_config_xml("MAKER-0-C0", "1.5")),
            "Unreadable material id: 1.5",
        ),
        (
            config.cutoff_config,
            make_scan_data_xml(make_config_xml("none", cutoff="2023-02-30")),
            "Unreadable cutoff: 2023-02-30",
        ),
    ],
)
def test_invalid_job_setting_raises(spark, companies, read, xml, message):
    with pytest.raises(PySparkException, match=message):
        read(frame(spark, "system_setting", [make_setting(xml)]), companies).collect()


def test_config_is_empty_without_active_setting(spark, companies):
    rows = [
        make_setting(
            make_scan_data_xml(make_config_xml("MAKER-0-C0", 1, 2, "2023-01-01")),
            active=None,
        ),
        make_setting("<broken", "OTHER"),
    ]
    settings_df = frame(spark, "system_setting", rows)
    assert_rows(config.placeholder_config(settings_df, companies), [])
    assert_rows(config.cutoff_config(settings_df, companies), [])


def test_cutoff_lookup_requires_both_category_and_company(spark):
    companies = [
        b.make_company("co", "MAKER-0", active=False),
        b.make_company("cat", "MAKER-0-C0"),
    ]
    settings = [
        make_setting(
            make_scan_data_xml(
                make_config_xml("MAKER-0-C0", cutoff="2023-01-01"),
                make_config_xml("MAKER-0-C0", cutoff=" "),
            )
        )
    ]
    cutoffs_df = config.cutoff_config(
        frame(spark, "system_setting", settings), frame(spark, "company", companies)
    )
    assert_rows(cutoffs_df, [("MAKER-0-C0", None, None, at("2023-01-01"))])
