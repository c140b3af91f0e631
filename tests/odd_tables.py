"""Randomly generated test tables that cover the edge cases the schemas allow.

Values are drawn from small pools to force key collisions, overlapping intervals and ties. The pools include period
boundaries, fractional seconds, a timestamp in a daylight saving gap, and IDs that differ only by case or whitespace.
The data is skewed: one store, one submitter and one material each account for about a third of the rows.
"""

import random
from datetime import timedelta

from tests import builders as b
from tests.builders import at
from tillroll.vocabulary import FLAG_COLUMNS, OPEN_END

STORES = (
    ["hot"] * 7
    + ["a", "A", "a ", "", "é", 'quo"te,', "line\nbreak"]
    + [f"s{n}" for n in range(7)]
)
SUBMITTERS = [1, 1, 1, 2, 3, 10, -4, 5_000_000_000]
CATEGORIES = ["cat-0", "cat-0", "cat-1", "cat-2", "cat-5", "cat-", "unknown"]
MATERIALS = [10] * 18 + [*range(11, 40), 0, 900, 901, 902, 903, 912, 4_000_000_000]
WEEKS = [
    at("2022-12-31"),
    at("2023-12-30"),
    at("2023-12-31"),
    at("2024-03-31 23:59:59.5"),
    at("2024-05-03"),
    at("2024-05-04 23:59:59"),
    *(
        at("2024-05-18") - timedelta(weeks=n)
        for n in (0, 1, 2, 3, 4, 9, 10, 11, 12, 15, 16, 20)
    ),
]
LAGS = [timedelta(days=d) for d in (-1, 0, 1, 3, 3, 3, 7, 17, 24)] + [
    timedelta(days=1, hours=2, minutes=30),
    timedelta(days=7, microseconds=1),
    timedelta(days=17, microseconds=1),
]
BOUNDS = [
    at("1960-01-01"),
    at("2022-12-31"),
    at("2023-06-30 23:59:58"),
    at("2023-06-30 23:59:59"),
    at("2023-07-01"),
    at("2023-07-01 00:00:00.25"),
    at("2023-07-01 00:00:00.75"),
    at("2024-03-10 02:30"),
    at("2024-03-31"),
    at("2024-05-14 23:59:59"),
    at("2024-05-15"),
    at("2024-06-01"),
]
ENROLMENT_KEYS = [
    ("in-0", "co-0"),
    ("in-1", "co-1"),
    ("in-2", "co-0"),
    ("in-3", "co-3"),
    ("in-4", "co-0"),
    ("in-0", "co-1"),
    ("none", "co-0"),
]
NON_NULLABLE_COLUMNS = {"version_id"}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(count: int, make_row, add_duplicates: bool = True) -> list[dict]:
        rows = [
            {
                column: (
                    None
                    if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.05
                    else v
                )
                for column, v in make_row(n).items()
            }
            for n in range(count)
        ]
        rows += rng.choices(rows, k=count // 5) if add_duplicates else []
        return rng.sample(rows, len(rows))

    def pick_delivery() -> dict:
        week_end = pick(WEEKS)
        is_active = rng.random() < 0.85
        return {
            "submitter": pick(SUBMITTERS),
            "week_end": week_end,
            "submitted_at": week_end + pick(LAGS),
            "active": is_active,
        }

    def pick_validity() -> dict:
        return {
            "valid_from": pick(BOUNDS),
            "valid_to": pick([*BOUNDS, *[OPEN_END] * 6]),
            "active": rng.random() < 0.9,
        }

    def pick_store_id() -> str:
        return pick(STORES) if rng.random() < 0.7 else f"rare{rng.randrange(80)}"

    def pick_category_flags() -> dict:
        return {"category_id": pick(CATEGORIES)} | {
            flag: pick([True, False]) for flag in FLAG_COLUMNS
        }

    def make_option_row(_: int) -> dict:
        initiative_id, company_id = pick(ENROLMENT_KEYS)
        status = pick(["Valid"] * 8 + ["valid", "Valid "])
        return b.option(
            pick_store_id(),
            initiative_id=initiative_id,
            company_id=company_id,
            option_status=status,
            **pick_validity(),
        )

    def make_version_row(n: int) -> dict:
        return b.version(
            pick_store_id(),
            pick([*"SOTCSOTC", "s", "C ", ""]),
            version_id=f"v{n}",
            category_id=pick(CATEGORIES[:4]),
            type_id=pick(
                ["status"] * 6
                + ["status-2", "retired", "format", "remark", "incentive"]
            ),
            created_at=pick(BOUNDS[:3]),
            **pick_validity(),
        )

    stale_scan_lines = [
        b.make_scan_line(store, 10, submitter=77, week_end=week)
        for store in STORES[-5:]
        for week in WEEKS[-3:]
    ]
    return _make_edge_case_master_data() | {
        "scan_matched": generate_rows(
            1500,
            lambda _: b.make_scan_line(
                pick(STORES), pick(MATERIALS), **pick_delivery()
            ),
        )
        + stale_scan_lines,
        "scan_unmatched": generate_rows(
            600,
            lambda _: b.make_scan_line(
                pick_store_id(), pick(MATERIALS[-12:]), **pick_delivery()
            ),
        ),
        "sku": generate_rows(
            40,
            lambda _: b.make_sku(
                pick(MATERIALS[15:-4]), pick(CATEGORIES), pick([True, False])
            ),
        ),
        "submitter_reporting": generate_rows(
            400,
            lambda _: b.make_reporting_row(
                created_at=pick(BOUNDS[:2]), created_by=pick(STORES), **pick_delivery()
            ),
        ),
        "retail_reporting": generate_rows(
            1200,
            lambda _: b.make_reporting_row(
                pick_store_id(), **pick_category_flags(), **pick_delivery()
            ),
        ),
        "store_option": generate_rows(500, make_option_row),
        "store_attribute": generate_rows(500, make_version_row, add_duplicates=False),
    }


def _make_edge_case_master_data() -> dict[str, list[dict]]:
    tables = b.make_master_data()
    tables["company"] += [
        b.make_company("cat-2", "MAKER-0-C2"),
        b.make_company("cat-3", "MAKER-0-C2"),
        b.make_company("co-9", "MAKER-1"),
        b.make_company("no-code", None),
    ]
    xml = b.make_scan_data_xml(
        b.make_config_xml("MAKER-0-C0", 900, 901, "2023-01-01T00:00:00"),
        b.make_config_xml("MAKER-0-C0", 903, "", "2024-02-01"),
        b.make_config_xml("MAKER-0-C6", 912, 912, "2023-01-01"),
        b.make_config_xml("MAKER-1-C1", 902, 903, "2024-03-09T00:00:00.5"),
        b.make_config_xml("MAKER-0-C2", None, 11, "2024-04-20"),
        b.make_config_xml(None, 900),
    )
    tables["system_setting"] = [
        b.make_setting(xml),
        b.make_setting(xml),
        b.make_setting(None),
        b.make_setting("<broken>", "OTHER"),
    ]
    tables["type_code"] += [
        b.type_code("status-2", "attribute", "00010"),
        b.type_code("retired", "attribute", "00010", active=None),
        b.type_code("quarter-2", "period", "QTR"),
        b.type_code("misfiled", "initiative", "MM"),
    ]
    tables["initiative"] += [
        b.make_initiative(
            "in-2",
            "co-0",
            end_sell_at=at("2023-07-01 00:00:00.5"),
            end_at=at("2024-05-15"),
        ),
        b.make_initiative("in-3", "co-3", end_at=None),
        b.make_initiative("in-4", "co-0", subtype_id="incentive"),
    ]
    tables["fiscal_calendar"] += [
        *tables["fiscal_calendar"][::5],
        b.make_period("2024-M4", "cycle", at("2024-04-15"), at("2024-05-04")),
        b.make_period("overlap", "cycle", at("2024-02-10 12:00"), at("2024-03-16")),
        b.make_period(None, "cycle", at("2023-12-01"), at("2023-12-31")),
        b.make_period("inverted", "cycle", at("2024-05-01"), at("2023-05-01")),
        b.make_period("endless", "cycle", at("2024-01-01"), None),
        b.make_period("off", "cycle", at("2023-01-01"), at("2024-12-31"), active=False),
        b.make_period("misfiled", "misfiled", at("2023-01-01"), at("2024-12-31")),
        b.make_period("2024-Q1", "quarter-2", at("2023-12-31"), at("2024-04-20")),
        b.make_period("open", "quarter-2", at("2024-05-04"), OPEN_END),
    ]
    return tables
