"""Hand-computed test cases for every report, using synthetic rows to cover ties, thresholds, nulls and interval boundaries.

Each case pairs the expected output rows with the input tables that override the master data in ``builders``.
"""

from datetime import date, datetime, timedelta

from tests.builders import (
    SUBMITTED_AT,
    WEEK_END,
    at,
    make_initiative,
    make_scan_line,
    make_master_data,
    option,
    make_reporting_row,
    make_sku,
    version,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)
RUN_DATE, MAY = at("2024-05-15"), at("2024-05-01")
BOTH_REPORTED = {"own_reported": True, "other_reported": True}


def week_end_at(week_offset: int) -> datetime:
    return WEEK_END + timedelta(weeks=week_offset)


def week_end_date(week_offset: int) -> date:
    return week_end_at(week_offset).date()


def span(store_id, value, start, end, **overrides) -> dict:
    """Build a store attribute version valid from ``start`` to ``end``, with an ID derived from its store and value."""
    return (
        version(
            store_id,
            value,
            version_id=f"{store_id}-{value}",
            valid_from=start,
            valid_to=end,
        )
        | overrides
    )


def make_case(
    *expected: tuple, **tables: list[dict]
) -> tuple[list[tuple], dict[str, list[dict]]]:
    return list(expected), tables


FEED_CASES = {
    "repeated_week_content": make_case(
        (1, WEEK_END, SUBMITTED_AT, 1, week_end_at(-1)),
        (2, week_end_at(-1), SUBMITTED_AT, 1, week_end_at(-2)),
        (2, WEEK_END, SUBMITTED_AT, 1, week_end_at(-2)),
        scan_matched=[
            *(
                make_scan_line(submitter=submitter, week_end=week_end_at(n))
                for submitter in (1, 3)
                for n in (-1, 0, 0)
            ),
            *(
                make_scan_line(submitter=4, submitted_at=submitted_at)
                for submitted_at in (SUBMITTED_AT, SUBMITTED_AT + DAY)
            ),
            make_scan_line(submitter=4, week_end=week_end_at(-1), active=False),
        ],
        scan_unmatched=[
            *(
                make_scan_line(None, 900, submitter=2, week_end=week_end_at(n))
                for n in (-2, -1, 0)
            ),
            make_scan_line("a", None, submitter=3),
        ],
    ),
    "feed_quality_profile": make_case(
        ("scan_matched", 1, 4, 3, 2, 0, 0, 2, 1, 1, 2, week_end_at(-1), WEEK_END),
        ("scan_unmatched", None, 1, 0, 0, 1, 1, 0, 0, 1, 1, None, None),
        scan_matched=[
            make_scan_line(None, None),
            make_scan_line(None, None),
            make_scan_line(active=False),
            make_scan_line("a", 11, week_end=week_end_at(-1)),
        ],
        scan_unmatched=[
            make_scan_line(
                submitter=None, week_end=None, submitted_at=None, active=None
            )
        ],
    ),
    "reconcile_deliveries": make_case(
        (1, WEEK_END, SUBMITTED_AT, 2, 0, 1, 2, "ok"),
        (1, WEEK_END, SUBMITTED_AT + ONE_MICROSECOND, 0, 1, 0, 0, "not_loaded"),
        (2, WEEK_END, SUBMITTED_AT, 1, 0, 2, 1, "loaded_twice"),
        (3, WEEK_END, SUBMITTED_AT, 1, 0, 2, 0, "retail_missing"),
        (4, WEEK_END, SUBMITTED_AT, 1, 0, 0, 1, "submitter_missing"),
        (5, WEEK_END, SUBMITTED_AT, 0, 0, 1, 0, "no_source"),
        scan_matched=[
            *(make_scan_line(submitter=n) for n in (1, 1, 2, 3, 4, None)),
            make_scan_line(submitter=5, active=False),
        ],
        scan_unmatched=[make_scan_line(submitted_at=SUBMITTED_AT + ONE_MICROSECOND)],
        submitter_reporting=[
            make_reporting_row(submitter=n) for n in (1, 2, 2, 3, 3, 5)
        ],
        retail_reporting=[make_reporting_row(submitter=n) for n in (1, 1, 2, 4)],
    ),
    "shared_store_weeks": make_case(
        ("a", week_end_date(0), 2, "9,10", True),
        ("friday", week_end_date(0), 2, "1,2", False),
        ("undated", week_end_date(0), 2, "1,2", False),
        scan_matched=[
            make_scan_line(submitter=10),
            make_scan_line("friday"),
            make_scan_line("alone"),
            make_scan_line("alone", submitter=None),
        ],
        scan_unmatched=[
            make_scan_line(submitter=9),
            make_scan_line("friday", submitter=2, week_end=WEEK_END - DAY),
            make_scan_line("alone", submitter=2, week_end=WEEK_END + DAY),
            *(
                make_scan_line("undated", submitter=n, submitted_at=None)
                for n in (1, 2)
            ),
        ],
    ),
    "resend_differences": make_case(
        (1, WEEK_END, SUBMITTED_AT + HOUR, SUBMITTED_AT, 2, 1, 1, 1, 1),
        (1, WEEK_END, SUBMITTED_AT + DAY, SUBMITTED_AT + HOUR, 0, 2, 1, 0, 1),
        scan_matched=[
            *(make_scan_line(store, 10, active=False) for store in "aab"),
            *(
                make_scan_line(*pair, submitted_at=SUBMITTED_AT + HOUR)
                for pair in (("a", 10), ("a", 11), ("c", 10), (None, 10))
            ),
            make_scan_line("a", 11, submitted_at=SUBMITTED_AT + DAY),
        ],
    ),
    "delivery_volume_outliers": make_case(
        (1, week_end_at(4), SUBMITTED_AT, 1, 6.0, "truncated"),
        (4, week_end_at(4), SUBMITTED_AT, 19, 6.0, "inflated"),
        scan_matched=[
            make_scan_line(submitter=submitter, week_end=week_end_at(n))
            for submitter, latest_count in ((1, 1), (2, 2), (3, 18), (4, 19))
            for n, count in enumerate((5, 7, 4, 30, latest_count))
            for _ in range(count)
        ],
    ),
    "unmatched_rate_trend": make_case(
        (1, week_end_date(-9), 1, 1, 0, 1.0, None),
        (1, week_end_date(-4), 4, 1, 1, 0.25, None),
        (1, week_end_date(0), 1, 0, 0, 0.0, 0.25),
        scan_matched=[
            make_scan_line(None),
            *[make_scan_line(week_end=week_end_at(-4) - DAY)] * 3,
        ],
        scan_unmatched=[
            make_scan_line(week_end=week_end_at(-9)),
            make_scan_line(None, week_end=week_end_at(-4)),
        ],
    ),
    "approx_heavy_materials": make_case(
        ("scan_matched", 10, 992, 1000),
        ("scan_matched", 11, 5, 1000),
        scan_matched=[
            make_scan_line("a", m)
            for m, count in ((10, 992), (11, 5), (12, 3), (None, 50))
            for _ in range(count)
        ],
        scan_unmatched=[make_scan_line(active=False)],
    ),
}

CATALOGUE_CASES = {
    "retail_load_funnel": make_case(
        ("scan_matched", 1, "withdrawn", 1),
        ("scan_matched", 1, "no_material", 1),
        ("scan_matched", 1, "unknown_material", 2),
        ("scan_matched", 1, "category_not_configured", 1),
        ("scan_matched", 1, "catalogued", 2),
        ("scan_unmatched", 1, "no_store", 1),
        ("scan_unmatched", None, "placeholder", 1),
        scan_matched=[
            make_scan_line("a", None, active=None),
            make_scan_line(None),
            *(make_scan_line("a", m) for m in (None, 11, 12, 13, 99)),
        ],
        scan_unmatched=[
            make_scan_line(None, None),
            make_scan_line("a", 900, submitter=None),
        ],
    ),
    "sku_conflicts": make_case(
        (10, 2, True, False, 3, 1),
        (13, 1, False, True, 0, 0),
        sku=make_master_data()["sku"] * 2,
        scan_matched=[
            make_scan_line(),
            make_scan_line(),
            make_scan_line("b", active=False),
            make_scan_line("a", 11),
        ],
        scan_unmatched=[make_scan_line(None)],
    ),
    "unknown_materials": make_case(
        (13, "unflagged", 1, 0, 0, None, None),
        (99, "unlisted", 3, 1, 2, SUBMITTED_AT, SUBMITTED_AT + DAY),
        scan_matched=[make_scan_line("a", m) for m in (10, 99, 99, 900, 912, None)],
        scan_unmatched=[
            make_scan_line(None, 13, submitter=None, submitted_at=None),
            make_scan_line("a", 99, submitter=2, submitted_at=SUBMITTED_AT + DAY),
        ],
    ),
    "placeholder_reliance": make_case(
        (1, "cat-0", 3, 2, 1, 1 / 3),
        (1, "cat-1", 1, 1, 1, 1.0),
        scan_matched=[make_scan_line("catalogue"), make_scan_line("both")],
        scan_unmatched=[
            make_scan_line("both", 901),
            make_scan_line("both", 902),
            make_scan_line("only", 900),
            make_scan_line(None, 900),
            make_scan_line("x", 912),
        ],
    ),
    "orphan_references": make_case(
        ("retail_reporting.category_id", 5, 1, 2, 1, 1),
        ("sku.category_id", 5, 0, 0, 0, 0),
        ("store_attribute.category_id", 1, 0, 0, 0, 0),
        ("store_attribute.type_id", 1, 0, 1, 0, 1),
        ("store_option.company_id", 0, 0, 0, 0, 0),
        ("store_option.initiative_id", 0, 0, 0, 0, 0),
        retail_reporting=[
            make_reporting_row(category_id=category)
            for category in ("cat-0", None, "CAT-0", "CAT-0", "cat-")
        ],
        store_attribute=[version("a", "S", type_id="cycle")],
        store_option=[option("a", active=None)],
    ),
}

SUBMITTER_CASES = {
    "submitter_timeliness": make_case(
        (1, "2024-M4", 4, 2, 1, 1.5, 4),
        submitter_reporting=[
            make_reporting_row(week_end=at(week_end), submitted_at=at(submitted_at))
            for week_end, submitted_at in (
                ("2024-04-06", "2024-04-05 23:00"),
                ("2024-04-13", "2024-04-16 23:59"),
                ("2024-04-13", "2024-04-30"),
                ("2024-04-20", "2024-04-20"),
                ("2024-04-20", "2024-04-20"),
                ("2024-04-30 23:59:59", "2024-05-04"),
                ("2025-01-04", "2025-01-05"),
            )
        ],
    ),
    "approx_lag_quantiles": make_case(
        (1, 9, 1.5, 100.0, 100.0),
        (2, 4, -2.0, -2.0, -2.0),
        (None, 13, 1.5, 7.0, 100.0),
        scan_matched=[
            make_scan_line(submitted_at=WEEK_END + lag * HOUR)
            for lag in [1.5] * 5 + [7] * 3 + [100]
        ],
        scan_unmatched=[
            *[make_scan_line(submitter=2, submitted_at=WEEK_END - 2 * HOUR)] * 4,
            make_scan_line(submitter=None),
        ],
    ),
    "missing_weeks": make_case(
        (1, week_end_date(-4), week_end_date(-3), 2, False),
        (1, week_end_date(0), week_end_date(1), 2, True),
        scan_matched=[
            make_scan_line(week_end=end)
            for end in (
                week_end_at(-5),
                week_end_at(-2) - DAY,
                week_end_at(-1),
                week_end_at(2),
            )
        ],
        scan_unmatched=[
            make_scan_line(submitter=2, week_end=week_end_at(1)),
            make_scan_line(submitter=3, week_end=week_end_at(3)),
        ],
    ),
    "submitter_flag_coverage": make_case(
        (1, "cat-0", 3, 1, 1, 0, 1, 1 / 3, 1.0),
        (2, "cat-0", 1, 0, 0, 1, 0, 1.0, 1 / 3),
        (1, "cat-1", 1, 0, 0, 0, 1, 0.0, None),
        retail_reporting=[
            make_reporting_row("a", own_reported=True),
            make_reporting_row("a", other_reported=True, submitted_at=None),
            make_reporting_row("b", own_reported=True, other_reported=None),
            make_reporting_row("c"),
            make_reporting_row("c", submitter=2, other_reported=True),
            make_reporting_row("c", category_id="cat-1"),
        ],
    ),
    "submitter_groups": make_case(
        (2, 2, 3, 3),
        (10, 2, 3, 3),
        (7, 2, 3, 3),
        (1, 1, 1, 0),
        scan_matched=[
            make_scan_line(store, submitter=n)
            for store, n in (("a", 2), ("a", 10), ("c", 7), (None, 1), (None, 2))
        ],
        scan_unmatched=[
            make_scan_line("b", submitter=10),
            make_scan_line("b", submitter=7),
            make_scan_line("a", active=False),
        ],
    ),
}

STORE_CASES = {
    "store_submitter_history": make_case(
        ("a", 1, 1, week_end_date(-9), date(2024, 4, 19), 2),
        ("a", 2, 2, week_end_date(-2), date(2024, 5, 3), 1),
        ("a", 3, 1, week_end_date(0), None, 1),
        scan_matched=[
            make_scan_line(submitter=submitter, week_end=week_end_at(n))
            for n, submitters in ((-9, [2, 1]), (-5, [1]), (-2, [1, 2, 2]), (0, [1]))
            for submitter in submitters
        ],
    ),
    "store_reporting_streaks": make_case(
        ("a", "cat-0", 5, 3, 2, week_end_date(-6), 1),
        ("b", "cat-0", 1, 1, 1, week_end_date(-1), 0),
        retail_reporting=[
            *(
                make_reporting_row(week_end=week_end_at(n), **BOTH_REPORTED)
                for n in (-6, -5, -3, -2, 1)
            ),
            *(
                make_reporting_row(week_end=week_end_at(n), own_reported=True)
                for n in (-4, 0)
            ),
            make_reporting_row(
                submitter=2, week_end=WEEK_END - DAY, other_reported=True
            ),
            make_reporting_row("b", week_end=week_end_at(-1), **BOTH_REPORTED),
        ],
    ),
    # The report covers weeks -69 through 1.
    "rolling_reporting_stores": make_case(
        ("cat-0", week_end_date(-69), 0, 0, 1, 2),
        *(("cat-0", week_end_date(n), 0, 0, 0, 1) for n in range(-68, -59)),
        *(("cat-0", week_end_date(n), 0, 0, 0, 0) for n in range(-59, 0)),
        ("cat-0", week_end_date(0), 1, 2, 2, 2),
        ("cat-0", week_end_date(1), 0, 1, 2, 2),
        retail_reporting=[
            make_reporting_row(store, week_end=week_end_at(n))
            for store, n in (("a", -81), ("b", -72), ("b", 0), ("c", 0), ("c", 1))
        ],
    ),
    "store_cohort_retention": make_case(
        (week_end_date(-1), 0, 2, 2, 1.0),
        (week_end_date(-1), 1, 2, 0, 0.0),
        (week_end_date(-1), 2, 2, 1, 0.5),
        scan_matched=[
            make_scan_line(store, week_end=week_end_at(n))
            for store, n in (("a", -1), ("b", -1), ("c", 2), (None, 0))
        ],
        scan_unmatched=[make_scan_line("a", submitter=None, week_end=week_end_at(1))],
    ),
    "category_coverage_rollup": make_case(
        ("2024-Q2", "category", "MAKER-1", "MAKER-1-C1", 2, 1, 0, 3),
        ("2024-Q2", "category", "MAKER-1", "MAKER-1-C5", 1, 0, 1, 1),
        ("2024-Q2", "company", "MAKER-1", None, 2, 1, 1, 3),
        ("2024-Q2", "total", None, None, 2, 1, 1, 3),
        retail_reporting=[
            make_reporting_row("a", category_id="cat-1", own_reported=True),
            make_reporting_row("a", category_id="cat-5", other_reported=True),
            *(
                make_reporting_row("b", category_id="cat-1", week_end=at(end))
                for end in ("2024-04-01", "2024-06-30 23:59:59")
            ),
            make_reporting_row("deleted category", category_id="cat-"),
        ],
    ),
    "similar_store_assortments": make_case(
        ("Z", "a", 20, 1.0),
        ("Z", "twice", 20, 0.5),
        ("a", "twice", 20, 0.5),
        ("over twice", "twice", 40, 40 / 41),
        scan_matched=[
            make_scan_line(store, material)
            for store, size in (
                ("a", 20),
                ("Z", 20),
                ("twice", 40),
                ("over twice", 41),
                ("few", 19),
                (None, 20),
            )
            for material in range(size)
        ],
    ),
}

PRODUCT_CASES = {
    "top_materials_by_reach": make_case(
        ("cat-0", True, 1, 12, 2, 4, 0.5),
        *(
            ("cat-0", True, material + 1, material, 1, 4, 0.25)
            for material in range(1, 10)
        ),
        ("cat-0", False, 1, 20, 2, 4, 0.5),
        sku=[
            *(make_sku(m, "cat-0", True) for m in range(13)),
            make_sku(20, "cat-0", False),
            make_sku(12, "cat-1", False),
        ],
        scan_matched=[
            *(make_scan_line("a", m) for m in range(1, 13)),
            make_scan_line("b", 12),
            make_scan_line("c", 20),
            make_scan_line("d", 20),
        ],
    ),
    "own_share_by_cycle": make_case(
        (1, "cat-0", "2024-M5", 3, 1, 1 / 3),
        scan_matched=[
            *(make_scan_line("a", m) for m in (10, 10, 11, 13)),
            make_scan_line("resent", 10),
            make_scan_line("resent", 11, submitted_at=SUBMITTED_AT + ONE_MICROSECOND),
            make_scan_line("resent", 12, submitted_at=SUBMITTED_AT + DAY, active=False),
        ],
    ),
    "distribution_voids": make_case(
        ("2024-Q2", 1, "d", 1, 3, 4),
        sku=[
            make_sku(1, None, True),
            make_sku(2, "cat-0", True),
            make_sku(3, "cat-0", False),
        ],
        scan_matched=[
            make_scan_line(store, m)
            for m, stores in ((1, "aabc"), (2, "ab"), (3, "bcd"))
            for store in stores
        ],
    ),
    "frequent_material_sets": make_case(
        (1, 2, None, 2, 0.01, 1.0),
        (1, 3, None, 2, 0.01, 1.0),
        (2, 3, None, 2, 0.01, 100.0),
        (1, 2, 3, 2, 0.01, 100.0),
        scan_matched=[
            make_scan_line(str(n), m)
            for m, store_count in ((1, 200), (2, 2), (3, 2), (4, 1))
            for n in range(store_count)
        ],
    ),
    "approx_store_reach": make_case(
        (10, "2024-Q1", 2),
        (10, "2024-Q2", 2),
        (10, None, 3),
        scan_matched=[
            *(
                make_scan_line(store, week_end=at("2024-03-31 23:59:59"))
                for store in "ab"
            ),
            *(make_scan_line(store) for store in ("b", "c", "c", None)),
            make_scan_line("beyond the calendar", week_end=at("2025-01-01")),
        ],
    ),
}

HISTORY_CASES = {
    "unrefreshed_statuses": make_case(
        ("v-a", "a", "cat-5", "S", "category_not_configured"),
        ("v-b", "b", "cat-0", "T", "no_submission_since_cutoff"),
        ("v-c", "c", "cat-0", "O", "no_rule_applies"),
        store_attribute=[
            version("a", "S", category_id="cat-5"),
            version("b", "T", valid_to=RUN_DATE),
            version("c", "O"),
            version("refreshed", "O"),
            version("ended", "S", valid_to=RUN_DATE - ONE_MICROSECOND),
        ],
        retail_reporting=[
            make_reporting_row("a", category_id="cat-5"),
            make_reporting_row("b", submitted_at=at("2023-01-01") - ONE_MICROSECOND),
            make_reporting_row("c", submitted_at=MAY - ONE_MICROSECOND),
            make_reporting_row("refreshed", submitted_at=at("2023-01-01")),
        ],
        store_option=[option("c")],
    ),
    "store_attributes_as_of": make_case(
        ("a", "cat-0", "T", "", None, 4),
        ("b", "cat-0", None, None, None, 2),
        store_attribute=[
            span("a", "Z", at("2024-01-01"), at("2024-03-31")),
            *(span("a", value, at("2024-03-31"), MAY) for value in "OT"),
            span("a", "", at("2024-01-01"), MAY, type_id="format"),
            span(
                "a", "late", at("2024-03-31") + ONE_MICROSECOND, MAY, type_id="remark"
            ),
            version("b", "S"),
            span("b", None, at("2024-01-01"), MAY),
            version("no end", "S", valid_to=None),
        ],
    ),
    "reporting_with_status": make_case(
        *[
            (1, "a", WEEK_END, SUBMITTED_AT, "cat-0", "a-S", "S"),
            (1, "a", WEEK_END, SUBMITTED_AT, "cat-0", "a-O", "O"),
        ]
        * 2,
        (1, "a", WEEK_END, SUBMITTED_AT + ONE_MICROSECOND, "cat-0", None, None),
        (1, None, WEEK_END, SUBMITTED_AT, "cat-0", None, None),
        retail_reporting=[
            make_reporting_row(),
            make_reporting_row(),
            make_reporting_row(submitted_at=SUBMITTED_AT + ONE_MICROSECOND),
            make_reporting_row(None),
        ],
        store_attribute=[
            span("a", "S", MAY, SUBMITTED_AT),
            span("a", "O", SUBMITTED_AT, SUBMITTED_AT),
            span("a", "T", MAY, None),
            version(None, "S"),
        ],
    ),
    "status_history_faults": make_case(
        ("a-O", "overlap", "a", "cat-0"),
        ("a-T", "overlap", "a", "cat-0"),
        ("a-C", "gap_before", "a", "cat-0"),
        ("a-s", "inverted", "a", "cat-0"),
        ("a-s", "bad_value", "a", "cat-0"),
        ("v-None", "incomplete", None, "cat-0"),
        store_attribute=[
            span("a", "S", week_end_at(-4), week_end_at(-3) - SECOND),
            span("a", "O", week_end_at(-3), week_end_at(-2)),
            span("a", "T", week_end_at(-2), week_end_at(-1) - SECOND - ONE_MICROSECOND),
            span("a", "C", week_end_at(-1), WEEK_END),
            span("a", "s", WEEK_END, week_end_at(-4)),
            version(None, "S"),
        ],
    ),
    "status_counts_by_cycle": make_case(
        (at("2024-04-01"), "cat-0", "S", 3, 1.0),
        (MAY, "cat-0", "S", 1, 0.5),
        (MAY, "cat-0", None, 1, 0.5),
        store_attribute=[
            *(
                span(store, "S", at("2024-04-01"), end)
                for store, end in (("a", MAY), ("b", MAY), ("c", MAY - ONE_MICROSECOND))
            ),
            span("b", None, MAY, at("2024-12-31")),
        ],
    ),
    "status_transitions": make_case(
        ("cat-0", "S", "O", 2, 7.5, 2 / 3),
        ("cat-0", "S", "T", 1, 0.0, 1 / 3),
        store_attribute=[
            version("a", "S", valid_from=week_end_at(-2)),
            *(
                span("a", value, week_end_at(n), week_end_at(9))
                for value, n in (("S", -1), ("x", -1), ("O", 0))
            ),
            *(
                span("b", value, start, week_end_at(9))
                for value, start in (("S", WEEK_END - ONE_MICROSECOND), ("O", WEEK_END))
            ),
            *(span("tied", value, WEEK_END, WEEK_END) for value in "TS"),
        ],
    ),
}

INCENTIVE_CASES = {
    "ineffective_enrolments": make_case(
        ("a", "co-0", 3, "option_not_in_effect,option_not_valid"),
        ("b", "co-0", 1, "wrong_company"),
        ("c", "co-0", 1, "initiative_not_running"),
        ("d", "co-9", 1, "no_category_configured"),
        initiative=[
            make_initiative("in-0", "co-0"),
            make_initiative("over", "co-0", end_at=RUN_DATE - ONE_MICROSECOND),
            make_initiative("in-9", "co-9"),
        ],
        store_option=[
            *(
                option("a", **overrides)
                for overrides in (
                    {"option_status": "Valid "},
                    {"valid_to": None},
                    {"valid_to": MAY},
                )
            ),
            option("b", company_id="co-1"),
            option("c", initiative_id="over"),
            option("d", initiative_id="in-9", company_id="co-9"),
            *(
                option("cleared", option_status=status, valid_to=RUN_DATE)
                for status in ("Void", "Valid")
            ),
        ],
    ),
    # The report covers the 501 days ending on the run date.
    "daily_opted_in_stores": make_case(
        ("co-0", date(2023, 1, 1), 1, 0, 1),
        ("co-0", date(2023, 1, 2), 1, 1, 1),
        *(("co-0", date(2023, 1, 1) + n * DAY, 1, 0, 0) for n in range(2, 501)),
        store_option=[
            option("gone", valid_to=at("2023-01-01") - ONE_MICROSECOND),
            *[option("leaves", valid_to=at("2023-01-01"))] * 2,
            option("joins", valid_from=at("2023-01-01") + ONE_MICROSECOND),
            option("between midnights", valid_from=MAY + HOUR, valid_to=MAY + 2 * HOUR),
        ],
    ),
    "opted_in_silent_stores": make_case(
        ("lapsed", "cat-0", "lapsed", RUN_DATE - 28 * DAY - ONE_MICROSECOND, 29),
        ("never", "cat-0", "never", None, None),
        store_option=[option(store) for store in ("lapsed", "never", "just in time")],
        retail_reporting=[
            make_reporting_row(
                "lapsed", submitted_at=RUN_DATE - 28 * DAY - ONE_MICROSECOND
            ),
            make_reporting_row("just in time", submitted_at=RUN_DATE - 28 * DAY),
            make_reporting_row("never", submitted_at=RUN_DATE + ONE_MICROSECOND),
        ],
    ),
    "quarterly_reporting_compliance": make_case(
        ("2024-Q1", "a", "cat-0", 1, 0, 0, 0.0),
        ("2024-Q2", "a", "cat-0", 5, 2, 1, 0.2),
        store_option=[
            option("a", valid_from=week_end_at(-5)),
            option("a", valid_from=week_end_at(-2)),
        ],
        retail_reporting=[
            make_reporting_row(own_reported=True),
            make_reporting_row(other_reported=True, week_end=WEEK_END - DAY),
            make_reporting_row(week_end=week_end_at(-1)),
            *(
                make_reporting_row(week_end=week_end_at(n), **BOTH_REPORTED)
                for n in (-6, 1)
            ),
        ],
    ),
}

TREND_CASES = {
    "impute_store_weeks": make_case(
        ("a", week_end_date(-3), 1.0, False, 0),
        ("a", week_end_date(-2), 4 / 3, True, 2),
        ("a", week_end_date(-1), 5 / 3, True, 2),
        ("a", week_end_date(0), 2.0, False, 0),
        ("b", week_end_date(1), 1.0, False, 0),
        scan_matched=[
            *(
                make_scan_line("a", m, week_end=week_end_at(n))
                for m, n in ((10, -3), (10, -3), (None, -2), (10, 0), (10, 2))
            ),
            make_scan_line("a", 900, submitter=None, week_end=WEEK_END - DAY),
            make_scan_line("b", week_end=week_end_at(1)),
        ],
    ),
    "same_store_growth": make_case(
        (week_end_date(0), "cat-0", True, 3, 2, 1, 2.0),
        (week_end_date(0), "cat-0", False, 3, 0, 1, 0.0),
        (week_end_date(0), "cat-5", False, 3, 1, 0, None),
        scan_matched=[
            *(
                make_scan_line(*sale)
                for sale in (
                    ("a", 10),
                    ("a", 10),
                    ("b", 10),
                    ("b", 12),
                    ("c", 99),
                    ("new", 10),
                )
            ),
            *(
                make_scan_line(*sale, week_end=week_end_at(-52))
                for sale in (("a", 10), ("b", 11), ("c", 99), ("closed", 10))
            ),
            make_scan_line("new", week_end=week_end_at(-51)),
        ],
    ),
    "opt_in_effect": make_case(
        ("cat-0", week_end_date(-8), 1, 2, 2.0, -0.5, 2.5),
        store_option=[
            option(store, valid_from=week_end_at(n))
            for store, n in (
                ("joins", -8),
                ("joins", -1),
                ("too new", -8),
                ("joins soon", 0),
                ("joins later", 1),
            )
        ],
        retail_reporting=[
            *(
                make_reporting_row(store, week_end=week_end_at(-16))
                for store in ("joins", "joins soon", "joins later")
            ),
            *(
                make_reporting_row("joins", week_end=week_end_at(n), **BOTH_REPORTED)
                for n in (-17, -8, -7, 0, 1)
            ),
            make_reporting_row("never", week_end=week_end_at(-16), **BOTH_REPORTED),
            make_reporting_row("too new", week_end=week_end_at(-15), **BOTH_REPORTED),
        ],
    ),
}

CASES = FEED_CASES | CATALOGUE_CASES | SUBMITTER_CASES | STORE_CASES | PRODUCT_CASES
CASES |= HISTORY_CASES | INCENTIVE_CASES | TREND_CASES
