from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import current_user, lit, localtimestamp

from tests.builders import at
from tillroll.functions import numbers, text, time
from tillroll.functions.audit import AuditContext
from tillroll.functions.time import timestamp_lit
from tillroll.vocabulary import OPEN_END

DST_GAP_TIMESTAMP = at("2024-03-10 02:30:00.75")


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_time_arithmetic_ignores_daylight_saving(evaluate):
    dst_gap = timestamp_lit(DST_GAP_TIMESTAMP)
    assert evaluate(
        time.format_timestamp(dst_gap),
        time.from_seconds(time.to_seconds(dst_gap)),
        time.shift_timestamp(dst_gap, -1, "DAY"),
        time.hours_between(
            timestamp_lit(date(2024, 3, 11)), time.start_of_day(dst_gap)
        ),
    ) == [
        "2024-03-10 02:30:00",
        at("2024-03-10 02:30"),
        at("2024-03-09 02:30:00.75"),
        24.0,
    ]


def test_seconds_conversion_supports_full_datetime_range(evaluate):
    timestamps = [datetime.min, at("1969-12-31 23:59:59.5"), OPEN_END]
    truncated = [
        time.format_timestamp(time.from_seconds(time.to_seconds(timestamp_lit(ts))))
        for ts in timestamps
    ]
    assert evaluate(*truncated) == [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]


def test_sales_week_is_the_saturday_on_or_after(evaluate):
    week_ends = ["2024-05-03", "2024-05-04", "2024-05-04 23:59:59", "2024-05-05"]
    weeks = evaluate(
        *(time.sales_week(timestamp_lit(at(week_end))) for week_end in week_ends)
    )
    assert weeks == [date(2024, 5, 4)] * 3 + [date(2024, 5, 11)]


def test_sales_week_lit_rejects_non_saturday():
    with pytest.raises(ValueError, match="2024-05-10 is a Friday"):
        time.sales_week_lit(date(2024, 5, 10))


def test_ceil_to_date_rounds_up_after_midnight(evaluate):
    timestamps = [at("2024-05-04"), at("2024-05-04 00:00:00.000001")]
    assert evaluate(*(time.ceil_to_date(timestamp_lit(ts)) for ts in timestamps)) == [
        date(2024, 5, 4),
        date(2024, 5, 5),
    ]


def test_dates_between_returns_null_for_reversed_range(evaluate):
    start = lit(date(2024, 3, 2))
    end = lit(date(2024, 3, 20))
    assert evaluate(
        time.dates_between(start, end, 7), time.dates_between(end, start)
    ) == [
        [date(2024, 3, 2), date(2024, 3, 9), date(2024, 3, 16)],
        None,
    ]


def test_parse_timestamp_accepts_only_iso_format_without_timezone(evaluate):
    valid = {
        "2023-10-02": at("2023-10-02"),
        "2023-07-16T06:30:00.250": at("2023-07-16 06:30:00.25"),
    }
    invalid = dict.fromkeys(["", "2023", "2023-02-30", "2023-01-01T00:00:00Z", "today"])
    cases = valid | invalid
    assert evaluate(*(text.parse_timestamp(lit(value)) for value in cases)) == list(
        cases.values()
    )


def test_derive_guid_distinguishes_null_positions(evaluate):
    a, null = lit("a"), lit(None)
    guid, repeated, swapped = evaluate(
        *(text.derive_guid(*args) for args in [(a, null), (a, null), (null, a)])
    )
    assert guid == repeated != swapped
    assert [len(part) for part in guid.split("-")] == [8, 4, 4, 4, 12]


def test_median_and_threshold_are_exact(evaluate):
    meets_threshold = numbers.ratio_at_least(Fraction(7, 100), lit(7), lit(100))
    medians = [
        numbers.array_median(lit(values)) for values in ([5], [9, 1, 4], [9, 1, 4, 3])
    ]
    assert evaluate(meets_threshold, *medians) == [True, 5.0, 4.0, 3.5]


def test_audit_context_defaults_to_session_user_and_time(spark, evaluate):
    user, now = evaluate(current_user(), localtimestamp())
    assert AuditContext.of(spark).user == user
    assert abs(AuditContext.of(spark, "someone").at - now) < timedelta(minutes=1)
    assert AuditContext.of(spark, clock=OPEN_END) == AuditContext(user, OPEN_END)
