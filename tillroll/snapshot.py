"""Default dates and user for the named queries, fixed so that results are reproducible.

Scheduled jobs do not use these: they take their own run date, user and clock.
"""

from datetime import date, datetime

USER = "etl"
CLOCK = datetime(2024, 5, 15, 12)
RUN_DATE = CLOCK.date()

# Date range of the feeds. Weeks are identified by their Saturday, and the last week is not due yet.
FIRST_DAY = date(2023, 1, 1)
FIRST_WEEK = date(2023, 1, 7)
LAST_WEEK = date(2024, 5, 11)
LAST_DUE_WEEK = date(2024, 5, 4)

# Date range to map to the fiscal calendar, and fiscal period boundaries around the run date.
CALENDAR_FIRST_DAY = date(2022, 1, 1)
CALENDAR_LAST_DAY = date(2026, 12, 31)
YEAR_START = date(2023, 12, 31)
QUARTER_START = date(2024, 3, 31)
NEXT_CYCLE_START = date(2024, 5, 26)

# High-water mark of the incremental load, training data cutoff, and refresh dates to replay.
LAST_LOAD = datetime(2024, 5, 12)
LAST_TRAINING_WEEK = date(2024, 3, 2)
PAST_RUN_DATES = (
    date(2023, 10, 1),
    date(2023, 12, 31),
    date(2024, 2, 14),
    date(2024, 3, 31),
    date(2024, 5, 15),
    date(2024, 5, 16),
)

# Refresh dates whose changes are published one run at a time. The last date is beyond the fiscal calendar.
COMING_RUN_DATES = (RUN_DATE, NEXT_CYCLE_START, date(2024, 6, 30), date(2026, 6, 1))
