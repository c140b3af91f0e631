"""Streaming feed monitors: daily volume, resends of unmatched deliveries, and store inactivity."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, isnotnull, lead, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.audit import AuditContext
from tillroll.functions.logic import is_active_and_not_null, is_true
from tillroll.functions.time import (
    SECONDS_PER_DAY,
    cast_to_date,
    timestamp_lit,
    start_of_day,
    seconds_between,
    shift_timestamp,
)
from tillroll.operators.joins import anti_join, join_followed_within
from tillroll.sources.schemas import INTEGER, STORE_DELIVERY_KEY, TEXT, TIME, columns
from tillroll.sources.stored import BY_WEEK, Partitioning, StoredTable
from tillroll.sources.tables import Tables
from tillroll.streaming.runner import Stream, append_batch
from tillroll.vocabulary import (
    FEEDS,
    MATCHED,
    STORE_DELIVERY_KEY_COLUMNS,
    STORE_WEEK_KEY,
    UNMATCHED,
)

DAILY_VOLUME = columns(
    submitter=INTEGER,
    window_start=TIME,
    line_count=INTEGER,
    active_lines=INTEGER,
    backlog_lines=INTEGER,
    latest_week_end=TIME,
)
BY_VOLUME_MONTH = Partitioning(
    "volume_month", "trunc(CAST(window_start AS DATE), 'MONTH')"
)
RESEND_PAIR = columns(
    submitter=INTEGER,
    store_id=TEXT,
    week_end=TIME,
    unmatched_at=TIME,
    resent_at=TIME,
    wait_seconds=INTEGER,
)
# An interval in which no gap between a store's submissions exceeds the inactivity threshold.
ACTIVE_INTERVAL = columns(store_id=TEXT, active_from=TIME, silent_from=TIME)
MAX_SILENT_DAYS = 21


def stream_daily_volume(
    tables: Tables, target: StoredTable, stream: Stream, backlog_hours: int = 168
) -> StreamingQuery:
    """Write matched line counts per submitter and day to a ``DAILY_VOLUME`` table. Read it with ``daily_volume``."""

    def transform(lines: DataFrame) -> DataFrame:
        is_backlog = col("submitted_at") > shift_timestamp(
            "week_end", backlog_hours, "HOUR"
        )
        indicators = (
            is_true(condition).cast("long")
            for condition in (lit(True), col("active"), is_backlog)
        )
        valid_df = lines.where(isnotnull("submitted_at"))
        return valid_df.select(
            "submitter", start_of_day("submitted_at"), *indicators, "week_end"
        ).toDF(*DAILY_VOLUME.names)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        stream.accumulate(target, daily_volume(lines), batch_id, daily_volume)

    return stream.follow(tables, [MATCHED], transform, write_batch)


def daily_volume(counts: DataFrame) -> DataFrame:
    """Aggregate ``DAILY_VOLUME`` rows to one row per submitter and day."""
    sums = (
        F.sum(name).alias(name)
        for name in ("line_count", "active_lines", "backlog_lines")
    )
    return counts.groupBy("submitter", "window_start").agg(
        *sums, F.max("latest_week_end").alias("latest_week_end")
    )


def stream_pair_feeds(
    tables: Tables, target: StoredTable, stream: Stream, max_wait_days: int = 14
) -> StreamingQuery:
    """Write a ``RESEND_PAIR`` row for each pair of an unmatched store delivery and a later matched resend.

    Either side can arrive first, with unbounded delay, so a stream-stream join could never evict state. Previously
    seen store deliveries are kept in a Parquet state table instead. Each batch reads only the affected weeks of
    that table, and of the target if it is partitioned by week.
    """
    state_table = stream.memory(
        tables.spark, columns(STORE_DELIVERY_KEY, feed=TEXT), BY_WEEK
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        commit = append_batch(state_table, lines.distinct())
        new_df = state_table.written(commit)
        seen_df = state_table.read(commit.written)
        pairs = _match_resends(new_df, seen_df, max_wait_days).unionByName(
            _match_resends(seen_df, new_df, max_wait_days)
        )
        append_batch(
            target,
            anti_join(
                pairs.distinct(),
                target.read_near(new_df),
                RESEND_PAIR.names,
                hot_keys=False,
            ),
        )

    def transform(lines: DataFrame) -> DataFrame:
        return lines.where(is_active_and_not_null(*STORE_DELIVERY_KEY_COLUMNS)).select(
            *STORE_DELIVERY_KEY_COLUMNS, "feed"
        )

    return stream.follow(tables, FEEDS, transform, write_batch)


def _match_resends(
    earlier_df: DataFrame, later_df: DataFrame, max_wait_days: int
) -> DataFrame:
    """Join unmatched store deliveries in ``earlier_df`` to their matched resends in ``later_df``."""

    def select_feed(
        deliveries: DataFrame, feed: str, timestamp_alias: str
    ) -> DataFrame:
        return deliveries.where(col("feed") == feed).select(
            *STORE_WEEK_KEY, col("submitted_at").alias(timestamp_alias)
        )

    unmatched = select_feed(earlier_df, UNMATCHED, "unmatched_at")
    resent = select_feed(later_df, MATCHED, "resent_at")
    pairs = join_followed_within(
        unmatched, resent, STORE_WEEK_KEY, "unmatched_at", "resent_at", max_wait_days
    )
    return pairs.withColumn(
        "wait_seconds", seconds_between("resent_at", "unmatched_at")
    )


def stream_store_silences(
    tables: Tables, target: StoredTable, stream: Stream, max_days: int = MAX_SILENT_DAYS
) -> StreamingQuery:
    """Incrementally update an ``ACTIVE_INTERVAL`` table. Read it with ``silence_alerts``.

    Stored intervals are independent of the current time, so a future-dated line counts once its timestamp is reached.
    """

    def transform(lines: DataFrame) -> DataFrame:
        return lines.where(is_active_and_not_null("store_id", "submitted_at")).select(
            "store_id", "submitted_at"
        )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        # Only each day's first and last lines matter, which limits a store's window partition to one row per day.
        bounds = F.min("submitted_at").alias("active_from"), F.max(
            "submitted_at"
        ).alias("silent_from")
        daily_intervals = lines.groupBy("store_id", cast_to_date("submitted_at")).agg(
            *bounds
        )
        merge_intervals = partial(_merge_active_intervals, max_days=max_days)
        stream.accumulate(
            target, merge_intervals(daily_intervals), batch_id, merge_intervals
        )

    return stream.follow(tables, [MATCHED], transform, write_batch)


def silence_alerts(
    stretches: DataFrame, clock: datetime | None = None, max_days: int = MAX_SILENT_DAYS
) -> DataFrame:
    """Return inactivity gaps longer than ``max_days`` as of ``clock`` (default: now).

    ``max_days`` must be at least the threshold used by the stream. A gap with a null ``resumed_at`` is ongoing and
    is reported once it exceeds the threshold, whether or not new lines arrive.
    """
    now = timestamp_lit(clock or AuditContext.of(stretches.sparkSession).at)
    resumed_at = lead("active_from").over(
        Window.partitionBy("store_id").orderBy("active_from")
    )
    gap_end = coalesce("resumed_at", now)
    return (
        _merge_active_intervals(stretches, max_days)
        .where(col("active_from") <= now)
        .select("store_id", "silent_from", resumed_at.alias("resumed_at"))
        .where(gap_end > shift_timestamp("silent_from", max_days, "DAY"))
        .withColumn(
            "silent_days",
            floor(seconds_between(gap_end, "silent_from") / SECONDS_PER_DAY),
        )
    )


def _merge_active_intervals(stretches: DataFrame, max_days: int) -> DataFrame:
    """Merge each store's active intervals that are at most ``max_days`` apart."""
    store_window = Window.partitionBy("store_id").orderBy("active_from")
    previous_end = F.max("silent_from").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "resumes",
            col("active_from") > shift_timestamp(previous_end, max_days, "DAY"),
        )
        .withColumn("stretch", count_if("resumes").over(store_window))
        .groupBy("store_id", "stretch")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("silent_from").alias("silent_from"),
        )
        .drop("stretch")
    )
