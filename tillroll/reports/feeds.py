"""Data quality reports for the incoming feeds. ``lines`` is the union of both feeds, with a ``feed`` column."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    unix_date,
    when,
)

from tillroll.functions.logic import is_active_and_not_null, all_not_null, total
from tillroll.functions.numbers import array_median, ratio_at_least, set_checksum
from tillroll.functions.time import sales_week
from tillroll.operators.joins import prepare_lookup
from tillroll.operators.ordered import OrderedGroups
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import (
    DELIVERY_KEY,
    MATCHED,
    STORE_DELIVERY_KEY_COLUMNS,
    STORE_WEEK_KEY,
    UNMATCHED,
)


def feed_quality_profile(lines: DataFrame) -> DataFrame:
    """Profile row counts, soft deletes, nulls and duplicates per feed and submitter."""
    distinct_lines = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    return distinct_lines.groupBy("feed", "submitter").agg(
        total("copies").alias("line_count"),
        total("copies", col("active")).alias("active_lines"),
        total("copies", isnull("store_id")).alias("null_stores"),
        total("copies", isnull("week_end")).alias("null_week_ends"),
        total("copies", isnull("submitted_at")).alias("null_submitted"),
        total("copies", isnull("material_id")).alias("null_materials"),
        total(col("copies") - 1).alias("repeated_lines"),
        count_distinct("store_id").alias("stores"),
        count_distinct("material_id").alias("materials"),
        F.min("week_end").alias("first_week_end"),
        F.max("week_end").alias("last_week_end"),
    )


def reconcile_deliveries(
    lines: DataFrame, submitter_rows: DataFrame, retail_rows: DataFrame
) -> DataFrame:
    """Reconcile each delivery's row counts across the feeds and both targets, using one aggregation and no join."""
    count_columns = {
        MATCHED: "matched_lines",
        UNMATCHED: "unmatched_lines",
        "submitter_reporting": "submitter_rows",
        "retail_reporting": "retail_rows",
    }

    def tag_with_source(df: DataFrame, source: Column) -> DataFrame:
        return df.where(is_active_and_not_null(*DELIVERY_KEY)).select(
            *DELIVERY_KEY, source.alias("source")
        )

    finding = (
        when(expr("matched_lines + unmatched_lines = 0"), "no_source")
        .when(expr("submitter_rows + retail_rows = 0"), "not_loaded")
        .when(col("submitter_rows") == 0, "submitter_missing")
        .when(col("retail_rows") == 0, "retail_missing")
        .when(col("submitter_rows") > 1, "loaded_twice")
        .otherwise("ok")
    )
    return (
        tag_with_source(lines, col("feed"))
        .unionByName(tag_with_source(submitter_rows, lit("submitter_reporting")))
        .unionByName(tag_with_source(retail_rows, lit("retail_reporting")))
        .groupBy(*DELIVERY_KEY)
        .agg(
            *(
                count_if(col("source") == source).alias(name)
                for source, name in count_columns.items()
            )
        )
        .withColumn("finding", finding)
    )


def shared_store_weeks(lines: DataFrame) -> DataFrame:
    """Find store weeks with multiple submitters. Submissions at the ``same_instant`` set each other's flags.

    A cheap first pass prefilters to those weeks, so submitter lists are collected only for that small subset.
    """
    store_week_key = ["store_id", "week_date"]
    timestamp_columns = ["week_end", "submitted_at"]
    valid_lines = lines.where(is_active_and_not_null(*STORE_WEEK_KEY)).withColumn(
        "week_date", sales_week()
    )
    has_multiple_submitters = (F.min("submitter") < F.max("submitter")).alias("several")
    shared_weeks = prepare_lookup(
        valid_lines.groupBy(*store_week_key)
        .agg(has_multiple_submitters)
        .where("several")
    )
    return (
        valid_lines.join(shared_weeks, store_week_key, "left_semi")
        .withColumn("sender", col("submitter"))
        .groupingSets(
            [[*store_week_key, "sender"], [*store_week_key, *timestamp_columns]],
            *store_week_key,
            "sender",
            *timestamp_columns,
        )
        .agg(has_multiple_submitters)
        .groupBy(*store_week_key)
        .agg(
            F.count("sender").alias("submitters"),
            array_join(sort_array(collect_list("sender")), ",").alias("submitter_ids"),
            bool_or(col("several") & all_not_null("submitted_at")).alias(
                "same_instant"
            ),
        )
    )


def repeated_week_content(lines: DataFrame) -> DataFrame:
    """Find deliveries whose stores and materials exactly duplicate the submitter's delivery for an earlier week.

    This suggests a stale file resent under a new date. Deliveries are compared by a 128-bit checksum of their
    distinct ``listings`` across both feeds, with a null (unrecognised) store or material treated as its own value.
    Very small deliveries can match by chance; use the ``listings`` count to spot false positives.
    """
    content_key = ["submitter", "listings", "checksum"]
    deliveries = checkpoint_reliably(
        lines.where(is_active_and_not_null(*DELIVERY_KEY))
        .select(*STORE_DELIVERY_KEY_COLUMNS, "material_id")
        .distinct()
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("listings"),
            set_checksum("store_id", "material_id").alias("checksum"),
        )
    )
    originals = deliveries.groupBy(*content_key).agg(
        F.min("week_end").alias("original_week_end")
    )
    duplicates = deliveries.join(prepare_lookup(originals), content_key).where(
        "week_end > original_week_end"
    )
    return duplicates.select(*DELIVERY_KEY, "listings", "original_week_end")


def resend_differences(matched: DataFrame) -> DataFrame:
    """Count each resend's additions and removals against the previous delivery, including soft-deleted lines.

    Resends are identified first, so only the lines of resent weeks are shuffled.
    """
    lines = matched.where(all_not_null(*STORE_DELIVERY_KEY_COLUMNS, "material_id"))
    deliveries = OrderedGroups.of(
        lines.select(*DELIVERY_KEY).distinct(),
        ["submitter", "week_end"],
        ["submitted_at"],
    )
    resends = deliveries.max_before(
        "previous_submitted_at", "submitted_at"
    ).rows.dropna()
    resend_lookup = prepare_lookup(
        resends.withColumn(
            "sent_at", explode(array("submitted_at", "previous_submitted_at"))
        )
    )

    resend_key = [*DELIVERY_KEY, "previous_submitted_at"]
    is_current = col("sent_at") == col("submitted_at")
    in_current = col("now")
    in_previous = col("before")
    return (
        lines.withColumnRenamed("submitted_at", "sent_at")
        .join(resend_lookup, ["submitter", "week_end", "sent_at"])
        .groupBy(*resend_key, "store_id", "material_id")
        .agg(bool_or(is_current).alias("now"), bool_or(~is_current).alias("before"))
        .groupBy(*resend_key, "store_id")
        .agg(
            count_if(~in_previous).alias("pairs_added"),
            count_if(~in_current).alias("pairs_dropped"),
            count_if(in_current & in_previous).alias("pairs_kept"),
        )
        .groupBy(*resend_key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pairs_added", "pairs_dropped", "pairs_kept")
            ),
            count_if(expr("pairs_dropped + pairs_kept = 0")).alias("stores_added"),
            count_if(expr("pairs_added + pairs_kept = 0")).alias("stores_dropped"),
        )
    )


def delivery_volume_outliers(
    lines: DataFrame, window_size: int = 8, min_periods: int = 4, factor: int = 3
) -> DataFrame:
    """Find deliveries more than ``factor`` times smaller or larger than the submitter's trailing median."""
    volumes = (
        lines.where(is_active_and_not_null(*DELIVERY_KEY))
        .groupBy(*DELIVERY_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    history = OrderedGroups.of(volumes, ["submitter"], ["submitted_at", "week_end"])
    count = col("line_count")
    median = col("usual_lines")
    return (
        history.trailing("recent", "line_count", window_size)
        .rows.where(size("recent") >= min_periods)
        .select(
            *DELIVERY_KEY, "line_count", array_median("recent").alias("usual_lines")
        )
        .withColumn(
            "finding",
            when(count * factor < median, "truncated").when(
                count > median * factor, "inflated"
            ),
        )
        .where(all_not_null("finding"))
    )


def unmatched_rate_trend(lines: DataFrame, prior_weeks: int = 4) -> DataFrame:
    """Compute each submitter's weekly rate of unmatched lines and the rate over the preceding weeks."""
    is_unmatched = col("feed") == UNMATCHED
    prior_window = (
        Window.partitionBy("submitter")
        .orderBy(unix_date("week_date"))
        .rangeBetween(-7 * prior_weeks, -7)
    )
    return (
        lines.where(is_active_and_not_null("submitter", "week_end"))
        .groupBy("submitter", sales_week().alias("week_date"))
        .agg(
            F.count("*").alias("line_count"),
            count_if(is_unmatched).alias("unmatched_lines"),
            count_if(is_unmatched & isnull("store_id")).alias("no_store_lines"),
        )
        .withColumn("unmatched_rate", col("unmatched_lines") / col("line_count"))
        .withColumn(
            "prior_rate",
            F.sum("unmatched_lines").over(prior_window)
            / F.sum("line_count").over(prior_window),
        )
    )


def heavy_materials(
    lines: DataFrame, min_share: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Find heavy hitters: materials that account for at least ``min_share`` of a feed's lines.

    Map-side aggregation reduces each task's lines to one count per material before the shuffle. This is as
    cheap as a sketch and gives exact counts.
    """
    counts = checkpoint_reliably(
        lines.where(is_active_and_not_null("material_id"))
        .groupBy("feed", "material_id")
        .agg(F.count("*").alias("approx_lines"))
    )
    feed_totals = counts.groupBy("feed").agg(F.sum("approx_lines").alias("feed_lines"))
    is_heavy_hitter = ratio_at_least(min_share, "approx_lines", "feed_lines")
    return counts.join(broadcast(feed_totals), "feed").where(is_heavy_hitter)
