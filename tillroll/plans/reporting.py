"""Transform scan lines into rows for the two reporting target tables.

``lines`` always refers to the union of both feeds, including the ``feed`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    when,
)

from tillroll.functions.logic import (
    is_active_and_not_null,
    any_true,
    is_true,
    all_not_null,
)
from tillroll.functions.time import sales_week
from tillroll.operators.joins import anti_join, prepare_lookup
from tillroll.operators.lookups import Lookup
from tillroll.operators.spreading import repartition_for_size
from tillroll.plans.catalogue import prepare_material_lookup
from tillroll.vocabulary import (
    DELIVERY_KEY,
    FLAG_COLUMNS,
    MATCHED,
    REPORTING_KEY,
    STORE_CATEGORY_KEY,
    STORE_DELIVERY_KEY_COLUMNS,
    STORE_WEEK_KEY,
)

# Affiliates send unmatched lines under their own id, so the placeholder match key excludes the submitter.
_SUBMISSION_KEY = ["store_id", "week_end", "submitted_at"]
PLACEHOLDER_KEY = [*_SUBMISSION_KEY, "category_id"]


def find_new_deliveries(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``(delivery, active)`` rows missing from the submitter target table.

    Only active deliveries with non-null keys can be deduplicated against the target or the other feed. All others
    are returned on every run, once for each feed that contains them.
    """
    is_matchable = is_true(is_active_and_not_null(*DELIVERY_KEY))
    candidates = lines.select(
        *DELIVERY_KEY, "active", when(~is_matchable, col("feed")).alias("feed")
    )
    deliveries = candidates.distinct().drop("feed")
    return anti_join(
        deliveries, target.where("active"), DELIVERY_KEY, col("active"), hot_keys=False
    )


def reportable_lines(lines: DataFrame) -> DataFrame:
    """Return the active lines, excluding those from the unmatched feed that have a null ``store_id``."""
    return lines.where(
        col("active") & ((col("feed") == MATCHED) | all_not_null("store_id"))
    )


def build_scan_facts(lines: DataFrame) -> DataFrame:
    """Return the distinct materials per feed and store delivery."""
    return (
        reportable_lines(lines)
        .select("feed", *STORE_DELIVERY_KEY_COLUMNS, "material_id")
        .distinct()
    )


def any_flag_aggregates() -> list[Column]:
    """Return one aggregate expression per flag, true if any row in the group has that flag set."""
    return [any_true(flag).alias(flag) for flag in FLAG_COLUMNS]


def build_flag_evidence(
    lines: DataFrame, roles: DataFrame | Lookup, line_count: int | None = None
) -> DataFrame:
    """Aggregate flags per store delivery and category, separately for ``catalogued`` products and placeholders.

    When the lines and catalogue are both small, the lines are pre-aggregated before the shuffle. Otherwise they are
    shuffled once, on the key that downstream steps need. Duplicates cannot change a flag, so no ``distinct`` is needed.
    ``line_count`` is the number of reportable lines, if the caller has already counted them.
    """
    return combine_evidence(
        prepare_material_lookup(roles).join(
            reportable_lines(lines),
            together=_submission_shuffle_key(),
            n_rows=line_count,
        )
    )


def combine_evidence(evidence: DataFrame) -> DataFrame:
    # The last shuffle key expression does not change the groups. Including it avoids reshuffling rows that are
    # already partitioned by that key.
    grouped = evidence.groupBy(
        *REPORTING_KEY, "catalogued", _submission_shuffle_key()[-1].alias("last_part")
    )
    return grouped.agg(*any_flag_aggregates()).drop("last_part")


def _submission_shuffle_key() -> list[Column]:
    """Return the partition key that lets the placeholder match and the target anti join share one shuffle.

    Rows with a null submission key column never match, so the last expression salts them by submitter to limit skew.
    """
    return [
        *map(col, _SUBMISSION_KEY),
        when(all_not_null(*_SUBMISSION_KEY), 0).otherwise(col("submitter")),
    ]


def match_placeholders(evidence: DataFrame) -> DataFrame:
    """Merge placeholder flags into matching catalogue rows (logical OR) and mark those placeholders ``absorbed``."""
    # Rows with a null in the key never match, so each gets its own window partition.
    null_key_salt = when(
        ~all_not_null(*PLACEHOLDER_KEY), concat_ws(" ", "submitter", "catalogued")
    )
    window = Window.partitionBy(*_submission_shuffle_key(), "category_id", "alone")
    is_catalogued = col("catalogued")
    merged_flags = {
        f: col(f) | (is_catalogued & F.max(col(f) & ~is_catalogued).over(window))
        for f in FLAG_COLUMNS
    }
    is_absorbed = ~is_catalogued & F.max(is_catalogued).over(window)
    return (
        evidence.withColumn("alone", null_key_salt)
        .withColumns(merged_flags | {"absorbed": is_absorbed})
        .drop("alone")
    )


def drop_absorbed_placeholders(matched_evidence: DataFrame) -> DataFrame:
    """Keep the catalogue rows and any placeholder rows with no matching catalogue row."""
    return matched_evidence.where("NOT absorbed").select(*REPORTING_KEY, *FLAG_COLUMNS)


def store_category_flags(lines: DataFrame, roles: DataFrame | Lookup) -> DataFrame:
    """Flag whether own and other manufacturers' products were reported, per store delivery and category."""
    roles = prepare_material_lookup(roles)
    line_count = reportable_lines(lines).count()
    evidence = build_flag_evidence(lines, roles, line_count)
    if not roles.spreads(line_count):
        evidence = evidence.repartition(*_submission_shuffle_key())
    return drop_absorbed_placeholders(match_placeholders(evidence))


def copartition_with_flags(
    target: DataFrame, lines: DataFrame, roles: Lookup
) -> DataFrame:
    """Co-partition the target with the flags computed from ``lines``, so joining them needs no further shuffle."""
    line_count = reportable_lines(lines).count()
    return (
        repartition_for_size(target, line_count, *_submission_shuffle_key())
        if roles.spreads(line_count)
        else target
    )


def new_retail_rows(flags: DataFrame, target: DataFrame) -> DataFrame:
    """Return the flag rows of new store deliveries. One active target row excludes all of a store delivery's categories.

    The submitter is left out of the join key to avoid reshuffling the flags. Instead, it is checked against the
    set of submitters with the same store, week and submission timestamp.
    """
    join_keys = {
        f"known_{index}": expr for index, expr in enumerate(_submission_shuffle_key())
    }
    grouped_target = target.where(
        is_active_and_not_null(*STORE_DELIVERY_KEY_COLUMNS)
    ).groupBy(*(expr.alias(name) for name, expr in join_keys.items()))
    conditions = [expr == col(name) for name, expr in join_keys.items()]
    conditions.append(array_contains("submitters", col("submitter")))
    return flags.join(
        grouped_target.agg(collect_set("submitter").alias("submitters")),
        conditions,
        "left_anti",
    )


def aggregate_weekly_flags(reporting: DataFrame) -> DataFrame:
    """Aggregate flags per store, category and sales ``week``, across submitters and deliveries."""
    return (
        reporting.where(is_active_and_not_null(*STORE_CATEGORY_KEY, "week_end"))
        .groupBy(*STORE_CATEGORY_KEY, sales_week().alias("week"))
        .agg(*any_flag_aggregates())
    )


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    """Return the rows of each store week's latest delivery, adding a ``deliveries`` count and ``first_submitted_at``.

    Most weeks are submitted once, so the lookup contains only the resubmitted weeks.
    """
    resent_weeks = (
        df.select(*STORE_DELIVERY_KEY_COLUMNS)
        .distinct()
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            count("*").alias("deliveries"),
            F.min("submitted_at").alias("first"),
            F.max("submitted_at").alias("last"),
        )
        .where("deliveries > 1")
    )
    return (
        df.join(prepare_lookup(resent_weeks), STORE_WEEK_KEY, "left")
        .where("last IS NULL OR submitted_at = last")
        .select(
            *df.columns,
            "deliveries",
            coalesce("first", "submitted_at").alias("first_submitted_at"),
        )
        .fillna({"deliveries": 1})
    )


def supersede_resent_weeks(reporting: DataFrame) -> DataFrame:
    """Return one row per category from each store week's latest delivery, so resubmitted weeks count only once."""
    return (
        get_latest_deliveries(
            reporting.where(is_active_and_not_null(*STORE_DELIVERY_KEY_COLUMNS))
        )
        .groupBy(*STORE_WEEK_KEY, "category_id", "submitted_at")
        .agg(
            *any_flag_aggregates(),
            *(F.min(name).alias(name) for name in ("deliveries", "first_submitted_at")),
        )
    )
