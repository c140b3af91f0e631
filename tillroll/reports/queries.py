"""Named queries that run each report against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import snapshot
from tillroll.plans.warehouse import Warehouse
from tillroll.reports import (
    catalogue,
    feeds,
    history,
    incentive,
    products,
    stores,
    submitters,
    trends,
)
from tillroll.sources.folders import new_scratch_location
from tillroll.sources.stored import StoredTable
from tillroll.vocabulary import MATCHED


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, soft deletes, nulls and duplicates per feed and submitter."""
    return feeds.feed_quality_profile(Warehouse(spark, data_dir).lines)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries between the feeds and the two reporting targets, in both directions."""
    tables = Warehouse(spark, data_dir)
    return feeds.reconcile_deliveries(
        tables.lines, tables["submitter_reporting"], tables["retail_reporting"]
    )


def shared_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store weeks sent by more than one submitter."""
    return feeds.shared_store_weeks(Warehouse(spark, data_dir).lines)


def repeated_week_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that exactly duplicate an earlier week's stores and products, suggesting a stale file."""
    return feeds.repeated_week_content(Warehouse(spark, data_dir).lines)


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores and products added and removed by each resend."""
    return feeds.resend_differences(Warehouse(spark, data_dir)[MATCHED])


def delivery_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries far smaller or larger than their submitter's trailing median."""
    return feeds.delivery_volume_outliers(Warehouse(spark, data_dir).lines)


def unmatched_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submitter's weekly rate of unmatched lines with the preceding four weeks."""
    return feeds.unmatched_rate_trend(Warehouse(spark, data_dir).lines)


def approx_heavy_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials that account for at least 0.5% of a feed's lines."""
    return feeds.heavy_materials(Warehouse(spark, data_dir).lines)


def sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials with ambiguous catalogue classifications and count the affected lines."""
    tables = Warehouse(spark, data_dir)
    return catalogue.sku_conflicts(tables.lines, tables["sku"])


def unknown_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scanned materials that the retail load ignores, for the catalogue team to review."""
    tables = Warehouse(spark, data_dir)
    return catalogue.unknown_materials(tables.lines, tables["sku"], tables.role_lookup)


def placeholder_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each submitter's reporting depends on placeholders, per category."""
    tables = Warehouse(spark, data_dir)
    return catalogue.placeholder_reliance(tables.lines, tables.role_lookup)


def retail_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each submitter's lines included in the retail load, and the excluded lines by reason."""
    tables = Warehouse(spark, data_dir)
    return catalogue.retail_load_funnel(tables.lines, tables.material_roles)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the large tables that reference a missing or deleted company, initiative or type."""
    return catalogue.orphan_references(Warehouse(spark, data_dir))


def submitter_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each submitter's delivery timeliness per fiscal cycle."""
    tables = Warehouse(spark, data_dir)
    return submitters.submitter_timeliness(tables["submitter_reporting"], tables.cycles)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of submission lag, per submitter and overall."""
    return submitters.lag_quantiles(Warehouse(spark, data_dir).lines)


def missing_weeks(
    spark: SparkSession, data_dir: str, last_week: date = snapshot.LAST_WEEK
) -> DataFrame:
    """Find ranges of consecutive missing weeks for each submitter."""
    return submitters.missing_weeks(Warehouse(spark, data_dir).lines, last_week)


def submitter_flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submitter's coverage of own and other manufacturers' products with its peers."""
    return submitters.submitter_flag_coverage(
        Warehouse(spark, data_dir)["retail_reporting"]
    )


def submitter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group submitter IDs by the stores that they have in common."""
    return submitters.submitter_groups(Warehouse(spark, data_dir).lines)


def store_submitter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each store's submitter."""
    return stores.store_submitter_history(Warehouse(spark, data_dir)[MATCHED])


def store_reporting_streaks(
    spark: SparkSession, data_dir: str, last_due_week: date = snapshot.LAST_DUE_WEEK
) -> DataFrame:
    """Compute each store's longest and current streak of fully reported weeks, per category."""
    return stores.store_reporting_streaks(
        Warehouse(spark, data_dir)["retail_reporting"], last_due_week
    )


def rolling_reporting_stores(
    spark: SparkSession,
    data_dir: str,
    first_week: date = snapshot.FIRST_WEEK,
    last_week: date = snapshot.LAST_WEEK,
) -> DataFrame:
    """Count the distinct stores reporting each category over the trailing 1, 4 and 13 weeks."""
    reporting = Warehouse(spark, data_dir)["retail_reporting"]
    return stores.rolling_reporting_stores(reporting, first_week, last_week)


def store_cohort_retention(
    spark: SparkSession, data_dir: str, last_week: date = snapshot.LAST_WEEK
) -> DataFrame:
    """Compute weekly retention for store cohorts defined by their first reported week."""
    return stores.store_cohort_retention(Warehouse(spark, data_dir).lines, last_week)


def category_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting stores per fiscal quarter: by category, by company and overall."""
    tables = Warehouse(spark, data_dir)
    return stores.category_coverage_rollup(
        tables["retail_reporting"], tables["company"], tables.quarters
    )


def similar_store_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store pairs whose assortments have a Jaccard similarity of at least 0.5."""
    return stores.similar_store_assortments(Warehouse(spark, data_dir)[MATCHED])


def top_materials_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten own and top ten other products by store count."""
    tables = Warehouse(spark, data_dir)
    return products.top_materials_by_reach(tables[MATCHED], tables["sku"])


def own_share_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own products' share of each submitter's listings, per category and fiscal cycle."""
    tables = Warehouse(spark, data_dir)
    return products.own_share_by_cycle(tables[MATCHED], tables["sku"], tables.cycles)


def distribution_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find own products that a store did not sell in a quarter although most of its chain did."""
    tables = Warehouse(spark, data_dir)
    return products.distribution_voids(tables[MATCHED], tables["sku"], tables.quarters)


def frequent_material_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of products that co-occur in at least 1% of store weeks."""
    return products.frequent_material_sets(Warehouse(spark, data_dir)[MATCHED])


def approx_store_reach(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write sketches to ``location`` and use them to estimate stores per product, by quarter and overall."""
    tables = Warehouse(spark, data_dir)
    location = location or new_scratch_location(spark, "reach")
    sketches = StoredTable.open_or_create(spark, location, products.REACH_SKETCH)
    sketches.replace(products.reach_sketches(tables[MATCHED], tables.quarters))
    return products.store_reach(sketches.read())


def store_attributes_as_of(
    spark: SparkSession, data_dir: str, at: date = snapshot.QUARTER_START
) -> DataFrame:
    """Return each store's status, format and remark per category at a point in time."""
    tables = Warehouse(spark, data_dir)
    return history.store_attributes_as_of(
        tables["store_attribute"], tables["type_code"], at
    )


def reporting_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reporting rows to the store status in effect at submission time."""
    tables = Warehouse(spark, data_dir)
    return history.reporting_with_status(
        tables["retail_reporting"], tables.status_versions()
    )


def status_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status versions that overlap, follow a gap, end before they start or have invalid values."""
    return history.status_history_faults(Warehouse(spark, data_dir).status_versions())


def unrefreshed_statuses(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Find current statuses that the refresh no longer recomputes, with the reason."""
    tables = Warehouse(spark, data_dir).load_status_rules(run_date)
    statuses = tables.statuses(tables.first_submissions(), run_date)
    return history.unrefreshed_statuses(
        tables.status_versions(), statuses, tables.cutoffs, run_date
    )


def status_counts_by_cycle(
    spark: SparkSession, data_dir: str, until: date = snapshot.NEXT_CYCLE_START
) -> DataFrame:
    """Count the stores in each status at the start of every fiscal cycle."""
    tables = Warehouse(spark, data_dir)
    return history.status_counts_by_cycle(
        tables.status_versions(), tables.cycles, until
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per category, with the mean time spent in the previous status."""
    return history.status_transitions(Warehouse(spark, data_dir).status_versions())


def daily_opted_in_stores(
    spark: SparkSession,
    data_dir: str,
    first_day: date = snapshot.FIRST_DAY,
    last_day: date = snapshot.RUN_DATE,
) -> DataFrame:
    """Count each company's opted-in stores per day, with joiners and leavers."""
    return incentive.daily_opted_in_stores(
        Warehouse(spark, data_dir).enrolments, first_day, last_day
    )


def opted_in_silent_stores(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Find opted-in stores that have never reported a category, or last did so over four weeks ago."""
    tables = Warehouse(spark, data_dir)
    return incentive.opted_in_silent_stores(
        tables.opt_ins(run_date), tables["retail_reporting"], run_date
    )


def quarterly_reporting_compliance(
    spark: SparkSession, data_dir: str, last_due_week: date = snapshot.LAST_DUE_WEEK
) -> DataFrame:
    """Compare required and reported weeks for each opted-in store, per category and fiscal quarter."""
    tables = Warehouse(spark, data_dir)
    return incentive.quarterly_reporting_compliance(
        tables.enrolments,
        tables.cutoffs,
        tables["retail_reporting"],
        tables.quarters,
        last_due_week,
    )


def ineffective_enrolments(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Report why stores that enrolled in a company's scan incentive are not opted in on the run date."""
    tables = Warehouse(spark, data_dir)
    return incentive.ineffective_enrolments(
        tables["store_option"], tables.incentives, tables.cutoffs, run_date
    )


def impute_store_weeks(
    spark: SparkSession, data_dir: str, last_week: date = snapshot.LAST_WEEK
) -> DataFrame:
    """Return each store's weekly listings, with imputed values for missing weeks."""
    return trends.impute_store_weeks(Warehouse(spark, data_dir)[MATCHED], last_week)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in weekly listings per category, for stores that reported both weeks."""
    tables = Warehouse(spark, data_dir)
    return trends.same_store_growth(tables[MATCHED], tables["sku"])


def opt_in_effect(
    spark: SparkSession, data_dir: str, last_due_week: date = snapshot.LAST_DUE_WEEK
) -> DataFrame:
    """Estimate the effect of opting in on reporting completeness, using stores not yet opted in as controls."""
    tables = Warehouse(spark, data_dir)
    return trends.opt_in_effect(
        tables["retail_reporting"], tables.enrolments, tables.cutoffs, last_due_week
    )
