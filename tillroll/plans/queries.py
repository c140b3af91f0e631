"""Read-only named queries that expose each stage of the loads and the status refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import snapshot
from tillroll.functions.audit import AuditContext
from tillroll.functions.time import format_timestamp
from tillroll.plans import calendar, catalogue, config, opt_ins, reporting, status
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.schemas import SCHEMAS


def shred_setting_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the category entries of every stored XML setting into typed rows."""
    return config.shred_settings(Warehouse(spark, data_dir)["system_setting"])


def placeholder_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder materials configured for each category's unrecognised products."""
    return Warehouse(spark, data_dir).placeholders


def cutoff_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured category's company and cutoff (earliest eligible submission time)."""
    return Warehouse(spark, data_dir).cutoff_entries


def calendar_context(
    spark: SparkSession,
    data_dir: str,
    first_day: date = snapshot.CALENDAR_FIRST_DAY,
    last_day: date = snapshot.CALENDAR_LAST_DAY,
) -> DataFrame:
    """Return each run date's fiscal cycle and quarter, along with the previous quarter and next cycle."""
    warehouse = Warehouse(spark, data_dir)
    return calendar.calendar_context(
        warehouse.cycles, warehouse.quarters, first_day, last_day
    )


def classify_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows classified as own or other manufacturers' products."""
    return catalogue.classify_materials(Warehouse(spark, data_dir)["sku"])


def new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that a submitter load would append."""
    warehouse = Warehouse(spark, data_dir)
    return reporting.find_new_deliveries(
        warehouse.lines, warehouse["submitter_reporting"]
    )


def scan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct materials per feed and store delivery."""
    return reporting.build_scan_facts(Warehouse(spark, data_dir).lines)


def catalog_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags per store delivery and category, derived from catalogued products only."""
    return (
        _build_flag_evidence(Warehouse(spark, data_dir))
        .where("catalogued")
        .drop("catalogued")
    )


def raise_placeholder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue flags after merging in the flags of matching placeholders."""
    matched_evidence = reporting.match_placeholders(
        _build_flag_evidence(Warehouse(spark, data_dir))
    )
    return reporting.drop_absorbed_placeholders(matched_evidence.where("catalogued"))


def placeholder_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rows derived only from placeholders."""
    warehouse = Warehouse(spark, data_dir)
    roles = catalogue.filter_placeholder_category_roles(warehouse.role_lookup.rows)
    matched_evidence = reporting.match_placeholders(
        reporting.build_flag_evidence(warehouse.lines, roles)
    )
    return reporting.drop_absorbed_placeholders(
        matched_evidence.where("NOT catalogued")
    )


def store_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether own and other manufacturers' products were reported, per store delivery and category."""
    return Warehouse(spark, data_dir).flags()


def new_retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rows that a retail load would append."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.new_retail_rows(warehouse["retail_reporting"])


def supersede_resent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting rows from each store week's latest delivery."""
    return reporting.supersede_resent_weeks(
        Warehouse(spark, data_dir)["retail_reporting"]
    )


def first_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first submission time per store and configured category."""
    return Warehouse(spark, data_dir).first_submissions()


def effective_opt_ins(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Return the store-category pairs opted in to the scan incentive on the run date."""
    return Warehouse(spark, data_dir).opt_ins(run_date)


def opt_in_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous scan incentive opt-in intervals per store and company."""
    intervals = opt_ins.merge_opt_in_intervals(Warehouse(spark, data_dir).enrolments)
    return intervals.withColumn("spell_to", format_timestamp("spell_to"))


def classify_status(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Compute the programme status of each submitting store per category."""
    warehouse = Warehouse(spark, data_dir).load_status_rules(run_date)
    return warehouse.statuses(warehouse.first_submissions(), run_date)


def status_changes(
    spark: SparkSession, data_dir: str, run_date: date = snapshot.RUN_DATE
) -> DataFrame:
    """Return the changes that a status refresh would apply, with their effective dates."""
    warehouse = Warehouse(spark, data_dir).load_status_rules(run_date)
    return warehouse.status_changes(
        warehouse.first_submissions(), warehouse["store_attribute"], run_date
    )


def _build_flag_evidence(warehouse: Warehouse) -> DataFrame:
    return reporting.build_flag_evidence(warehouse.lines, warehouse.role_lookup)
