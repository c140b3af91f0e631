"""Data quality reports on missing and conflicting master data that the load joins would otherwise silently hide."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tillroll.functions.logic import (
    is_active_and_not_null,
    any_true,
    is_true,
    all_not_null,
    total,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.lookups import Lookup
from tillroll.plans.catalogue import prepare_material_lookup, get_unknown_material_lines
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.tables import Tables
from tillroll.vocabulary import REPORTING_KEY, STORE_DELIVERY_KEY_COLUMNS, UNMATCHED

# Maps each foreign key column to the parent table it references.
FOREIGN_KEYS = {
    "retail_reporting.category_id": "company",
    "sku.category_id": "company",
    "store_attribute.category_id": "company",
    "store_option.company_id": "company",
    "store_option.initiative_id": "initiative",
    "store_attribute.type_id": "type_code",
}


def sku_conflicts(lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Report materials with multiple categories, conflicting ``is_own`` or null attributes, with affected line counts."""
    conflicts = checkpoint_reliably(
        sku.where(all_not_null("material_id"))
        .groupBy("material_id")
        .agg(
            count_distinct("category_id").alias("categories"),
            (any_true("is_own") & any_true(~col("is_own"))).alias("own_and_other"),
            any_true(~all_not_null("category_id", "is_own")).alias("incomplete"),
        )
        .where("categories > 1 OR own_and_other OR incomplete")
    )
    affected_counts = (
        lines.where("active")
        .join(broadcast_if_small(conflicts), "material_id", "left_semi")
        .groupBy("material_id")
        .agg(count("*").alias("line_count"), count_distinct("store_id").alias("stores"))
    )
    return conflicts.join(affected_counts, "material_id", "left").fillna(
        0, ["line_count", "stores"]
    )


def unknown_materials(
    lines: DataFrame, sku: DataFrame, roles: DataFrame | Lookup
) -> DataFrame:
    """Report scanned materials that set no flag, with reason ``unflagged`` if in the catalogue, else ``unlisted``."""
    unflagged_materials = (
        sku.where(isnull("is_own"))
        .select("material_id", lit("unflagged").alias("reason"))
        .distinct()
    )
    usage_stats = (
        get_unknown_material_lines(lines, roles)
        .groupBy("material_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("store_id").alias("stores"),
            count_distinct("submitter").alias("submitters"),
            F.min("submitted_at").alias("first_seen"),
            F.max("submitted_at").alias("last_seen"),
        )
    )
    return unflagged_materials.join(usage_stats, "material_id", "right").fillna(
        {"reason": "unlisted"}
    )


def placeholder_reliance(lines: DataFrame, roles: DataFrame | Lookup) -> DataFrame:
    """Compute the share of store deliveries reported only through placeholders, per submitter and category."""
    return (
        prepare_material_lookup(roles)
        .join(lines, together=STORE_DELIVERY_KEY_COLUMNS)
        .where(is_active_and_not_null(*REPORTING_KEY))
        .groupBy(*REPORTING_KEY)
        .agg(
            bool_or("catalogued").alias("by_catalogue"),
            bool_and("catalogued").alias("catalogue_only"),
        )
        .groupBy("submitter", "category_id")
        .agg(
            count("*").alias("store_deliveries"),
            count_if(~col("catalogue_only")).alias("with_placeholder"),
            count_if(~col("by_catalogue")).alias("placeholder_only"),
        )
        .withColumn("reliance", col("placeholder_only") / col("store_deliveries"))
    )


def retail_load_funnel(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Count lines per feed and submitter by retail load outcome: the first filter that drops them, or their match type."""
    material_flags = roles.groupBy("material_id").agg(
        bool_or(col("own_reported") | col("other_reported")).alias("raises_flag"),
        bool_or("catalogued").alias("catalogued"),
    )
    outcome = (
        when(~is_true("active"), "withdrawn")
        .when((col("feed") == UNMATCHED) & isnull("store_id"), "no_store")
        .when(isnull("material_id"), "no_material")
        .when(isnull("catalogued"), "unknown_material")
        .when(~col("raises_flag"), "category_not_configured")
        .when(col("catalogued"), "catalogued")
        .otherwise("placeholder")
    )
    enriched_lines = prepare_material_lookup(material_flags).join(lines, "left")
    return enriched_lines.groupBy("feed", "submitter", outcome.alias("outcome")).agg(
        count("*").alias("line_count")
    )


def orphan_references(tables: Tables) -> DataFrame:
    """For each of ``FOREIGN_KEYS``, count active rows whose key is null, orphaned or references a soft-deleted row."""
    parent_tables = {
        "company": tables["company"].withColumnRenamed("company_id", "id"),
        "initiative": tables["initiative"].withColumnRenamed("initiative_id", "id"),
        "type_code": tables["type_code"]
        .where("kind = 'attribute'")
        .withColumnRenamed("type_id", "id"),
    }
    parent_keys = [
        df.select(lit(name).alias("parent"), "id", is_true("active").alias("live"))
        for name, df in parent_tables.items()
    ]
    child_keys = []
    for name, parent in FOREIGN_KEYS.items():
        table, column = name.split(".")
        df = tables[table] if table == "sku" else tables[table].where("active")
        child_keys.append(
            df.select(lit(name), lit(parent), column).toDF(
                "reference_name", "parent", "id"
            )
        )

    is_orphan = all_not_null("id") & isnull("live")
    counts = (
        reduce(DataFrame.unionByName, child_keys)
        .groupBy("reference_name", "parent", "id")
        .agg(count("*").alias("uses"))
        .join(reduce(DataFrame.unionByName, parent_keys), ["parent", "id"], "left")
        .groupBy("reference_name")
        .agg(
            total("uses").alias("checked_rows"),
            total("uses", isnull("id")).alias("null_rows"),
            total("uses", is_orphan).alias("missing_rows"),
            total("uses", ~col("live")).alias("inactive_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )
    )
    reference_names = tables.spark.range(1).select(
        explode(lit(list(FOREIGN_KEYS))).alias("reference_name")
    )
    return reference_names.join(counts, "reference_name", "left").fillna(0)
