"""Classify scanned materials as catalogued products, placeholders, or both."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.logic import is_active_and_not_null, all_not_null
from tillroll.operators.joins import broadcast_if_small, priority_union
from tillroll.operators.lookups import Lookup
from tillroll.plans.config import PLACEHOLDER_IDS


def classify_materials(sku: DataFrame) -> DataFrame:
    """Resolve ownership: if a material is an own product in any category, drop its other-manufacturer rows."""
    return priority_union(sku.where("is_own"), sku.where("NOT is_own"), ["material_id"])


def get_material_categories(sku: DataFrame) -> DataFrame:
    """Return one row per material and category after resolving ownership, with ``is_own``."""
    return classify_materials(sku).dropna().distinct()


def get_own_materials(sku: DataFrame) -> DataFrame:
    return (
        sku.where(col("is_own") & all_not_null("material_id"))
        .select("material_id")
        .distinct()
    )


def get_placeholder_materials(placeholders: DataFrame) -> DataFrame:
    """Unpivot the placeholder configuration to the catalogue schema, so that one equi-join matches either ID."""
    unpivoted = placeholders.unpivot(
        "category_id", PLACEHOLDER_IDS, "role", "material_id"
    )
    is_own = col("role") == "own_material_id"
    return unpivoted.where(all_not_null("material_id")).select(
        "material_id", "category_id", is_own.alias("is_own")
    )


def material_roles(sku: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Return the reporting flags a line sets for each material and category, and whether they come from the catalogue.

    Another manufacturer's product sets ``other_reported`` only in categories that have placeholders configured.
    """
    configured_categories = placeholders.select(
        "category_id", lit(True).alias("configured")
    ).distinct()
    catalogue_materials = (
        classify_materials(sku)
        .where(all_not_null("material_id"))
        .join(configured_categories, "category_id", "left")
        .withColumn("catalogued", lit(True))
    )
    placeholder_materials = get_placeholder_materials(placeholders).withColumns(
        {"configured": lit(True), "catalogued": lit(False)}
    )
    roles = catalogue_materials.unionByName(placeholder_materials).select(
        "material_id",
        "category_id",
        "catalogued",
        col("is_own").alias("own_reported"),
        (~col("is_own") & all_not_null("configured")).alias("other_reported"),
    )
    return roles.distinct()


def filter_placeholder_category_roles(roles: DataFrame) -> DataFrame:
    """Filter materialised ``roles`` to the placeholders and the catalogue roles in their categories.

    No other role can supersede a placeholder.
    """
    placeholder_roles = roles.where("NOT catalogued")
    categories = broadcast_if_small(placeholder_roles.select("category_id"))
    return placeholder_roles.unionByName(
        roles.where("catalogued").join(categories, "category_id", "left_semi")
    )


def prepare_material_lookup(materials: DataFrame | Lookup) -> Lookup:
    """Wrap ``materials`` in a ``Lookup`` keyed by ``material_id``, unless it already is one."""
    return (
        materials if isinstance(materials, Lookup) else Lookup(materials, "material_id")
    )


def get_unknown_material_lines(
    lines: DataFrame, roles: DataFrame | Lookup
) -> DataFrame:
    """Return the active lines whose material has no role. The retail load ignores these lines."""
    return prepare_material_lookup(roles).join(
        lines.where(is_active_and_not_null("material_id")), "left_anti"
    )
