"""Configuration stored in tables: the XML setting with one entry per category, and type codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, substring, when

from tillroll.functions.logic import is_active_and_not_null, all_not_null
from tillroll.functions.text import default_if_blank, require_parsed, parse_timestamp
from tillroll.functions.xml import extract_element_attributes, well_formed_or_null
from tillroll.vocabulary import DEFAULT_CODES, Codes

# XML layout of the setting: the XPath to its entries and the mapping from column name to XML attribute.
ENTRY_PATH = "//ScanData/Config"
ENTRY_ATTRIBUTES = {
    "category_code": "CategoryCompanyObjectCode",
    "own_material_id": "OPCOMaterialID",
    "other_material_id": "AOMMaterialID",
    "cutoff": "FirstChainSubmittedDate",
}
PLACEHOLDER_IDS = ["own_material_id", "other_material_id"]


def shred_settings(settings: DataFrame) -> DataFrame:
    """Parse each setting into one typed row per entry. Malformed XML yields no rows; unparseable values become null."""
    documents = settings.select(
        "setting_name", "active", well_formed_or_null("setting_xml").alias("document")
    )
    return _parse_xml_entries(documents).select(
        "setting_name",
        "active",
        "category_code",
        *(_parse_material_id(name).alias(name) for name in PLACEHOLDER_IDS),
        parse_timestamp("cutoff").alias("cutoff"),
    )


def placeholder_config(
    settings: DataFrame, company: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Return the placeholder material ids for each category's unrecognised own and other products.

    Entries whose code matches no active category are kept with a null ``category_id``.
    """
    entries = _parse_job_entries(settings, codes).withColumns(
        {
            name: require_parsed(
                _parse_material_id(name), col(name), "Unreadable material id"
            )
            for name in PLACEHOLDER_IDS
        }
    )
    resolved = _resolve_company_id(
        entries, company, col("category_code"), "category_id"
    )
    return resolved.select("category_code", "category_id", *PLACEHOLDER_IDS)


def cutoff_config(
    settings: DataFrame, company: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Return the entries that have a cutoff (earliest eligible submission time), with category and company ids.

    A category code is prefixed with its company code. Both ids are null unless category and company are both active.
    """
    raw_cutoff = default_if_blank("cutoff", None)
    entries = _parse_job_entries(settings, codes).where(raw_cutoff.isNotNull())
    entries = entries.withColumn(
        "cutoff",
        require_parsed(parse_timestamp(raw_cutoff), raw_cutoff, "Unreadable cutoff"),
    )
    company_code = substring("category_code", 1, codes.company_code_length)
    resolved = _resolve_company_id(entries, company, company_code, "company_id")
    resolved = _resolve_company_id(
        resolved, company, col("category_code"), "category_id"
    )
    id_columns = ["company_id", "category_id"]
    return resolved.select(
        "category_code",
        *(when(all_not_null(*id_columns), col(c)).alias(c) for c in id_columns),
        "cutoff",
    )


def get_category_cutoffs(cutoff_entries: DataFrame) -> DataFrame:
    """Deduplicate the output of ``cutoff_config`` to one row per category, keeping the earliest cutoff.

    Unresolved entries collapse into one row with null ids. It never matches in a join, but ensures that their
    cutoffs are still validated.
    """
    return cutoff_entries.groupBy("company_id", "category_id").agg(
        F.min("cutoff").alias("cutoff")
    )


def get_active_types(type_code: DataFrame, kind: str, *codes: str) -> DataFrame:
    """Return ``(type_id, code)`` for the active types that match ``kind`` and one of ``codes``."""
    condition = col("active") & (col("kind") == kind) & col("code").isin(*codes)
    return type_code.where(condition).select("type_id", "code")


def filter_by_type(df: DataFrame, type_column: str, types: DataFrame) -> DataFrame:
    """Keep the rows whose ``type_column`` matches a ``type_id`` in ``types``."""
    return df.join(
        types.select(col("type_id").alias(type_column)), type_column, "left_semi"
    )


def _parse_job_entries(settings: DataFrame, codes: Codes) -> DataFrame:
    """Parse the entries of the job configuration setting as strings. Malformed XML raises an error."""
    candidates = settings.where(
        col("active") & (col("setting_name") == codes.setting_name)
    )
    job_setting = candidates.agg(F.min("setting_xml").alias("setting_xml"))
    xml = col("setting_xml")
    document = require_parsed(
        well_formed_or_null(xml),
        xml,
        f"Setting {codes.setting_name} is not well-formed XML",
    )
    return _parse_xml_entries(job_setting.select(document.alias("document")))


def _parse_xml_entries(documents: DataFrame) -> DataFrame:
    entries = extract_element_attributes("document", ENTRY_PATH, ENTRY_ATTRIBUTES)
    return documents.select("*", inline(entries)).drop("document")


def _parse_material_id(column_name: str) -> Column:
    return default_if_blank(column_name, "0").try_cast("long")


def _resolve_company_id(
    entries: DataFrame, company: DataFrame, code: Column, output_column: str
) -> DataFrame:
    """Add the id of the active company row matching ``code`` as ``output_column``, using the lowest if several match."""
    id_lookup = (
        company.where(is_active_and_not_null("code"))
        .groupBy("code")
        .agg(F.min("company_id").alias(output_column))
    )
    return entries.join(id_lookup, code == col("code"), "left").drop("code")
