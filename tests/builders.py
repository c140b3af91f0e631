"""Builders for small test tables. All ids, codes and user names are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS
from tillroll.vocabulary import DEFAULT_CODES, OPEN_END

at = datetime.fromisoformat

WEEK_END = at("2024-05-04")
SUBMITTED_AT = at("2024-05-06 09:00")
PAST_TIMESTAMP = at("2020-01-01")
SEED_AUDIT_VALUES = {
    "created_at": PAST_TIMESTAMP,
    "created_by": "seed",
    "updated_at": PAST_TIMESTAMP,
    "updated_by": "seed",
}
AUDIT_ARGS = {"user": "etl", "clock": at("2024-05-15 12:00")}
INPUT_TABLES = [name for name in SCHEMAS if name != "job_exception"]


def make_scan_line(store_id="a", material_id=10, **changes) -> dict:
    row = {
        "submitter": 1,
        "store_id": store_id,
        "week_end": WEEK_END,
        "submitted_at": SUBMITTED_AT,
    }
    return row | {"material_id": material_id, "active": True} | changes


def make_reporting_row(store_id="a", **changes) -> dict:
    """Build a row for either reporting target table."""
    flags = {"category_id": "cat-0", "own_reported": False, "other_reported": False}
    return make_scan_line(store_id) | flags | SEED_AUDIT_VALUES | changes


def make_sku(material_id, category_id, is_own) -> dict:
    return {"material_id": material_id, "category_id": category_id, "is_own": is_own}


def option(store_id, **changes) -> dict:
    row = {
        "store_id": store_id,
        "initiative_id": "in-0",
        "company_id": "co-0",
        "option_status": "Valid",
    }
    return (
        row
        | {"valid_from": PAST_TIMESTAMP, "valid_to": OPEN_END, "active": True}
        | changes
    )


def version(store_id, value, **changes) -> dict:
    row = {
        "version_id": f"v-{store_id}",
        "store_id": store_id,
        "category_id": "cat-0",
        "type_id": "status",
    }
    validity = {"valid_from": PAST_TIMESTAMP, "valid_to": OPEN_END, "active": True}
    return row | {"attribute_value": value} | validity | SEED_AUDIT_VALUES | changes


def make_initiative(initiative_id, company_id, **changes) -> dict:
    row = {
        "initiative_id": initiative_id,
        "company_id": company_id,
        "type_id": "incentive",
    }
    return (
        row
        | {
            "subtype_id": "opt-in",
            "end_sell_at": PAST_TIMESTAMP,
            "end_at": OPEN_END,
            "active": True,
        }
        | changes
    )


def make_company(company_id, code, active=True) -> dict:
    return {"company_id": company_id, "code": code, "active": active}


def type_code(type_id, kind, code, active=True) -> dict:
    return {"type_id": type_id, "kind": kind, "code": code, "active": active}


def make_period(code, type_id, start_at, end_at, active=True) -> dict:
    return {
        "period_code": code,
        "period_type_id": type_id,
        "start_at": start_at,
        "end_at": end_at,
        "active": active,
    }


def make_setting(xml, name=DEFAULT_CODES.setting_name, active=True) -> dict:
    return {"setting_name": name, "setting_xml": xml, "active": active}


def make_config_xml(code, own=None, other=None, cutoff=None) -> str:
    attributes = {
        "CategoryCompanyObjectCode": code,
        "OPCOMaterialID": own,
        "AOMMaterialID": other,
        "FirstChainSubmittedDate": cutoff,
    }
    xml_attributes = (
        f'{name}="{value}"' for name, value in attributes.items() if value is not None
    )
    return f"<Config {' '.join(xml_attributes)}/>"


def make_scan_data_xml(*elements: str) -> str:
    return f"<ScanData>{''.join(elements)}</ScanData>"


def make_gregorian_calendar() -> list[dict]:
    def month_start(year: int, index: int) -> datetime:
        return datetime(year + index // 12, index % 12 + 1, 1)

    one_second = timedelta(seconds=1)
    return [
        make_period(
            f"{year}-{prefix}{index // months + 1}",
            type_id,
            month_start(year, index),
            month_start(year, index + months) - one_second,
        )
        for year in (2023, 2024)
        for type_id, prefix, months in (("cycle", "M", 1), ("quarter", "Q", 3))
        for index in range(0, 12, months)
    ]


def make_master_data() -> dict[str, list[dict]]:
    """Build master data for two companies.

    Categories 0 and 1 are configured, category 5 is not, and one configured code has no matching category.
    """
    return {
        "company": [
            make_company("co-0", "MAKER-0"),
            make_company("co-1", "MAKER-1"),
            make_company("cat-0", "MAKER-0-C0"),
            make_company("cat-1", "MAKER-1-C1"),
            make_company("cat-5", "MAKER-1-C5"),
            make_company("cat-", "MAKER-0-C0", active=False),
        ],
        "system_setting": [
            make_setting(
                make_scan_data_xml(
                    make_config_xml("MAKER-0-C0", 900, 901, "2023-01-01T00:00:00"),
                    make_config_xml("MAKER-0-C6", 912, 913),
                    make_config_xml("MAKER-1-C1", 902, 903, "2024-01-01"),
                )
            )
        ],
        "type_code": [
            type_code("cycle", "period", "MM"),
            type_code("quarter", "period", "QTR"),
            type_code("incentive", "initiative", "00017"),
            type_code("opt-in", "initiative_subtype", "00015"),
            type_code("status", "attribute", "00010"),
            type_code("format", "attribute", "00003"),
            type_code("remark", "attribute", "00021"),
        ],
        "fiscal_calendar": make_gregorian_calendar(),
        "initiative": [
            make_initiative("in-0", "co-0"),
            make_initiative("in-1", "co-1"),
        ],
        "sku": [
            make_sku(10, "cat-0", True),
            make_sku(10, "cat-1", False),
            make_sku(11, "cat-0", False),
            make_sku(12, "cat-5", False),
            make_sku(13, "cat-0", None),
        ],
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables default to their master data, or are empty if they have none."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables = make_master_data() | tables
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
