"""The declared schema of every table. All columns are nullable."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
FLAG = BooleanType()
TIME = TimestampNTZType()

# Source databases often store ids as 32-bit integers, which Spark widens on read.
_WIDENED_TYPES = {IntegerType(): INTEGER}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def columns(
    base_fields: Iterable[StructField] = (), /, **types: DataType
) -> StructType:
    """Build a schema from ``base_fields``, followed by one column per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )


def materialize_as_literals(df: DataFrame) -> DataFrame:
    """Collect rows of scalar values and inline them in the query plan. The row count must be small and bounded."""
    rows_json = json.dumps(
        df.select(*(col(name).cast("string") for name in df.columns)).collect()
    )
    exploded_row = explode(from_json(lit(rows_json), "array<array<string>>")).alias(
        "row"
    )
    typed_columns = (
        col("row")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(df.schema)
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(exploded_row)
        .select(*typed_columns)
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif (
            _WIDENED_TYPES.get(actual_types[field.name], actual_types[field.name])
            != field.dataType
        ):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")


_AUDIT_COLUMNS = {
    "created_at": TIME,
    "created_by": TEXT,
    "updated_at": TIME,
    "updated_by": TEXT,
}
_VALIDITY_COLUMNS = {"valid_from": TIME, "valid_to": TIME}

STORE_DELIVERY_KEY = columns(
    submitter=INTEGER, store_id=TEXT, week_end=TIME, submitted_at=TIME
)
LINE = columns(STORE_DELIVERY_KEY, material_id=INTEGER, active=FLAG)
CATEGORY_FLAGS = columns(
    STORE_DELIVERY_KEY, category_id=TEXT, own_reported=FLAG, other_reported=FLAG
)

SCHEMAS = {
    "scan_matched": LINE,
    "scan_unmatched": LINE,
    "sku": columns(material_id=INTEGER, category_id=TEXT, is_own=FLAG),
    "submitter_reporting": columns(
        submitter=INTEGER,
        week_end=TIME,
        submitted_at=TIME,
        **_AUDIT_COLUMNS,
        active=FLAG,
    ),
    "retail_reporting": columns(CATEGORY_FLAGS, **_AUDIT_COLUMNS, active=FLAG),
    "store_option": columns(
        store_id=TEXT,
        initiative_id=TEXT,
        company_id=TEXT,
        option_status=TEXT,
        **_VALIDITY_COLUMNS,
        active=FLAG,
    ),
    "store_attribute": columns(
        version_id=TEXT,
        store_id=TEXT,
        category_id=TEXT,
        type_id=TEXT,
        attribute_value=TEXT,
        **_VALIDITY_COLUMNS,
        **_AUDIT_COLUMNS,
        active=FLAG,
    ),
    "system_setting": columns(setting_name=TEXT, setting_xml=TEXT, active=FLAG),
    "company": columns(company_id=TEXT, code=TEXT, active=FLAG),
    "type_code": columns(type_id=TEXT, kind=TEXT, code=TEXT, active=FLAG),
    "fiscal_calendar": columns(
        period_code=TEXT, period_type_id=TEXT, start_at=TIME, end_at=TIME, active=FLAG
    ),
    "initiative": columns(
        initiative_id=TEXT,
        company_id=TEXT,
        type_id=TEXT,
        subtype_id=TEXT,
        end_sell_at=TIME,
        end_at=TIME,
        active=FLAG,
    ),
    "job_exception": columns(
        interface_name=TEXT,
        job_name=TEXT,
        error_message=TEXT,
        error_line=INTEGER,
        error_state=TEXT,
        error_condition=TEXT,
        created_by=TEXT,
        created_at=TIME,
    ),
}
