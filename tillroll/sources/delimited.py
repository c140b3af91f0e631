"""Read feeds delivered as CSV database extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    concat_ws,
    from_csv,
    greatest,
    isnotnull,
    lit,
    nullif,
    when,
)

from tillroll.functions.text import ascii_lower, parse_timestamp
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import LINE, TEXT, SchemaMismatchError, columns

# RFC 4180 in UTF-8, with whitespace preserved.
EXTRACT_FORMAT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
HEADER = ",".join(LINE.names)
REJECTED_RECORD = columns(file_name=TEXT, raw_text=TEXT)

_RAW_SCHEMA = columns(**dict.fromkeys([*LINE.names, "misshapen"], TEXT))
_CORRUPT_RECORD_OPTIONS = EXTRACT_FORMAT | {"columnNameOfCorruptRecord": "misshapen"}


def read_extract(
    spark: SparkSession, location: str, line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV extract, returning valid records as ``LINE`` rows and malformed ones as ``REJECTED_RECORD`` rows.

    A record is malformed if it has the wrong number of fields or a value that cannot be parsed as its column type.
    A file without the expected header raises ``SchemaMismatchError``.

    With ``line_breaks``, quoted fields may span lines, each file is read by a single task, and an unclosed quote
    causes the records after it to be quarantined too. Otherwise, large files are split across tasks.
    """
    records = _read_raw_records(spark, location, line_breaks)
    records = records.withColumn(
        "fields", from_csv("raw_text", _RAW_SCHEMA.toDDL(), _CORRUPT_RECORD_OPTIONS)
    )
    raw_fields = {name: nullif(col("fields")[name], lit("")) for name in LINE.names}
    parsed_fields = {
        "submitter": raw_fields["submitter"].try_cast("long"),
        "store_id": ascii_lower(raw_fields["store_id"]),
        "week_end": parse_timestamp(raw_fields["week_end"]),
        "submitted_at": parse_timestamp(raw_fields["submitted_at"]),
        "material_id": raw_fields["material_id"].try_cast("long"),
        "active": when(
            raw_fields["active"].isin("1", "0"), raw_fields["active"] == "1"
        ),
    }
    parse_failures = [
        raw_fields[name].isNotNull() & value.isNull()
        for name, value in parsed_fields.items()
    ]
    records = checkpoint_reliably(
        records.select(
            *(value.alias(name) for name, value in parsed_fields.items()),
            "file_name",
            when(
                greatest(isnotnull("fields.misshapen"), *parse_failures),
                col("raw_text"),
            ).alias("raw_text"),
            (concat_ws(",", *raw_fields.values()) == HEADER).alias("is_header"),
        )
    )
    files = records.groupBy("file_name").agg(bool_or("is_header").alias("has_header"))
    if invalid_file := files.where("NOT has_header").first():
        raise SchemaMismatchError(f"{invalid_file.file_name} lacks the header {HEADER}")
    rejected = records.where("raw_text IS NOT NULL AND NOT is_header")
    return records.where("raw_text IS NULL").to(LINE), rejected.select(
        *REJECTED_RECORD.names
    )


def _read_raw_records(
    spark: SparkSession, location: str, line_breaks: bool
) -> DataFrame:
    """Read the unparsed text and source file path of each non-empty record."""
    file_name = col("_metadata.file_path").alias("file_name")
    if line_breaks:
        # With a one-field schema, the reader returns multi-field records verbatim in the corrupt record column.
        reader = spark.read.schema(columns(value=TEXT, misshapen=TEXT)).options(
            **_CORRUPT_RECORD_OPTIONS
        )
        df = reader.csv(location, multiLine=True)
        raw_text = coalesce("misshapen", "value")
    else:
        df = spark.read.text(location)
        raw_text = col("value")
    return df.select(file_name, btrim(raw_text, lit("\r\n")).alias("raw_text")).where(
        "raw_text != ''"
    )
