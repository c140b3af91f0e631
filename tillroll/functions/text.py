"""Conversions between strings and typed values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    to_json,
    translate,
    trim,
    when,
)

from tillroll.functions.logic import to_column

# An ISO 8601 date with an optional time and no time zone. Spark's cast alone would also accept a bare year.
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def default_if_blank(text: Column | str, default: str | None) -> Column:
    """Replace empty or blank strings with ``default``. Nulls are preserved."""
    return when(trim(text) == "", lit(default)).otherwise(to_column(text))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. A date without a time parses as midnight."""
    return when(
        trim(text).rlike(_ISO_TIMESTAMP), to_column(text).try_cast("timestamp_ntz")
    )


def require_parsed(parsed: Column, text: Column, message: str) -> Column:
    """Return ``parsed``, failing the query if a non-null ``text`` was parsed to null."""
    parse_error = raise_error(concat(lit(f"{message}: "), text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, which is enough to normalize a GUID."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def derive_guid(*cols: Column | str) -> Column:
    """Hash the columns into a deterministic GUID. Unlike a random ID, it is stable across task retries."""
    digest = sha2(to_json(array(*(to_column(col).cast("string") for col in cols))), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5"
    )
