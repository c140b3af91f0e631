"""Attribute extraction from XML string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    lit,
    regexp_replace,
    try_to_binary,
    when,
    xpath,
    xpath_string,
)


def well_formed_or_null(xml: Column | str) -> Column:
    """The document without a byte order mark, or null if it is not well-formed."""
    document = regexp_replace(xml, "^\ufeff", "")
    # The xpath functions have no try_ variant, but try_to_binary also suppresses errors raised by its argument.
    root_name = try_to_binary(xpath_string(document, lit("name(/*)")), lit("utf-8"))
    return when(root_name.isNotNull(), document)


def extract_element_attributes(
    xml: Column | str, path: str, attributes: dict[str, str]
) -> Column:
    """Return an array with one struct per element that the XPath selects in a well-formed document.

    ``attributes`` maps struct field names to attribute names. A missing attribute yields null.
    """
    return arrays_zip(
        *(
            _extract_attribute(xml, path, name).alias(field)
            for field, name in attributes.items()
        )
    )


def _extract_attribute(xml: Column | str, path: str, name: str) -> Column:
    # Selecting only the attribute would skip elements that lack it and misalign the remaining values. Select
    # the elements too: each appears as a null, immediately followed by its attribute value if it has one.
    nodes = xpath(xml, lit(f"{path} | {path}/@{name}"))
    node_pairs = arrays_zip(
        nodes.alias("node"), F.slice(nodes, 2, array_size(nodes)).alias("next")
    )
    return F.filter(node_pairs, lambda pair: pair["node"].isNull())["next"]
