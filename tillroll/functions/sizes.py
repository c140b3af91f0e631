"""In-memory size estimates for cases where a row count alone is not enough."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_entries,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: a fixed-width slot plus any variable-length data."""
    slot_size = lit(_SLOT_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return slot_size + zeroifnull(octet_length(value))
        case StructType():
            return sum(
                (
                    estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_size,
            )
        case ArrayType(elementType=element_type):
            return coalesce(
                aggregate(
                    value,
                    slot_size,
                    lambda acc, x: acc + estimate_size_bytes(x, element_type),
                ),
                slot_size,
            )
        case MapType(keyType=key_type, valueType=value_type):
            return estimate_size_bytes(
                map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
    return slot_size
