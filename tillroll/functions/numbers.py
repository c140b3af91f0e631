"""Numeric column expressions."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    get,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.functions.logic import to_column


def ratio_at_least(
    threshold: Fraction, numerator: Column | str, denominator: Column | str
) -> Column:
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, which is exact at the boundary."""
    return (
        to_column(numerator) * threshold.denominator
        >= to_column(denominator) * threshold.numerator
    )


def array_median(values: Column | str) -> Column:
    """Return the exact median of a non-empty array. Spark's ``median`` does not support sliding windows."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def set_checksum(*col_names: str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit checksum without collecting them."""
    return struct(
        *(
            bit_xor(xxhash64(lit(seed), *col_names, *map(isnull, col_names)))
            for seed in (1, 2)
        )
    )
