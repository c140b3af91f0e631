"""Predicates and aggregates with explicit null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, struct, when


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Return true where none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def is_active_and_not_null(*col_names: str) -> Column:
    """Match active rows with no nulls in the given columns. A null ``active`` flag counts as soft-deleted."""
    return col("active") & all_not_null(*col_names)


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_true(condition: Column | str) -> Column:
    """Return whether any row in the group satisfies the condition. Unlike ``bool_or``, never returns null."""
    return bool_or(is_true(condition))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``, returning 0 if there are none."""
    return coalesce(
        F.sum(value if where is None else when(where, to_column(value))), lit(0)
    )


def first_row(*col_names: str) -> Column:
    """Return a struct of the given columns from the group's first row, ordered by those columns with nulls last.

    Partial aggregation runs before the shuffle, so a skewed group costs no more than a small one.
    """
    sort_keys = [
        field
        for name in col_names
        for field in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]
    return F.min(struct(*sort_keys)).dropFields(
        *(f"{name}_is_null" for name in col_names)
    )
