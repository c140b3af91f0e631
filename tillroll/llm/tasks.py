"""Helpers for running Python functions over text columns in Spark tasks with bounded memory."""

from collections.abc import Callable, Hashable, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.functions.logic import to_column

Built = TypeVar("Built")

SLICE_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(to_column(text).cast("string"), lit("")))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(to_arrow_type(DataType.fromDDL(ddl)))


def slice_by_size(sizes: Sequence[int], limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the first row, is less than ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a function to a text column in batches of a few megabytes. Individual texts are never split."""

    def apply(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_texts(texts):
            results.append(func(texts[row_slice]))
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply, result_type)(sanitize_text(text))


def map_texts(
    text: Column | str, func: Callable[[str], Any], result_type: str
) -> Column:
    """Like ``map_text_batches``, but for a function that maps a single text to a plain Python value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_batches(
        text,
        lambda texts: pa.array(list(map(func, texts.to_pylist())), arrow_type),
        result_type,
    )


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that lazily builds ``factory(*args)``.

    The instance is cached in the broadcast value, so each Python worker reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes a function for short keys until full. There is no eviction, as frequent keys tend to appear early."""

    MAX_ENTRIES = 600_000
    MAX_KEY_LENGTH = 32

    def __init__(self, compute: Callable[[Any], Any]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) < self.MAX_ENTRIES and len(key) <= self.MAX_KEY_LENGTH:
            self[key] = value
        return value


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
