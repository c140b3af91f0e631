"""Spark session utilities: default configuration, operator size limits and concurrent execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

BROADCAST_ROWS = "spark.tillroll.broadcastRows"
BROADCAST_BYTES = "spark.tillroll.broadcastBytes"
PACKED_BYTES = "spark.tillroll.packedBytes"
TASK_ROWS = "spark.tillroll.taskRows"
GROUP_ROWS = "spark.tillroll.groupRows"
TRAINING_PARTITIONS = "spark.tillroll.trainingPartitions"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Without this, a skewed join key goes to a single task whenever an aggregation on that key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch has more distinct stages than the default cache size of 100, which would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillroll", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list((_DEFAULTS | (settings or {})).items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return results in order. Scheduling latency dominates small steps."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table with a few key columns."""
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum total size in bytes of the values in a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def packed_byte_limit(spark: SparkSession) -> int:
    """Return the maximum total key size in bytes for broadcasting a packed lookup."""
    return int(spark.conf.get(PACKED_BYTES, str(128 << 20)))


def task_row_target(spark: SparkSession) -> int:
    """Return the target number of rows per task for in-memory grouping or sorting."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may scan sequentially."""
    return int(spark.conf.get(GROUP_ROWS, "500000"))


def training_partitions(spark: SparkSession) -> int:
    """Return the partition count for model training.

    Seeded results depend on this value, so it does not scale with data or cluster size.
    """
    return int(spark.conf.get(TRAINING_PARTITIONS, "16"))
