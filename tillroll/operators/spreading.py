"""Repartitioning that scales the partition count, rather than the partition size, with data volume."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.session import shuffle_partitions, task_row_target


def exceeds_shuffle_capacity(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` would exceed the per-task row target at the session's shuffle partition count."""
    return n_rows > task_row_target(spark) * shuffle_partitions(spark)


def repartition_for_size(
    df: DataFrame, n_rows: int, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` into partitions small enough to group or sort in memory.

    Aggregations and windows that include the keys need no further shuffle. Adaptive query execution sizes partitions
    by compressed bytes, which would cause spills, so it picks the count only when there are few rows per core.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    n_partitions = math.ceil(n_rows / task_row_target(spark))
    if n_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return repartition(*keys)
    return repartition(max(n_partitions, shuffle_partitions(spark)), *keys)
