"""Running aggregates over ordered groups, including groups too large for a single task.

A window function processes each group in one task. If any group exceeds the session's limit, the rows are instead
range-partitioned into blocks of similar size. Each block is scanned independently and then combined with an
aggregate of the preceding blocks, as in a classic parallel prefix scan. Both strategies give the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.logic import to_column
from tillroll.session import group_row_limit, shuffle_partitions
from tillroll.sources.folders import checkpoint_reliably

_BLOCK = "scan_block"
_CARRY = "scan_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Each window method adds one column and can be chained; ``rows`` returns the resulting DataFrame.
    """

    frame: DataFrame
    keys: list[str]
    order: list[str]
    split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order: list[str]) -> Self:
        spark = df.sparkSession
        df = checkpoint_reliably(df)
        if (
            df.groupBy(*keys)
            .count()
            .where(col("count") > group_row_limit(spark))
            .isEmpty()
        ):
            return cls(df, keys, order, split=False)
        blocks = df.repartitionByRange(shuffle_partitions(spark), *keys, *order)
        # Range partition boundaries are sampled, so checkpoint before anything depends on them.
        blocks = checkpoint_reliably(
            blocks.withColumn(_BLOCK, struct(*keys, spark_partition_id()))
        )
        return cls(blocks, keys, order, split=True)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_BLOCK)

    def where(self, condition: Column) -> Self:
        return replace(self, frame=self.frame.where(condition))

    def max_before(self, output_col: str, value: Column | str) -> Self:
        """Add the maximum value over the group's preceding rows, or null if there are none."""
        return self._scan(output_col, value, F.max, greatest)

    def min_after(self, output_col: str, value: Column | str) -> Self:
        """Add the minimum value over the group's following rows, or null if there are none."""
        return self._scan(output_col, value, F.min, least, direction=desc)

    def sum_before(self, output_col: str, value: Column | str) -> Self:
        """Add the sum over the group's preceding rows, or 0 if there are none."""
        summed = self._scan(
            output_col, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )
        return summed._with(output_col, zeroifnull(output_col))

    def previous(self, output_col: str, value: Column | str) -> Self:
        """Add the previous row's value (like ``lag``), or null for the group's first row."""
        return self.max_before(output_col, self._positioned(value))._with(
            output_col, col(output_col)["value"]
        )

    def trailing(self, output_col: str, value: Column | str, n_rows: int) -> Self:
        """Add an array of the values from up to ``n_rows`` preceding rows, nearest first."""
        entry = self._positioned(value)
        result = self._with(
            output_col,
            collect_list(entry).over(self._window(asc).rowsBetween(-n_rows, -1)),
        )
        if self.split:
            block_tails = (
                self.frame.withColumn("from_end", row_number().over(self._window(desc)))
                .where(col("from_end") <= n_rows)
                .groupBy(*self.keys, _BLOCK)
                .agg(collect_list(entry).alias(_CARRY))
            )
            preceding_blocks = (
                Window.partitionBy(*self.keys).orderBy(_BLOCK).rowsBetween(-n_rows, -1)
            )
            carries = block_tails.withColumn(
                _CARRY, flatten(collect_list(_CARRY).over(preceding_blocks))
            )
            result = result._carry_in(
                output_col, carries.where(size(_CARRY) > 0), concat
            )
        return result._with(
            output_col, F.slice(sort_array(output_col, asc=False), 1, n_rows)["value"]
        )

    def _scan(
        self,
        output_col: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> Self:
        frame_bounds = (Window.unboundedPreceding, -1)
        result = self._with(
            output_col,
            aggregate(value).over(self._window(direction).rowsBetween(*frame_bounds)),
        )
        if not self.split:
            return result
        block_aggregates = self.frame.groupBy(*self.keys, _BLOCK).agg(
            aggregate(value).alias(_CARRY)
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_BLOCK))
            .rowsBetween(*frame_bounds)
        )
        carries = block_aggregates.withColumn(
            _CARRY, aggregate(_CARRY).over(preceding_blocks)
        )
        return result._carry_in(output_col, carries.where(isnotnull(_CARRY)), combine)

    def _carry_in(
        self,
        output_col: str,
        carries: DataFrame,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        # Safe to broadcast: only a partition's first group has preceding blocks, so at most one carry per partition.
        joined = self.frame.join(
            broadcast(carries.select(_BLOCK, _CARRY)), _BLOCK, "left"
        )
        combined = when(isnull(_CARRY), col(output_col)).otherwise(
            combine(col(_CARRY), col(output_col))
        )
        return replace(self, frame=joined.withColumn(output_col, combined).drop(_CARRY))

    def _window(self, direction: Callable[[str], Column]) -> WindowSpec:
        partition_cols = [_BLOCK] if self.split else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _positioned(self, value: Column | str) -> Column:
        return struct(
            struct(*self.order).alias("position"), to_column(value).alias("value")
        )

    def _with(self, output_col: str, value: Column) -> Self:
        return replace(self, frame=self.frame.withColumn(output_col, value))
