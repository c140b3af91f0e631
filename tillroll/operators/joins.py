"""Multi-step join helpers. Join keys are compared with ``=``, so null keys never match."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from tillroll.functions.logic import total
from tillroll.functions.sizes import estimate_size_bytes
from tillroll.functions.time import (
    cast_to_date,
    is_in_effect,
    shift_timestamp,
    to_microseconds,
)
from tillroll.session import (
    broadcast_byte_limit,
    broadcast_row_limit,
    shuffle_partitions,
)
from tillroll.sources.folders import checkpoint_reliably

TILE_ROWS = 256
MAX_DIRECT_JOIN_VERSIONS = 64


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Discard the known partitioning of one join side so that Spark can split a skewed key on the other.

    Adaptive query execution splits a key only if both sides come directly from a shuffle. A side just aggregated
    by the join key needs no shuffle, which would silently send all rows of the skewed key to one task.
    """
    return df.coalesce(shuffle_partitions(df.sparkSession))


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether ``df`` fits the session's broadcast limits and ``max_bytes``. It should be cheap to scan."""
    spark = df.sparkSession
    n_rows, size = df.agg(
        count("*"), total(estimate_size_bytes(struct("*"), df.schema))
    ).first()
    return n_rows <= broadcast_row_limit(spark) and size <= min(
        max_bytes, broadcast_byte_limit(spark)
    )


def broadcast_if_small(df: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Hint a broadcast join if ``df`` fits, otherwise a sort-merge join. ``df`` should be cheap to scan."""
    return (
        broadcast(df)
        if fits_broadcast(df, max_bytes)
        else allow_skew_split(df).hint("merge")
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join so it is computed once, and broadcast it if it is small enough."""
    return broadcast_if_small(checkpoint_reliably(df))


def anti_join(
    df: DataFrame,
    existing: DataFrame,
    keys: list[str],
    condition: Column | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Rows for which ``condition`` is not true are always kept.

    Disable ``hot_keys`` if ``df`` cannot have skewed keys: ``existing`` is then shuffled once instead of twice.
    """
    existing_keys = existing.select(
        *(col(key).alias(f"known_{key}") for key in keys)
    ).distinct()
    join_conditions = [col(key) == col(f"known_{key}") for key in keys] + (
        [] if condition is None else [condition]
    )
    return df.join(
        allow_skew_split(existing_keys) if hot_keys else existing_keys,
        join_conditions,
        "left_anti",
    )


def priority_union(
    primary: DataFrame, fallback: DataFrame, keys: list[str]
) -> DataFrame:
    """Return all rows of ``primary``, plus the rows of ``fallback`` whose key is not in ``primary``."""
    return primary.unionByName(anti_join(fallback, primary, keys))


def flag_if_exists(
    df: DataFrame, source: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``source``. The row count is preserved."""
    source_keys = prepare_lookup(source.select(*keys).dropna().distinct()).withColumn(
        flag_col, lit(True)
    )
    return df.join(source_keys, keys, "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], size: str, salt_by: str
) -> DataFrame:
    """Run a salted equi-join for keys that are skewed on both sides, where few input rows produce a large output.

    Both sides must include the key's ``size`` column. Right rows are hashed into tiles by ``salt_by``, and
    each left row is replicated to every tile of its key, so no task joins more than one tile of a key at a time.
    """
    n_tiles = ceil(col(size) / TILE_ROWS)
    replicated_left = left.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    salted_right = right.withColumn("tile", pmod(xxhash64(salt_by), n_tiles)).drop(size)
    repartitioned_left = replicated_left.repartition(
        shuffle_partitions(left.sparkSession), *keys, "tile"
    )
    # Force a sort-merge join: broadcasting the left side would undo its repartitioning.
    return repartitioned_left.join(salted_right.hint("merge"), [*keys, "tile"]).drop(
        "tile"
    )


def range_join(
    df: DataFrame, intervals: DataFrame, at: Column, start: str, end: str
) -> DataFrame:
    """Join each row to every interval that contains its timestamp ``at``.

    A plain ``between`` would compare every row with every interval. Exploding each interval into the years it
    overlaps enables a hash join, which suits calendar periods of weeks to years.
    """
    years = when(col(start) <= col(end), sequence(year(start), year(end)))
    intervals_by_year = intervals.withColumn("interval_year", explode(years))
    same_year = year(at) == col("interval_year")
    return df.join(intervals_by_year, same_year & is_in_effect(at, start, end)).drop(
        "interval_year"
    )


def join_followed_within(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_at: str,
    right_at: str,
    days: int,
) -> DataFrame:
    """Join each ``left`` row to the ``right`` rows with the same key that follow it by at most ``days``.

    Time is split into buckets of that length, and each left row joins only to its own bucket and the next. This
    splits skewed keys and keeps the number of comparisons proportional to the number of matches.
    """
    left_bucket, right_bucket = (
        floor(unix_date(cast_to_date(at)) / days) for at in (left_at, right_at)
    )
    return (
        left.withColumn("span", explode(array(left_bucket, left_bucket + 1)))
        .join(right.withColumn("span", right_bucket), [*keys, "span"])
        .where(
            (col(right_at) > col(left_at))
            & (col(right_at) <= shift_timestamp(left_at, days, "DAY"))
        )
        .drop("span")
    )


def point_in_time_join(
    df: DataFrame, versions: DataFrame, keys: list[str], at: str
) -> DataFrame:
    """Left join each row to every version of its key that is valid at ``at``. Unmatched rows appear once.

    If no key has more than ``MAX_DIRECT_JOIN_VERSIONS`` versions, each row is compared with all versions of its key.
    Otherwise a time bucket is added to the join key, so each timestamp is compared only with nearby versions.
    """
    if (
        not versions.groupBy(*keys)
        .count()
        .dropna()
        .where(col("count") > MAX_DIRECT_JOIN_VERSIONS)
        .isEmpty()
    ):
        matches = _join_versions_by_time_bucket(
            df.select(*keys, at).dropna().distinct(), versions, keys, at
        )
        return df.join(matches, [*keys, at], "left").select(
            *df.columns, *matches.drop(*keys, at).columns
        )
    aliases = {name: f"version_{name}" for name in [*keys, "valid_from", "valid_to"]}
    conditions = [col(key) == col(aliases[key]) for key in keys]
    conditions.append(is_in_effect(col(at), aliases["valid_from"], aliases["valid_to"]))
    return df.join(versions.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _join_versions_by_time_bucket(
    timestamps: DataFrame, versions: DataFrame, keys: list[str], at: str
) -> DataFrame:
    """Match timestamps to their valid versions using an equi-join on time buckets.

    Bucket widths are 8^n microseconds. Each version uses the smallest width above its duration and is assigned to
    the one or two buckets it overlaps, so at most nine disjoint versions share a bucket. Each timestamp probes its
    own bucket at every width that its key uses.
    """
    duration = to_microseconds("valid_to") - to_microseconds("valid_from")
    with_width = versions.where(duration >= 0).withColumn(
        "cell_bits", (ceil(length(F.bin(duration)) / 3) * 3).cast("int")
    )

    def to_bucket(time_col: str) -> Column:
        return call_function("shiftright", to_microseconds(time_col), col("cell_bits"))

    bucketed = with_width.withColumn(
        "cell", explode(sequence(to_bucket("valid_from"), to_bucket("valid_to")))
    )
    probes = timestamps.join(
        allow_skew_split(with_width.select(*keys, "cell_bits").distinct()), keys
    ).withColumn("cell", to_bucket(at))
    candidates = probes.join(bucketed, [*keys, "cell_bits", "cell"])
    return candidates.where(is_in_effect(col(at))).drop(
        "cell_bits", "cell", "valid_from", "valid_to"
    )
