"""Lookup tables, such as a catalogue, in which many keys share a few distinct combinations of values."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from tillroll.functions.logic import all_not_null
from tillroll.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    fits_broadcast,
    allow_skew_split,
)
from tillroll.operators.spreading import exceeds_shuffle_capacity, repartition_for_size
from tillroll.session import broadcast_row_limit, packed_byte_limit
from tillroll.sources.folders import checkpoint_reliably

_KIND = "lookup_kind"
_PACK = "lookup_pack"
_ENTRIES = "lookup_entries"
_KEYS_PER_PACK = 16
_ENTRY_BYTES = 16


class Lookup:
    """A lookup table with an integer join ``key``, prepared once and reused across joins.

    A small table is broadcast directly. A larger one is dictionary-encoded: keys with identical rows share a numeric
    ID (their "kind"). The key-to-ID pairs are packed into small maps and broadcast, so the other side still needs
    no shuffle by key. It is shuffled only if the packed maps exceed the session's limits.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.rows = checkpoint_reliably(df)
        self.is_small = fits_broadcast(self.rows)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        together: Sequence[Column | str] = (),
        n_rows: int | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup with an inner, left, semi or anti join.

        ``together`` lists the keys that the result will be grouped by. If either side is large, ``df`` is
        repartitioned by them while it holds only the encoded ID, before decoding adds columns and rows. This
        requires counting ``df``, unless ``n_rows`` is given.
        """
        if together and n_rows is None:
            n_rows = df.count()
        if self.is_small and not (together and self.spreads(n_rows)):
            return df.join(broadcast(self.rows), self.key, how)
        encoded = self._with_kind(df).select(
            self.key, *df.drop(self.key).columns, _KIND
        )
        if together:
            encoded = repartition_for_size(encoded, n_rows, *together)
        return encoded.join(self._values, _KIND, how).drop(_KIND)

    def spreads(self, n_rows: int) -> bool:
        """Return whether joining ``n_rows`` rows repartitions them by the ``together`` keys."""
        return not self.is_small or exceeds_shuffle_capacity(
            self.rows.sparkSession, n_rows
        )

    def _with_kind(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        if self._n_packs > broadcast_row_limit(
            spark
        ) or self._n_keys * _ENTRY_BYTES > packed_byte_limit(spark):
            return df.join(
                allow_skew_split(self._key_kinds).hint("merge"), self.key, "left"
            )
        with_packs = df.withColumn(_PACK, self._pack()).join(
            broadcast(self._packs), _PACK, "left"
        )
        return with_packs.withColumn(_KIND, try_element_at(_ENTRIES, col(self.key)))

    def _by_key(self) -> DataFrame:
        entries = sort_array(collect_list(struct(*self.rows.drop(self.key).columns)))
        return (
            self.rows.where(all_not_null(self.key))
            .groupBy(self.key)
            .agg(entries.alias(_ENTRIES))
        )

    def _pack(self) -> Column:
        return pmod(xxhash64(col(self.key).cast("long")), lit(self._n_packs))

    @cached_property
    def _kinds(self) -> DataFrame:
        # Checkpoint the non-deterministic IDs so that the key and value tables stay consistent.
        distinct_entries = self._by_key().select(_ENTRIES).distinct()
        return checkpoint_reliably(
            distinct_entries.withColumn(_KIND, monotonically_increasing_id())
        )

    @cached_property
    def _values(self) -> DataFrame:
        return prepare_lookup(self._kinds.select(_KIND, inline(_ENTRIES)))

    @cached_property
    def _key_kinds(self) -> DataFrame:
        return checkpoint_reliably(
            self._by_key()
            .join(broadcast_if_small(self._kinds), _ENTRIES)
            .drop(_ENTRIES)
        )

    @cached_property
    def _n_keys(self) -> int:
        return self._key_kinds.count()

    @property
    def _n_packs(self) -> int:
        return max(math.ceil(self._n_keys / _KEYS_PER_PACK), 1)

    @cached_property
    def _packs(self) -> DataFrame:
        entries = map_from_entries(collect_list(struct(self.key, _KIND)))
        return checkpoint_reliably(
            self._key_kinds.groupBy(self._pack().alias(_PACK)).agg(
                entries.alias(_ENTRIES)
            )
        )
