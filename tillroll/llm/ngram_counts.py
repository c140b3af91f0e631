"""Compute corpus-wide counts for the n-grams in each corpus slice, without holding the full table on one machine.

Each slice counts its distinct n-grams and range-partitions them by key into a few hundred compressed request blocks.
A task aggregates the blocks of a few hundred slices for one key range. If that covers all slices, it responds to each
block with the totals, in request order. Otherwise it splits its partial sums into finer key ranges and sends them as
requests to the next level.

At any scale, a task holds about as many entries as one slice, blocks stay large, and even the most frequent n-gram
is a single entry per block. Two levels handle a terabyte of text, and three half a petabyte. All counts are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tillroll.llm.tasks import lengths_to_offsets

# A request block has a row of ascending keys and one row per count type. A response block has only the count rows.
BLOCKS_SCHEMA = "bucket long, sender long, block binary"


def pack(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix. Bytes are grouped by significance first, since most of them are zero."""
    byte_planes = np.ascontiguousarray(matrix, "<i8").view(np.uint8).reshape(-1, 8).T
    return bytes([len(matrix)]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        8, -1
    )
    return np.stack(byte_planes, axis=1).view("<i8").reshape(block[0], -1)


@dataclass(frozen=True)
class Exchange:
    """A multi-level shuffle. Each of the remaining ``levels`` splits keys and merges senders by a factor of ``ways``."""

    levels: int
    ways: int
    finest_width: int

    @classmethod
    def between(cls, n_senders: int, key_bits: int, max_fanout: int) -> Self:
        levels = max(math.ceil(math.log(n_senders or 1, max_fanout)), 1)
        fanout = max(math.ceil(n_senders ** (1 / levels)), 1)
        return cls(levels, fanout, (1 << key_bits) // fanout**levels + 1)

    def questions(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition a sender's ascending keys and their counts into one request block per bucket."""
        buckets, bucket_starts = np.unique(
            keys // (self.finest_width * self.n_groups), return_index=True
        )
        blocks = [
            pack(part)
            for part in np.split(np.vstack([keys, counts]), bucket_starts[1:], axis=1)
        ]
        return pa.table(
            {
                "bucket": buckets,
                "sender": np.full(len(buckets), sender),
                "block": blocks,
            }
        )

    def pass_on(self, blocks: pa.Table) -> pa.Table:
        """Aggregate one group's blocks from the previous level into requests for this level."""
        keys, sums, _ = _merge(blocks)
        return self.questions(blocks["group"][0].as_py(), keys, sums)

    @property
    def n_groups(self) -> int:
        return self.ways ** (self.levels - 1)


def aggregate_block_counts(requests: DataFrame, exchange: Exchange) -> DataFrame:
    """For each request block, return the total counts of its keys across all blocks."""
    group = pmod(xxhash64("sender"), lit(exchange.n_groups))
    groups = requests.withColumn("group", group).groupBy("bucket", "group")
    if exchange.levels == 1:
        return groups.applyInArrow(
            lambda blocks: _build_count_responses(blocks, None), BLOCKS_SCHEMA
        )
    next_level = replace(exchange, levels=exchange.levels - 1)
    responses = aggregate_block_counts(
        groups.applyInArrow(lambda blocks: next_level.pass_on(blocks), BLOCKS_SCHEMA),
        next_level,
    )
    responses = responses.withColumn("parent", expr(f"bucket DIV {exchange.ways}"))
    return groups.cogroup(responses.groupBy("parent", "sender")).applyInArrow(
        _build_count_responses, BLOCKS_SCHEMA
    )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack all responses for one sender into totals aligned with its keys."""
    return np.hstack(list(_unpack_blocks(responses.sort_by("bucket"))))


def _unpack_blocks(blocks: pa.Table) -> Iterator[np.ndarray]:
    return (unpack(block.as_py()) for block in blocks["block"])


def _merge(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each block's indices into those keys."""
    matrices = list(_unpack_blocks(blocks))
    requested_keys, *counts = np.hstack(matrices)
    keys, key_indices = np.unique(requested_keys, return_inverse=True)
    sums = np.array([np.bincount(key_indices, row) for row in counts], np.int64)
    return (
        keys,
        sums,
        np.split(
            key_indices,
            lengths_to_offsets([matrix.shape[1] for matrix in matrices])[1:-1],
        ),
    )


def _forward_partial_counts(blocks: pa.Table) -> pa.Table:
    keys, sums, _ = _merge(blocks)
    block = [pack(np.vstack([keys, sums]))]
    return pa.table(
        {"bucket": blocks["bucket"][:1], "sender": blocks["group"][:1], "block": block}
    )


def _build_count_responses(blocks: pa.Table, passed_back: pa.Table | None) -> pa.Table:
    _, sums, indices_by_block = _merge(blocks)
    totals = sums if passed_back is None else unpack_totals(passed_back)
    responses = [pack(totals[:, key_indices]) for key_indices in indices_by_block]
    return pa.table(
        {"bucket": blocks["bucket"], "sender": blocks["sender"], "block": responses}
    )
