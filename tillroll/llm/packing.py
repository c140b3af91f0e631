"""Best-fit packing of documents into training sequences, keeping related documents in separate sequences.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than a sequence are
split. The pieces are hash-partitioned into shards, so even the largest source or cluster is evenly distributed.
Each shard is packed independently, longest pieces first. Only lengths are shuffled, never document text.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from tillroll.functions.logic import total
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.schemas import columns

_COPY_BATCH_SIZE = 65_536
_PLACEMENT_COLUMNS = ("bin_id", "bin_offset", "bin_tokens")


def pack_documents(
    doc_lengths: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Pack documents, given as ``(doc_id, n_tokens, source, cluster_id)``, into bins of ``capacity`` tokens.

    The result has one row per piece: ``doc_id``, ``piece`` (from 0), its ``token_start`` in the document, ``n_tokens``,
    ``source``, ``cluster_id``, then its ``bin_id``, its ``bin_offset`` and the ``bin_tokens`` of the whole bin.

    No bin contains two pieces from the same source or duplicate cluster. A null source or cluster never conflicts,
    so pass null to disable either constraint. A document with a null, zero or negative length yields one empty piece.
    Duplicate rows are packed separately. Pieces of equal length are placed in id order, and the result does not
    depend on input partitioning. Larger shards pack slightly more efficiently but take longer.
    """
    if capacity < 1:
        raise ValueError("A bin must hold at least one token")
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    docs = doc_lengths.groupBy("doc_id", n_tokens, "source", "cluster_id").agg(
        F.count("*").alias("copies")
    )
    docs = checkpoint_reliably(
        docs.withColumn("n_pieces", greatest(ceil(col("n_tokens") / capacity), lit(1)))
    )
    n_shards = (
        docs.agg(total(col("n_pieces") * col("copies"))).first()[0] // shard_pieces + 1
    )

    exploded = _explode_copies(docs).withColumn(
        "piece", explode(sequence(lit(0), col("n_pieces") - 1))
    )
    start = col("piece") * capacity
    length = least(col("n_tokens") - start, lit(capacity)).alias("n_tokens")
    pieces = exploded.select(
        "doc_id",
        "piece",
        start.alias("token_start"),
        length,
        "source",
        "cluster_id",
        "copy",
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.drop("n_tokens").columns),
    ]
    pieces = pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(n_shards)))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _move_largest_group_first(shard.sort_by(sort_keys))
        placements = best_fit(
            *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")),
            capacity,
        )
        shard_id = shard["shard"][0].as_py()
        rows = [
            (shard_id + bin_.number * n_shards, offset, capacity - bin_.residual)
            for bin_, offset in placements
        ]
        for name, values in zip(
            _PLACEMENT_COLUMNS, zip(*rows, strict=True), strict=True
        ):
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard

    output_schema = columns(
        pieces.schema, **dict.fromkeys(_PLACEMENT_COLUMNS, LongType())
    )
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .drop("copy", "shard")
    )


def fill_sequences(plan: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build the sequences of a packing plan as ``(bin_id, ids, starts)``, where ``starts`` holds the piece offsets.

    ``encoded`` holds the ``(doc_id, ids)`` whose lengths were packed, and each doc id must identify one document.
    Pieces whose doc id is null or missing from ``encoded`` are dropped.
    """
    pieces = plan.join(encoded.select("doc_id", "ids"), "doc_id")
    piece = struct(
        "bin_offset", F.slice("ids", col("token_start") + 1, "n_tokens").alias("ids")
    )
    pieces_by_bin = pieces.select("bin_id", piece.alias("piece")).groupBy("bin_id")
    bins = pieces_by_bin.agg(sort_array(collect_list("piece")).alias("pieces"))
    return bins.select(
        "bin_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.bin_offset").alias("starts"),
    )


@dataclass
class Bin:
    """The packing state of one bin. ``sources`` and ``clusters`` are bitmasks of the labels it contains."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[Bin, int]]:
    """Assign each item in order to the tightest compatible bin, the oldest on ties. Return its bin and offset."""
    bins_by_residual: list[tuple[int, int, Bin]] = []
    placements = []
    for size, source_mask, cluster_mask in zip(
        sizes,
        _build_conflict_masks(sources),
        _build_conflict_masks(clusters),
        strict=True,
    ):
        for index in range(
            bisect_left(bins_by_residual, (size,)), len(bins_by_residual)
        ):
            bin_ = bins_by_residual[index][2]
            if not (bin_.sources & source_mask or bin_.clusters & cluster_mask):
                del bins_by_residual[index]
                break
        else:
            bin_ = Bin(len(bins_by_residual), capacity)
        placements.append((bin_, capacity - bin_.residual))
        bin_.residual -= size
        bin_.sources |= source_mask
        bin_.clusters |= cluster_mask
        insort(bins_by_residual, (bin_.residual, bin_.number, bin_))
    return placements


def _move_largest_group_first(pieces: pa.Table) -> pa.Table:
    """Move the pieces of the largest source or cluster to the front.

    Each of these pieces needs a separate bin. If placed late, the compatible bins would already be full, forcing new
    bins with no remaining pieces to fill them.
    """
    groups = [
        (name, label)
        for name in ("source", "cluster_id")
        for label in pieces[name].drop_null().to_pylist()
    ]
    if not groups:
        return pieces
    (name, most_common_label), _ = Counter(groups).most_common(1)[0]
    labels = pieces[name].to_pylist()
    return pieces.take(
        sorted(range(len(labels)), key=lambda row: labels[row] != most_common_label)
    )


def _build_conflict_masks(labels: Sequence[Hashable]) -> list[int]:
    """Map each repeated label to its own bit. Nulls and labels that occur once cannot conflict and map to 0."""
    repeated_labels = [
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    ]
    masks = {label: 1 << position for position, label in enumerate(repeated_labels)}
    return [masks.get(label, 0) for label in labels]


def _explode_copies(docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` numbered rows, so that duplicates hash differently.

    Exploding in two steps bounds the size of the intermediate arrays.
    """
    last_index = col("copies") - 1
    batches = docs.withColumn(
        "run", explode(sequence(lit(0), last_index, lit(_COPY_BATCH_SIZE)))
    )
    return batches.withColumn(
        "copy",
        explode(sequence("run", least(last_index, col("run") + _COPY_BATCH_SIZE - 1))),
    )
