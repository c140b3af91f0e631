"""Binary files of token ids that a training job can memory-map.

::

    <location>/manifest/     Parquet: each shard's name, doc id range and global token offset
    <location>/<shard>.bin   the token ids of consecutive documents, little-endian, two or four bytes each
    <location>/<shard>.idx   a header, then the document boundaries and the doc ids, both Elias-Fano encoded

Each task attempt writes to unique file names. The manifest is written last and lists only the files of successful
attempts, so a lost executor leaves at most some orphan files that are never read. The location must be shared by
the executors, on a file system that Arrow also supports: a mount, HDFS, S3 or GCS.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.tasks import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    broadcast_factory,
    slice_by_size,
    sanitize_text,
    slice_texts,
)
from tillroll.llm.vocabularies import (
    PreTokenizer,
    supports_per_word_encoding,
    load_tokenizer,
    read_tokenizer_file,
)
from tillroll.llm.words import WordCache, DictionaryEncodedWords
from tillroll.operators.ordered import OrderedGroups
from tillroll.sources.folders import Folder

_MAGIC = b"TOKENIDX"
# Magic bytes, bytes per token id, number of leading documents with a null id, and the smallest doc id.
_HEADER_FORMAT = "<8sIIq"
_MANIFEST_SCHEMA = "task int, part int, shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_MAX_SHARD_DOCS = 1 << 18
_READ_BATCH_TOKENS = 1 << 21


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text encodes as just ``end_id``. Null doc ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. A shard is closed after the document that brings it to ``shard_tokens``, so documents never
    span shards. Empty input produces an empty manifest. Raises ``FileExistsError`` if a manifest already exists.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.has("manifest"):
        raise FileExistsError(f"{location} already holds token files")
    definition = read_tokenizer_file(tokenizer_file)
    get_encoder = broadcast_factory(
        spark, IdEncoder, definition, supports_per_word_encoding(definition), end_id
    )
    uri = folder.uri
    schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        records = chain.from_iterable(
            zip(
                batch["doc_id"][row_slice].to_pylist(),
                get_encoder().encode(batch["text"][row_slice]),
                strict=True,
            )
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        for part, first in enumerate(records):
            shard = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
            stats = _write_shard(
                _get_filesystem(uri),
                shard,
                chain([first], records),
                get_encoder().width,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "shard": shard} | stats], schema
            )

    # The last key acts as a salt, so even identical rows can be spread across tasks.
    keys = ["doc_id", "text_hash", "origin"]
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    shards = (
        texts.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    OrderedGroups.of(shards, [], ["task", "part"]).sum_before(
        "start", "n_tokens"
    ).rows.write.parquet(f"{uri}/manifest")


def read_token_files(
    spark: SparkSession,
    location: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, where ``start`` is its global token offset.

    ``between`` is an inclusive doc id range; only overlapping shards are opened and only matching documents read.
    ``ids`` is an array, or with ``as_bytes`` a binary value of little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, location).uri
    shards = spark.read.parquet(f"{uri}/manifest")
    if between:
        shards = shards.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                _get_filesystem(uri), row["shard"], row["start"], between, as_bytes
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        shards.select("shard", "start")
        .repartition(max(shards.count(), 1))
        .mapInArrow(read_partition, schema)
    )


class IdEncoder:
    """Encodes texts as packed token ids. Caches frequent words if the tokenizer supports per-word encoding."""

    def __init__(self, definition: bytes, by_word: bool, end_id: int):
        self._tokenizer = load_tokenizer(definition)
        self._merge = self._tokenizer.model.tokenize
        self._pre_tokens = PreTokenizer(self._tokenizer).parts if by_word else None
        self.width = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = self._pack([end_id])
        self._encoded = WordCache(self._encode_word, pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._pre_tokens is None:
            return [self._encode_whole(text) + self._end for text in texts.to_pylist()]
        words = DictionaryEncodedWords.of(texts)
        data, offsets = words.joined(self._encoded.each(words.distinct))
        return [
            data[start:stop].tobytes() + self._end for start, stop in pairwise(offsets)
        ]

    def _encode_word(self, word: str) -> bytes:
        pre_tokens = self._pre_tokens(word)
        if pre_tokens is None:
            return self._encode_whole(word)
        return self._pack(
            [token.id for pre_token in pre_tokens for token in self._merge(pre_token)]
        )

    def _encode_whole(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, token_ids: list[int]) -> bytes:
        return struct.pack(
            f"<{len(token_ids)}{'H' if self.width == 2 else 'I'}", *token_ids
        )


@dataclass(frozen=True)
class ShardIndex:
    """The contents of an ``.idx`` file. Document i spans the tokens from boundary i to boundary i + 1, exclusive."""

    width: int
    n_unnamed: int
    first_doc_id: int
    boundaries: EliasFano
    id_steps: EliasFano

    @classmethod
    def of(cls, width: int, doc_ids: list[int | None], lengths: list[int]) -> Self:
        n_null_ids = doc_ids.count(None)
        first_doc_id = doc_ids[n_null_ids] if n_null_ids < len(doc_ids) else 0
        id_offsets = EliasFano.of(
            [doc_id - first_doc_id for doc_id in doc_ids[n_null_ids:]]
        )
        return cls(
            width,
            n_null_ids,
            first_doc_id,
            EliasFano.of(lengths_to_offsets(lengths)),
            id_offsets,
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        magic, *header = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("Not an index of token files")
        return cls(*header, EliasFano.read(stream), EliasFano.read(stream))

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.width, self.n_unnamed, self.first_doc_id
        )
        return header + self.boundaries.to_bytes() + self.id_steps.to_bytes()

    def documents(
        self, between: tuple[int, int] | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the positions and ids of the documents, optionally filtered to an inclusive id range."""
        non_null_ids = (
            self.id_steps.at(np.arange(self.id_steps.count)).view(np.int64)
            + self.first_doc_id
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(self.n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )
        if between is None:
            return np.arange(len(doc_ids)), doc_ids
        positions = self.n_unnamed + np.flatnonzero(
            (non_null_ids >= between[0]) & (non_null_ids <= between[1])
        )
        return positions, doc_ids.take(positions)


def _get_filesystem(uri: str) -> FileSystem:
    fs, path = FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
    return SubTreeFileSystem(path, fs)


def _write_shard(
    fs: FileSystem,
    shard: str,
    records: Iterator[tuple[int | None, bytes]],
    width: int,
    shard_tokens: int,
) -> dict:
    """Write documents from the iterator until the shard is full, and return its manifest entry."""
    doc_ids, lengths, n_tokens = [], [], 0
    fs.base_fs.create_dir(fs.base_path)
    with fs.open_output_stream(f"{shard}.bin", buffer_size=1 << 20) as out:
        for doc_id, token_bytes in records:
            out.write(token_bytes)
            doc_ids.append(doc_id)
            lengths.append(len(token_bytes) // width)
            n_tokens += lengths[-1]
            if n_tokens >= shard_tokens or len(doc_ids) == _MAX_SHARD_DOCS:
                break
    index = ShardIndex.of(width, doc_ids, lengths)
    with fs.open_output_stream(f"{shard}.idx") as out:
        out.write(index.to_bytes())
    first_doc_id = None if doc_ids[-1] is None else index.first_doc_id
    return {
        "first_doc_id": first_doc_id,
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _read_shard(
    fs: FileSystem,
    shard: str,
    shard_start: int,
    between: tuple[int, int] | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    with fs.open_input_stream(f"{shard}.idx") as stream:
        index = ShardIndex.read(stream)
    positions, doc_ids = index.documents(between)
    if not len(positions):
        return
    boundaries = index.boundaries.at(np.append(positions, positions[-1] + 1)).astype(
        np.int64
    )
    with fs.open_input_file(f"{shard}.bin") as data_file:
        if data_file.size() < boundaries[-1] * index.width:
            raise ValueError(f"{shard}.bin is shorter than its index says")
        for row_slice in slice_by_size(np.diff(boundaries), _READ_BATCH_TOKENS):
            bounds = boundaries[row_slice.start : row_slice.stop + 1]
            data = data_file.read_at(
                (bounds[-1] - bounds[0]) * index.width, bounds[0] * index.width
            )
            values, offsets = np.frombuffer(data, f"<u{index.width}").astype(
                "<i4"
            ), np.int32(bounds - bounds[0])
            if as_bytes:
                buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(values)]
                token_ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
            else:
                token_ids = pa.ListArray.from_arrays(offsets, values)
            columns = [
                doc_ids[row_slice],
                shard_start + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
