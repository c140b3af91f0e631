"""Encoding and decoding with unigram or BPE SentencePiece models.

The sentencepiece library loads the model and normalises the text. Segmentation uses the streaming search in
``viterbi``, which produces the same ids as the library. None of these operations requires a shuffle.
"""

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillroll.llm.tasks import (
    SLICE_BYTES,
    BoundedCache,
    map_text_batches,
    lengths_to_offsets,
    broadcast_factory,
    slice_by_size,
)
from tillroll.llm.viterbi import MergeLattice, UnigramLattice
from tillroll.llm.vocabularies import read_tokenizer_file
from tillroll.llm.words import (
    WHITESPACE_CHARS,
    PUNCTUATION_CHARS,
    WordCache,
    DictionaryEncodedWords,
)

_SPACE_MARKER = "▁"
_SPLIT_PATTERN = re.compile(
    rf"(?<=[^{_SPACE_MARKER}])[{_SPACE_MARKER}{WHITESPACE_CHARS}]|(?<=[A-Za-z])[{PUNCTUATION_CHARS}]"
)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each document as ``(doc_id, ids)``, without BOS or EOS ids. Null and empty texts produce no ids."""
    get_codec = _broadcast_codec(docs.sparkSession, model_file)
    return docs.select(
        "doc_id",
        map_text_batches(
            "text", lambda texts: get_codec().encode(texts), "array<int>"
        ).alias("ids"),
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids are treated
    as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_file)

    def decode_batch(ids: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.list_value_length(ids).to_numpy(), SLICE_BYTES // 4)
        return pa.concat_arrays([get_codec().decode(ids[rows]) for rows in slices])

    ids = coalesce(col("ids"), F.array()).try_cast("array<int>")
    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "string")(ids).alias("text")
    )


def encode_and_verify(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each document and check that it decodes to the same text. Return ``(doc_id, ids, n_tokens, round_trip)``.

    The round trip fails if normalisation changes the text, if the model has no piece for a character, or if the text
    contains U+2581, which SentencePiece treats as a space.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        is_lossless = pc.equal(get_codec().decode(ids), texts)
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [ids, n_tokens, is_lossless], ["ids", "n_tokens", "round_trip"]
        )

    result = map_text_batches(
        "text",
        encode_and_verify_batch,
        "ids array<int>, n_tokens long, round_trip boolean",
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model."""

    def __init__(
        self,
        model: bytes,
        is_bpe: bool,
        add_dummy_prefix: bool,
        trim_whitespace: bool,
        unk_surface: str,
    ):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._adds_blank = add_dummy_prefix
        self._trims_blanks = trim_whitespace
        scores, surfaces = {}, []
        self._byte_ids = {}
        self._piece_ids = BoundedCache(self._spell_in_bytes)
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif processor.is_unknown(piece_id):
                surfaces.append(unk_surface.encode())
            elif processor.is_control(piece_id):
                surfaces.append(b"")
            else:
                scores[piece] = processor.get_score(piece_id)
                self._piece_ids[piece] = array("i", [piece_id]).tobytes()
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self.lattice = MergeLattice(scores) if is_bpe else UnigramLattice(scores)
        # Every lattice path passes through a boundary that no piece spans, so words can be segmented once and cached.
        spanned_delimiters = {
            char.replace(_SPACE_MARKER, " ")
            for piece in scores
            for char in _SPLIT_PATTERN.findall(piece)
        }
        self._marks = "".join(
            char
            for char in WHITESPACE_CHARS + PUNCTUATION_CHARS
            if char not in spanned_delimiters
        )
        self._encoded = WordCache(self._encode_word, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised_texts = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        words = DictionaryEncodedWords.of(
            pa.array(normalised_texts, pa.string()), self._marks
        )
        id_bytes, byte_offsets = words.joined(self._encoded.each(words.distinct))
        ids = pa.ListArray.from_arrays(
            np.int32(byte_offsets // 4), id_bytes.view(np.int32)
        )
        if self._byte_ids:
            return ids
        return pa.array(
            [self._fuse_unknowns(row.values.to_numpy()) for row in ids], ids.type
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self._surfaces)),
            self._model.unk_id(),
            flat_ids,
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy()).astype(
            np.int32
        )
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        ).to_pylist()
        prefix_lengths = map(self._leading_blanks, np.split(flat_ids, offsets[1:-1]))
        return pa.array(
            [
                text[n:].decode(errors="replace")
                for text, n in zip(raw_texts, prefix_lengths)
            ],
            pa.string(),
        )

    def _leading_blanks(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: the dummy prefix, or all of them if the model trims whitespace."""
        n_spaces = 0
        for piece_id in map(int, ids if self._adds_blank or self._trims_blanks else ()):
            if not self._model.is_control(piece_id):
                piece = self._model.id_to_piece(piece_id)
                n_spaces += piece.startswith(_SPACE_MARKER)
                if piece != _SPACE_MARKER or not self._trims_blanks:
                    break
        return n_spaces

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            map(
                self._piece_ids.__getitem__,
                self.lattice.segment(word.replace(" ", _SPACE_MARKER)),
            )
        )

    def _fuse_unknowns(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._model.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def _spell_in_bytes(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character using byte fallback.

        If the model has no byte pieces, this returns unknown ids, and ``encode`` merges consecutive ones into one.
        """
        return array(
            "i",
            [
                self._byte_ids.get(byte, self._model.unk_id())
                for byte in character.encode()
            ],
        ).tobytes()


def get_codec_settings(model: bytes) -> tuple[bool, bool, bool, str]:
    """Return the ``PieceCodec`` arguments that follow ``model``. Raise ``ValueError`` for unsupported models."""
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer = model_proto.trainer_spec
    normaliser = model_proto.normalizer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if trainer.treat_whitespace_as_suffix or not normaliser.escape_whitespaces:
        raise ValueError(
            f"Only models that start words with {_SPACE_MARKER} are supported"
        )
    if any(
        piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model_proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    return (
        trainer.model_type == trainer.BPE,
        normaliser.add_dummy_prefix,
        normaliser.remove_extra_whitespaces,
        trainer.unk_surface,
    )


def _broadcast_codec(spark: SparkSession, model_file: str) -> Callable[[], PieceCodec]:
    model = read_tokenizer_file(model_file)
    return broadcast_factory(spark, PieceCodec, model, *get_codec_settings(model))
