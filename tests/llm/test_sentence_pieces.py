from functools import cache
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    collect_sorted,
    documents,
    load_test_texts,
    with_conflicting_columns,
)
from tillroll.llm.queries import PIECE_MODEL
from tillroll.llm.sentence_pieces import (
    PieceCodec,
    get_codec_settings,
    decode,
    encode,
    encode_and_verify,
)
from tillroll.llm.viterbi import MergeLattice, UnigramLattice
from tillroll.llm.vocabularies import read_tokenizer_file, get_tokenizer_path

MODEL_PATH = get_tokenizer_path(PIECE_MODEL)
VOCABULARY_STRATEGY = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1).map(float)
).map(lambda pieces: pieces | {"a": -5.0, "b": -6.0})


def make_unigram_model() -> ModelProto:
    """Build a synthetic unigram model without byte fallback.

    One piece spans a space, and no two sets of pieces have the same total score.
    """
    model = ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for rank, piece in enumerate(
        ["▁", "a", "b", "ab", "ba", "▁a", "aab", "b▁a", "abab"]
    ):
        model.pieces.add(piece=piece, score=-1 - 2.0**-rank)
    return model


@cache
def codec_and_library(kind):
    model = (
        read_tokenizer_file(MODEL_PATH)
        if kind == "bpe"
        else make_unigram_model().SerializeToString()
    )
    return PieceCodec(model, *get_codec_settings(model)), SentencePieceProcessor(
        model_proto=model
    )


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@settings(deadline=None)
@given(VOCABULARY_STRATEGY, st.text("ab", max_size=12))
def test_streaming_unigram_segmentation_is_optimal(scores, text):
    pieces = list(UnigramLattice(scores).segment(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == max(
        sum(map(scores.get, path)) for path in enumerate_segmentations(text, scores)
    )


@settings(max_examples=300, deadline=None)
@given(VOCABULARY_STRATEGY, st.text("abc", max_size=40))
def test_streaming_bpe_segmentation_matches_full_text_merging(scores, text):
    pieces = list(text)
    while merge_candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        best_index = max(
            merge_candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]]
        )
        pieces[best_index : best_index + 2] = [
            pieces[best_index] + pieces[best_index + 1]
        ]
    assert list(MergeLattice(scores).segment(text)) == pieces


def test_infinite_input_is_segmented_with_bounded_lookahead():
    lattice = codec_and_library("bpe")[0].lattice
    consumed_chars = []
    committed_length = 0
    characters = (
        consumed_chars.append(character) or character
        for character in cycle("thequickbrownfoxjumps")
    )
    for piece in islice(lattice.segment(characters), 2000):
        committed_length += len(piece)
        assert len(consumed_chars) - committed_length <= 2 * lattice.window


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=400, deadline=None)
@given(text=st.text("ab  c") | st.text("the rain\n\r;.,_▁  ") | st.text())
def test_encode_and_decode_match_sentencepiece(kind, text):
    codec, reference = codec_and_library(kind)
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert codec.decode(ids).to_pylist() == [reference.decode(reference.encode(text))]


def test_round_trip_preserves_document_text(spark):
    texts, (_, reference) = load_test_texts(), codec_and_library("bpe")
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    verified_rows = collect_sorted(encode_and_verify(docs, MODEL_PATH))
    assert [row.ids for row in verified_rows] == [
        reference.encode(text or "") for text in texts
    ]
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in verified_rows)
    assert [
        row.text for row in collect_sorted(decode(encode(docs, MODEL_PATH), MODEL_PATH))
    ] == [text or "" for text in texts]


def test_literal_whitespace_marker_is_flagged_as_round_trip_failure(spark):
    verified_df = encode_and_verify(
        documents(spark, ["a▁b", "a b", "a b"], [None, 1, 1]).coalesce(1), MODEL_PATH
    )
    assert_rows(
        verified_df.select("doc_id", "round_trip"),
        [(None, False), (1, True), (1, True)],
    )


def test_decode_handles_edge_case_ids(spark):
    word_id, byte_id = codec_and_library("bpe")[1].piece_to_id(["▁the", "<0xFF>"])
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, 2]),
        (3, [word_id, None, -1, 32_000]),
        (4, [byte_id]),
    ]
    decoded_df = decode(
        make_dataframe(spark, rows, "doc_id long, ids array<long>").coalesce(1),
        MODEL_PATH,
    )
    assert [row.text for row in collect_sorted(decoded_df)] == [
        "",
        "",
        "the",
        "the ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_rejects_model_with_user_defined_pieces():
    model = make_unigram_model()
    model.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        get_codec_settings(model.SerializeToString())
