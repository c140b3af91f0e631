import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from tests.compare import assert_rows, get_sample_data_dir
from tests.llm.corpus import (
    collect_sorted,
    documents,
    read_sample_rows,
    load_test_texts,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import FRAGMENTS
from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_checksums
from tillroll.llm.token_files import IdEncoder, read_token_files, write_token_files
from tillroll.llm.vocabularies import read_tokenizer_file, get_tokenizer_path
from tillroll.session import session_settings

WORD_TOKENIZER_PATH = get_tokenizer_path(WORD_TOKENIZER)


def reference_token_ids(texts, tokenizer_path=WORD_TOKENIZER_PATH):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=400).map(sorted)
)
def test_elias_fano_supports_random_access_after_round_trip(values):
    deserialized = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    assert deserialized.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


@pytest.mark.parametrize("one_gap", [1, 10**9])
def test_elias_fano_overhead_is_under_three_bits_per_value(one_gap):
    gaps = np.random.default_rng(1).integers(1, 2000, 20_000)
    gaps[777] = one_gap
    values = np.cumsum(gaps)
    encoded = EliasFano.of(values)
    assert (encoded.at(np.arange(len(values))) == values).all()
    assert 8 * len(encoded.to_bytes()) / len(values) < math.log2(gaps.mean()) + 3


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).at([2])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_files_contain_reference_ids_in_document_order(
    spark, as_if_huge, tmp_path, name
):
    texts = load_test_texts()
    output_dir = tmp_path / "token files"
    doc_ids = [-(2**63), *range(-5, len(texts) - 7), 2**63 - 1]
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1])
    ).repartition(3)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path(name), 2, shard_tokens=20_000
        )

    expected = reference_token_ids(texts, get_tokenizer_path(name))
    offsets = list(accumulate(map(len, expected), initial=0))[:-1]
    actual = [
        tuple(row) for row in collect_sorted(read_token_files(spark, str(output_dir)))
    ]
    assert actual == list(
        zip(doc_ids, offsets, map(len, expected), expected, strict=True)
    )
    shard_paths = sorted(output_dir.glob("*.bin"))
    assert len(shard_paths) > 8
    assert np.concatenate(
        [np.memmap(path, "<u2") for path in shard_paths]
    ).tolist() == sum(expected, [])


def test_per_word_encoding_matches_reference_tokenizer():
    encoder = IdEncoder(
        read_tokenizer_file(WORD_TOKENIZER_PATH), by_word=True, end_id=2
    )
    reference = Tokenizer.from_file(WORD_TOKENIZER_PATH)

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
    def assert_matches_reference(text):
        expected = [*reference.encode(text, add_special_tokens=False).ids, 2]
        assert (
            np.frombuffer(
                encoder.encode(pa.array(["before", text, ""])[1:])[0], "<u2"
            ).tolist()
            == expected
        )

    assert_matches_reference()


def test_sorts_null_ids_first_and_preserves_duplicate_rows(spark, tmp_path):
    write_token_files(
        documents(spark, ["a", "a", None, "#", "a"], [5, 5, None, 1, 5]),
        str(tmp_path),
        WORD_TOKENIZER_PATH,
        2,
    )
    a_ids, hash_sign_ids = reference_token_ids(["a", "#"])
    rows = [
        (row.doc_id, row.ids)
        for row in collect_sorted(read_token_files(spark, str(tmp_path)), "start")
    ]
    assert rows == [(None, [2]), (1, hash_sign_ids), (5, a_ids), (5, a_ids), (5, a_ids)]


def test_range_read_prunes_shards_and_full_read_detects_truncation(spark, tmp_path):
    write_token_files(
        documents(spark, ["a b c"] * 30),
        str(tmp_path),
        WORD_TOKENIZER_PATH,
        2,
        shard_tokens=40,
    )
    first_shard, *_ = sorted(tmp_path.glob("*.bin"))
    first_shard.write_bytes(b"")
    (tmp_path / "000000-0000-lostattempt.bin").write_bytes(b"\x01\x00")

    range_df = read_token_files(spark, str(tmp_path), between=(18, 21))
    assert_rows(
        range_df.drop("ids"), [(doc_id, 4 * doc_id, 4) for doc_id in range(18, 22)]
    )
    with pytest.raises(PythonException, match="shorter than its index"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 2)


def test_supports_32_bit_ids_and_multi_word_tokens(spark, tmp_path):
    tokenizer_path = str(tmp_path / "tokenizer.json")
    vocabulary = {"a": 0, " ": 1, "a ": 3, "a a": 70_000}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")])).save(tokenizer_path)
    write_token_files(
        documents(spark, ["a a"]), str(tmp_path / "out"), tokenizer_path, 2
    )
    assert read_token_files(spark, str(tmp_path / "out")).first().ids == [70_000, 2]


def test_sample_document_checksums_match_reference(spark):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    token_ids = reference_token_ids([doc["text"] for doc in docs])
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, offset in zip(docs, token_ids, offsets, strict=False)
    ]
    assert_rows(token_file_checksums(spark, get_sample_data_dir("sf0.001")), expected)
