from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows
from tests.llm.corpus import documents, load_test_texts, with_conflicting_columns
from tillroll.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillroll.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tillroll.llm.vocabularies import (
    PreTokenizer,
    load_tokenizer,
    read_tokenizer_file,
    get_tokenizer_path,
)
from tillroll.llm.words import DictionaryEncodedWords

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎aB1'.,İǅЙéΣ́字",
    "  ",
    "'s",
    "'LL",
    " the",
    "<|endoftext|>",
]


def split_words(text):
    words = DictionaryEncodedWords.of(pa.array([text]))
    return words.distinct.take(words.codes).to_pylist()


def test_does_not_split_between_whitespace_and_following_space():
    for space in filter(str.isspace, map(chr, range(0x110000))):
        assert split_words(f"a{space} b, é.")[-3:] in (
            [f"{space} b", ",", " é."],
            [f"a{space} b", ",", " é."],
        )


@cache
def counter_and_library(name):
    tokenizer_json = read_tokenizer_file(get_tokenizer_path(name))
    return TokenCounter(
        tokenizer_json, find_single_token_strings(load_tokenizer(tokenizer_json))
    ), Tokenizer.from_buffer(tokenizer_json)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=600, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_per_word_tokenization_matches_reference_tokenizer(name, text):
    counter, reference = counter_and_library(name)
    expected = reference.encode(text, add_special_tokens=False).ids
    assert counter.count(pa.array([text, "", text])).to_pylist() == [
        len(expected),
        0,
        len(expected),
    ]
    assert [
        i
        for word in split_words(text)
        for i in reference.encode(word, add_special_tokens=False).ids
    ] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_pre_tokenizer_matches_reference_for_each_character(name):
    _, reference = counter_and_library(name)
    pre_tokenizer = PreTokenizer(reference)
    for character in map(chr, range(0x600)):
        text = "?a??. Σ?, ?".replace("?", character)
        normalized = (
            reference.normalizer.normalize_str(text) if reference.normalizer else text
        )
        expected = [
            part for part, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        assert [
            part for word in split_words(text) for part in pre_tokenizer.parts(word)
        ] == expected


def test_token_counts_match_reference_tokenizer(spark):
    texts, (_, reference) = load_test_texts(), counter_and_library(BYTE_TOKENIZER)
    doc_ids = [None, None, 7, 7, *range(4, len(texts))]
    counts = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert_rows(
        count_tokens(
            with_conflicting_columns(documents(spark, texts, doc_ids)),
            get_tokenizer_path(BYTE_TOKENIZER),
        ),
        [
            (i, len((text or "").encode()), n, n > 1024)
            for i, text, n in zip(doc_ids, texts, counts, strict=True)
        ],
    )


def test_token_limit_is_inclusive(spark):
    counts_df = count_tokens(
        documents(spark, [" a" * 1024, " a" * 1025]), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert_rows(counts_df, [(0, 2048, 1024, False), (1, 2050, 1025, True)])


def make_tiny_tokenizer(pre_tokenizer):
    """Build a BPE tokenizer whose ``abc`` token is unreachable: ``bc`` merges first and no rule merges ``a`` with it."""
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizer
    return tokenizer


def test_skips_bpe_merges_only_for_reachable_tokens():
    tokenizer = make_tiny_tokenizer(pre_tokenizers.Whitespace())
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}

    counter = TokenCounter(
        tokenizer.to_str().encode(), find_single_token_strings(tokenizer)
    )
    merge_calls = []
    counter._merge = lambda part: merge_calls.append(part) or tokenizer.model.tokenize(
        part
    )
    assert counter.count(pa.array(["ab abc bc"])).to_pylist() == [4]
    assert merge_calls == ["abc"]


def test_rejects_tokenizer_that_may_cross_word_boundaries(spark, tmp_path):
    make_tiny_tokenizer(pre_tokenizers.Digits()).save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="between words"):
        count_tokens(documents(spark, ["a"]), str(tmp_path / "tokenizer.json"))
