"""Exact token counting that runs BPE merges only for the pre-tokens that need them.

A vocabulary entry does not necessarily encode as one token, since the merges may never produce it. Each entry is
therefore checked once before the job runs. Pre-tokens that match a verified entry count as one token, and only the
rest go through the merges.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tillroll.llm.tasks import map_text_batches, broadcast_factory, sanitize_text
from tillroll.llm.vocabularies import (
    PreTokenizer,
    supports_per_word_encoding,
    load_tokenizer,
    read_tokenizer_file,
)
from tillroll.llm.words import WordCache, DictionaryEncodedWords


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for every row, without a shuffle.

    Counts match the tokenizers library without BOS or EOS tokens; a special token inside a text counts as one.
    Null and empty texts have zero bytes and zero tokens. Duplicate rows are counted separately.
    """
    n_bytes = octet_length(sanitize_text("text")).cast("long")
    n_tokens = token_count(docs.sparkSession, "text", tokenizer_file)
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens in a text. Raises ``ValueError`` if the tokenizer's pre-tokens may span words."""
    definition = read_tokenizer_file(tokenizer_file)
    if not supports_per_word_encoding(definition):
        raise ValueError(f"{tokenizer_file} is not known to split texts between words")
    get_counter = broadcast_factory(
        spark,
        TokenCounter,
        definition,
        find_single_token_strings(load_tokenizer(definition)),
    )
    return map_text_batches(text, lambda texts: get_counter().count(texts), "long")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as exactly one token when they form a complete pre-token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens per word, caching the counts of frequent words."""

    def __init__(self, definition: bytes, single_token_strings: frozenset[str]):
        self._tokenizer = tokenizer = load_tokenizer(definition)
        self._whole = single_token_strings
        self._pre_tokens = PreTokenizer(tokenizer).parts
        self._merge = tokenizer.model.tokenize
        self._counts = WordCache(self._count_word, pa.int32())

    def count(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.of(texts)
        return pa.array(words.summed(self._counts.each(words.distinct)))

    def _count_word(self, word: str) -> int:
        pre_tokens = self._pre_tokens(word)
        if pre_tokens is None:
            return len(self._tokenizer.encode(word, add_special_tokens=False))
        return sum(
            [
                1 if pre_token in self._whole else len(self._merge(pre_token))
                for pre_token in pre_tokens
            ]
        )
