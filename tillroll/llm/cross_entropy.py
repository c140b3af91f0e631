"""Score documents by the cross-entropy difference between a target and a background n-gram model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both models share a vocabulary
built from the target and use the same order and smoothing. The paper downsamples the background to the target's
size; this implementation scales its counts instead, so every document contributes.

Each order is smoothed with a Dirichlet prior centred on the next lower order (MacKay and Peto, 1995)::

    P(word | context) = (count(context word) + prior * P(word | shorter context)) / (count(context) + prior)

Scoring is leave-one-out: a document's own counts are subtracted from both models to avoid overfitting to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    split,
)

from tillroll.functions.logic import is_true, total
from tillroll.llm import ngram_counts
from tillroll.llm.tasks import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    sanitize_text,
    slice_texts,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.folders import checkpoint_reliably

# Threshold from the paper. Words that occur only once in the target estimate its unknown-word probability.
MIN_COUNT = 2

# Token ids. The boundary token ends each document and is the context of its first word; 0 is reserved for "no token".
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_SLICE_SCHEMA = "doc_ids array<long>, in_target array<boolean>, tokens binary, n_target long, n_all long"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_unknown long, target_entropy double, background_entropy double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column | str,
    order: int = 2,
    prior: float = 1000.0,
    max_ways: int = 512,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_unknown, target_entropy, background_entropy, score)`` for every row.

    The target corpus is the rows where ``in_target`` is true; the background corpus is all rows. Entropies are in
    bits per token, and ``score`` is target minus background entropy, so lower means more similar to the target.
    Tokens are lowercased, whitespace-delimited words plus an end token, the only token in a null or empty text.
    Duplicate rows are counted and scored separately. With an empty target, both models are uniform and all scores
    are 0.

    Out-of-vocabulary words (see ``build_shared_vocabulary``) map to a single unknown token. ``max_ways`` tunes the
    exchange in ``ngram_counts`` and does not affect the result. An n-gram must fit in 62 bits, which allows order 2
    for two billion words and order 3 for a million. A higher order raises ``ValueError`` rather than truncating
    the vocabulary.
    """
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id,
        sanitize_text("text").alias("text"),
        is_true(in_target).alias("in_target"),
    )
    vocabulary = build_shared_vocabulary(texts.where("in_target"))
    n_words = vocabulary.count()
    token_bits = (n_words + _FIRST_WORD).bit_length()
    if not 1 <= order <= 62 // token_bits or max_ways < 2:
        raise ValueError(
            f"The order must be from 1 to {62 // token_bits} for this vocabulary, and max_ways above 1"
        )
    slices = checkpoint_reliably(_encode_slices(texts, vocabulary))
    n_slices, n_target, n_all = slices.agg(
        F.count("*"), total("n_target"), total("n_all")
    ).first()
    models = _ModelParams(
        order, prior, token_bits, n_words + _FIRST_WORD - 1, n_target, n_all
    )
    exchange = ngram_counts.Exchange.between(n_slices, order * token_bits, max_ways)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from exchange.questions(
                    row["slice"], *models.count(row)
                ).to_batches()

    def score_slice(slice_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        return models.score(
            slice_table.to_pylist()[0], ngram_counts.unpack_totals(totals_table)
        )

    totals = ngram_counts.aggregate_block_counts(
        slices.mapInArrow(emit_partial_counts, ngram_counts.BLOCKS_SCHEMA), exchange
    )
    return (
        slices.groupBy("slice")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(score_slice, _SCORES_SCHEMA)
    )


def build_shared_vocabulary(target: DataFrame) -> DataFrame:
    """Return ``(word, token)`` for every word that occurs at least twice in the target corpus.

    Vocabulary size and word length are unlimited. Token ids are contiguous, and the most frequent words get the
    lowest ids, which compress best.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                yield pa.record_batch(
                    _split(batch["text"][rows])[0].value_counts().flatten(),
                    ["word", "n"],
                )

    partial_counts = target.select(sanitize_text("text").alias("text")).mapInArrow(
        count_words, "word string, n long"
    )
    frequent_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= MIN_COUNT)
    )
    position_cols = spark_partition_id().alias(
        "part"
    ), monotonically_increasing_id().alias("place")
    ranked = checkpoint_reliably(
        frequent_words.orderBy(desc("n"), "word").select("word", *position_cols)
    )
    # Generated ids are consecutive within a partition, so the window needs only one row per partition.
    partition_stats = ranked.groupBy("part").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    first_token = F.sum("size").over(Window.orderBy("part")) - col("size") + _FIRST_WORD
    offsets = checkpoint_reliably(
        partition_stats.select("part", (first_token - col("first")).alias("shift"))
    )
    return ranked.join(broadcast(offsets), "part").select(
        "word", (col("place") + col("shift")).alias("token")
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split texts on whitespace, returning the flattened words and each word's text index."""
    # Trim first: Arrow reads past the last text's trailing whitespace and keeps it in the word if stray bytes follow.
    parts = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    is_word = pc.not_equal(parts.flatten(), "")
    return (
        parts.flatten().filter(is_word),
        parts.value_parent_indices().filter(is_word).to_numpy(),
    )


def _slice_documents(texts: DataFrame) -> DataFrame:
    """Pack every few megabytes of documents into one row, with tokens indexing its space-delimited ``words``."""
    schema_ddl = f"{_SLICE_SCHEMA}, words string"
    schema = ddl_to_arrow_schema(schema_ddl)

    def encode_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
        words, doc_indices = _split(docs["text"])
        encoded = words.dictionary_encode()
        tokens = np.full(len(words) + len(docs), _BOUNDARY)
        tokens[np.arange(len(words)) + doc_indices] = (
            encoded.indices.to_numpy() + _FIRST_WORD
        )
        in_target = np.asarray(docs["in_target"])
        n_target = in_target.sum() + in_target[doc_indices].sum()
        row = [
            docs["doc_id"].to_pylist(),
            in_target,
            ngram_counts.pack(tokens[None]),
            n_target,
            len(tokens),
        ]
        row.append(" ".join(encoded.dictionary.to_numpy(zero_copy_only=False)))
        return pa.record_batch([[value] for value in row], schema=schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_slice(batch[rows])
            for batch in batches
            for rows in slice_texts(batch["text"])
        )

    return texts.mapInArrow(encode_batches, schema_ddl).withColumn(
        "slice", monotonically_increasing_id()
    )


def _encode_slices(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode document slices with the vocabulary's token ids, looking up each distinct word once per slice."""
    slices = checkpoint_reliably(_slice_documents(texts))
    words = slices.select(
        "slice", posexplode(split("words", " ")).alias("place", "word")
    )
    known_words = words.join(broadcast_if_small(vocabulary), "word").select(
        "slice", "place", "token"
    )

    def remap_tokens(slice_table: pa.Table, matches: pa.Table) -> pa.Table:
        local_tokens = ngram_counts.unpack(slice_table["tokens"][0].as_py())
        local_to_global = np.full(local_tokens.max() + 1, _UNKNOWN)
        local_to_global[_BOUNDARY] = _BOUNDARY
        local_to_global[matches["place"].to_numpy() + _FIRST_WORD] = matches[
            "token"
        ].to_numpy()
        tokens = pa.array(
            [ngram_counts.pack(local_to_global[local_tokens])],
            slice_table["tokens"].type,
        )
        return slice_table.set_column(
            slice_table.column_names.index("tokens"), "tokens", tokens
        )

    matches_by_slice = known_words.withColumnRenamed("slice", "asker").groupBy("asker")
    return (
        slices.drop("words")
        .groupBy("slice")
        .cogroup(matches_by_slice)
        .applyInArrow(remap_tokens, f"{_SLICE_SCHEMA}, slice long")
    )


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, excluding n-gram counts. Two-row arrays hold target values, then background values."""

    order: int
    prior: float
    token_bits: int
    n_types: int
    n_target: int
    n_all: int

    def count(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return a slice's distinct n-gram keys of every order and their counts within the slice."""
        tokens, doc_indices = self._tokens(row)
        keys, ngrams = self._ngrams(tokens, doc_indices)
        target_ngrams = ngrams[:, np.array(row["in_target"])[doc_indices]]
        return keys, np.array(
            [
                np.bincount(indices.ravel(), minlength=len(keys))
                for indices in (target_ngrams, ngrams)
            ]
        )

    def score(self, row: dict, totals: np.ndarray) -> pa.Table:
        """Score a slice's documents using the corpus-wide counts of its n-grams."""
        tokens, doc_indices = self._tokens(row)
        keys, ngrams = self._ngrams(tokens, doc_indices)
        lengths = np.bincount(doc_indices)
        offsets = lengths_to_offsets(lengths)
        in_corpus = np.array(
            [np.array(row["in_target"])[doc_indices], np.ones(len(doc_indices), bool)]
        )
        scale = np.array([[1.0], [self.n_target / self.n_all]])

        context_counts = scale * (
            np.array([[self.n_target], [self.n_all]]) - in_corpus * lengths[doc_indices]
        )
        probability = 1 / self.n_types
        for order, ngram in enumerate(ngrams, 1):
            _, inverse, local_counts = np.unique(
                doc_indices * len(keys) + ngram, return_inverse=True, return_counts=True
            )
            leave_one_out_counts = scale * (
                totals[:, ngram] - in_corpus * local_counts[inverse]
            )
            probability = (leave_one_out_counts + self.prior * probability) / (
                context_counts + self.prior
            )
            if order == 1:
                n_other_docs = leave_one_out_counts[:, offsets[1:] - 1]
            # The context count is the count of the preceding n-gram, or of other documents for a first token.
            context_counts = np.roll(leave_one_out_counts, 1, axis=1)
            context_counts[:, offsets[:-1]] = n_other_docs

        target_entropy, background_entropy = (
            np.bincount(doc_indices, loss) / lengths for loss in -np.log2(probability)
        )
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_tokens": lengths,
                "n_unknown": np.bincount(
                    doc_indices[tokens == _UNKNOWN], minlength=len(lengths)
                ),
                "target_entropy": target_entropy,
                "background_entropy": background_entropy,
                "score": target_entropy - background_entropy,
            }
        )

    @staticmethod
    def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return a slice's tokens and each token's document index."""
        (tokens,) = ngram_counts.unpack(row["tokens"])
        return tokens, lengths_to_offsets(tokens == _BOUNDARY)[:-1]

    def _ngrams(
        self, tokens: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and, for each order, the key index of the n-gram ending at each token."""
        packed = [tokens]
        for lag in range(1, self.order):
            lagged_tokens = np.full(len(tokens), _BOUNDARY)
            lagged_tokens[lag:] = np.where(
                doc_indices[lag:] == doc_indices[:-lag], tokens[:-lag], _BOUNDARY
            )
            packed.append(packed[-1] | lagged_tokens << lag * self.token_bits)
        # Fibonacci hashing: an odd multiplier avoids collisions, and the golden ratio distributes the keys evenly.
        key_space = 1 << self.order * self.token_bits
        hashed = (
            np.concatenate(packed) * (int(key_space * (math.sqrt(5) - 1) / 2) | 1)
            & key_space - 1
        )
        keys, key_indices = np.unique(hashed, return_inverse=True)
        return keys, key_indices.reshape(self.order, -1)
