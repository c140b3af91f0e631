"""Toxic passage detection using the maximal scoring segments of a text's word log-odds.

Each word is scored by its log-odds of toxic versus clean text under a Dirichlet prior (Monroe et al., "Fightin'
Words", 2008). Words with no evidence of toxicity in the labels share one slightly negative score. A segment is
significant if clean text of the same length rarely has one that scores as high, so a short insult in a long text is
not diluted, and a long clean text does not accumulate false positives. The surprisals of the significant segments
are summed and calibrated to a probability. A text's score depends only on its own words.
"""

import heapq
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    explode_outer,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.functions.logic import total
from tillroll.llm.segments import (
    SegmentNullDistribution,
    Segment,
    find_maximal_segments,
)
from tillroll.llm.tasks import map_texts
from tillroll.operators.joins import allow_skew_split
from tillroll.sources.folders import checkpoint_reliably

# Pseudo-count of documents added to each word, split between the classes in proportion to their word counts.
PRIOR_DOCUMENTS = 1.0
MIN_LOG_ODDS = 2.0
# A segment is significant if at most one in ten clean texts of the same length has one that scores as high.
MIN_SURPRISAL = math.log(10)
# Limit the size of the model, since it is broadcast.
MAX_TOXIC_WORDS = 100_000
MAX_WORD_LENGTH = 64

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MAX_NEUTRAL_SCORE = -0.01
_MARKS, _MARK_WORDS = 8, 5
_ASSESSMENT_SCHEMA = "score double, passages array<struct<start:long,end:long,log_odds:double,p_value:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The ``log_odds`` of toxic words, the ``neutral`` score for all other words, and the calibration parameters."""

    log_odds: dict[str, float]
    neutral: float
    chance: SegmentNullDistribution
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, passages)`` for every row, without a shuffle.

    ``score`` is the probability that the text is toxic. ``passages`` lists every significant segment in order, with
    its zero-based ``start`` and exclusive ``end`` character offsets, its ``log_odds``, and the ``p_value`` of a score
    at least as high in clean text. Texts without a passage, including null and empty ones, all get the minimum score,
    which is below 0.5.
    """
    scored_df = docs.select(
        "doc_id", _build_assessment_column(docs.sparkSession, model).alias("result")
    )
    return scored_df.select("doc_id", "result.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        _build_assessment_column(docs.sparkSession, model)["score"] < threshold
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``, which has columns ``(doc_id, toxic)``.

    At most ``max_examples`` labelled ids are used, sampled by hash. Other labels and null ids are ignored. An id with
    conflicting labels counts as toxic, and an id with several texts uses the last in sort order. Without examples of
    both classes, the model flags nothing as toxic.
    """
    examples = _deduplicate_examples(
        _sample_training_examples(docs, labels, max_examples)
    )
    candidates = _find_toxic_word_candidates(examples)
    neutral_share_in_toxic = 1 - math.fsum(
        row.toxic_share for row in candidates if row.log_odds
    )
    neutral_share_in_clean = 1 - math.fsum(
        row.clean_share for row in candidates if row.log_odds
    )
    neutral_score = min(
        math.log(neutral_share_in_toxic / neutral_share_in_clean), _MAX_NEUTRAL_SCORE
    )

    def get_word_scores(score_col: str) -> dict[str, float]:
        return {row.word: row[score_col] for row in candidates if row[score_col]}

    # Use leave-one-out log-odds so that each training example is scored like unseen text.
    clean = _compute_segment_scores(
        examples.where("NOT toxic"), get_word_scores("without_clean"), neutral_score
    )
    toxic = _compute_segment_scores(
        examples.where("toxic"), get_word_scores("without_toxic"), neutral_score
    )
    null_dist = SegmentNullDistribution.fit(
        [s for _, scores in clean for s in scores],
        sum(n for n, _ in clean),
        MIN_LOG_ODDS,
    )
    evidence = [
        _compute_evidence([null_dist.surprise(score, n) for score in scores])
        for n, scores in clean + toxic
    ]
    intercept, slope = _fit_logistic(evidence, [0] * len(clean) + [1] * len(toxic))
    return ToxicityModel(
        get_word_scores("log_odds"), neutral_score, null_dist, intercept, slope
    )


def _words(text: str) -> list[str]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


def _scan(
    text: str, log_odds: Mapping[str, float], neutral_score: float
) -> tuple[int, list[Segment]]:
    """Return the word count and the maximal scoring segments. A text with no positive word score has no segments."""
    words = _words(text)
    if log_odds.keys().isdisjoint(words):
        return len(words), []
    return len(words), find_maximal_segments(
        map(log_odds.get, words, repeat(neutral_score))
    )


def _compute_evidence(surprisals: list[float]) -> float:
    return math.log1p(
        sum(surprisal for surprisal in surprisals if surprisal >= MIN_SURPRISAL)
    )


def _build_assessment_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_log_odds = spark.sparkContext.broadcast(model.log_odds)
    neutral_score = model.neutral
    null_dist = model.chance
    intercept = model.intercept
    slope = model.slope

    def score_text(text: str) -> tuple[float, list[tuple]]:
        n_words, segments = _scan(text, broadcast_log_odds.value, neutral_score)
        surprisals = [
            null_dist.surprise(segment.score, n_words) for segment in segments
        ]
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)] if segments else []
        )
        passages = [
            (
                spans[start][0],
                spans[end - 1][1],
                score,
                -math.expm1(-math.exp(-surprisal)),
            )
            for (start, end, score), surprisal in zip(segments, surprisals, strict=True)
            if surprisal >= MIN_SURPRISAL
        ]
        return (
            1 / (1 + math.exp(-intercept - slope * _compute_evidence(surprisals))),
            passages,
        )

    return map_texts("text", score_text, _ASSESSMENT_SCHEMA)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = col("toxic").try_cast("int")
    by_doc = labels.where(isnotnull("doc_id") & label.isin(0, 1)).groupBy("doc_id")
    sampled_df = (
        by_doc.agg(bool_or(label == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return checkpoint_reliably(
        labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that are near-duplicates of earlier examples in the same class.

    Many copies of one toxic text would otherwise make each of its rare words look toxic. Texts are compared by a
    bottom-k MinHash sketch: their smallest shingle hashes, which form a sample that copies have in common.
    """

    def compute_sketch(text: str) -> list[int]:
        words = text.encode().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(_MARK_WORDS, len(words)))))
        )
        return [
            digest >> 1
            for digest in heapq.nsmallest(_MARKS, set(map(xxh64_intdigest, shingles)))
        ] or [0]

    shingle_hash = explode_outer(
        map_texts("text", compute_sketch, "array<long>")
    ).alias("mark")
    hashes = checkpoint_reliably(examples.select("doc_id", "toxic", shingle_hash))
    first_ids = hashes.groupBy("toxic", "mark").agg(F.min("doc_id").alias("first_id"))
    novelty = avg((col("doc_id") == col("first_id")).cast("int")).alias("novelty")
    unique_df = (
        hashes.join(allow_skew_split(first_ids), ["toxic", "mark"])
        .groupBy("doc_id")
        .agg(novelty)
        .where("novelty > 0.5")
    )
    return examples.join(
        broadcast(checkpoint_reliably(unique_df.select("doc_id"))),
        "doc_id",
        "left_semi",
    )


def _find_toxic_word_candidates(examples: DataFrame) -> list[Row]:
    """Return candidate toxic words with their relative frequency in each class and three log-odds estimates.

    ``log_odds`` uses all examples, while ``without_toxic`` and ``without_clean`` leave out one example of that class
    containing the word. Each is null unless it reaches ``MIN_LOG_ODDS`` and passes a likelihood-ratio test corrected
    for the number of words tested. A word counts once per example, so that no single text can make it toxic.
    """
    word = explode_outer(
        map_texts("text", lambda text: list(set(_words(text))), "array<string>")
    ).alias("word")
    class_counts = count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias(
        "in_clean"
    )
    counts = checkpoint_reliably(
        examples.select("toxic", word).groupBy("word").agg(*class_counts)
    ).dropna()
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    toxic_total, clean_total, n_tests = counts.agg(
        total(in_toxic), total(in_clean), count_if(in_toxic > 1)
    ).first()
    if not (n_tests and clean_total):
        return []
    # The expected toxic fraction follows the classes' word counts for rare words, and their example counts for
    # frequent words. The larger of the two is the conservative choice.
    prior = max(
        toxic_total / (toxic_total + clean_total),
        examples.agg(avg(col("toxic").cast("int"))).first()[0],
    )

    def compute_log_odds(n_toxic: Column, n_clean: Column) -> Column:
        log_odds = log(
            (n_toxic / prior + PRIOR_DOCUMENTS)
            / (n_clean / (1 - prior) + PRIOR_DOCUMENTS)
        )
        toxic_llr, clean_llr = (
            when(
                observed > 0,
                observed * log(observed / (n_toxic + n_clean) / expected_share),
            ).otherwise(0.0)
            for observed, expected_share in ((n_toxic, prior), (n_clean, 1 - prior))
        )
        return when(
            (log_odds >= MIN_LOG_ODDS) & (toxic_llr + clean_llr >= math.log(n_tests)),
            log_odds,
        )

    scored_df = counts.where(
        (in_toxic > 1) & (length("word") <= MAX_WORD_LENGTH)
    ).select(
        "word",
        (in_toxic / (toxic_total + PRIOR_DOCUMENTS)).alias("toxic_share"),
        (in_clean / (clean_total + PRIOR_DOCUMENTS)).alias("clean_share"),
        compute_log_odds(in_toxic, in_clean).alias("log_odds"),
        compute_log_odds(in_toxic - 1, in_clean).alias("without_toxic"),
        compute_log_odds(in_toxic, greatest(in_clean - 1, lit(0))).alias(
            "without_clean"
        ),
    )
    ranked_df = scored_df.where(isnotnull("without_clean")).orderBy(
        desc("without_clean"), "word"
    )
    return ranked_df.limit(MAX_TOXIC_WORDS).collect()


def _compute_segment_scores(
    examples: DataFrame, log_odds: dict[str, float], neutral_score: float
) -> list[tuple[int, list[float]]]:
    """Return the word count and segment scores of each example."""
    broadcast_log_odds = examples.sparkSession.sparkContext.broadcast(log_odds)

    def score_segments(text: str) -> tuple[int, list[float]]:
        n_words, segments = _scan(text, broadcast_log_odds.value, neutral_score)
        return n_words, [segment.score for segment in segments]

    scored_df = examples.select(
        map_texts("text", score_segments, "n_words long, scores array<double>")
    )
    return sorted(tuple(row[0]) for row in scored_df.collect())


def _fit_logistic(evidence: list[float], labels: list[int]) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with a weak Gaussian prior, and return ``(intercept, slope)``.

    Both are clamped so that more evidence never lowers a score and zero evidence is never classified as toxic.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
    return min(weights[0].item(), -0.1), max(weights[1].item(), 0.0)
