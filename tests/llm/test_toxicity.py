"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.segments import SegmentNullDistribution, find_maximal_segments
from tillroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

INSULTS = ["grobble", "snurk", "vläx"]


def reference_segments(scores, offset=0):
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties), then recurse on both sides."""
    candidates = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        candidates,
        key=lambda bounds: (sum(scores[slice(*bounds)]), bounds[0] - bounds[1]),
        default=(0, 0),
    )
    if (max_score := sum(scores[start:end])) <= 0:
        return []
    left = reference_segments(scores[:start], offset)
    right = reference_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, max_score), *right]


def insulting(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_data(spark, clean_texts, toxic_texts):
    label_rows = list(enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)))
    labels_df = make_dataframe(spark, label_rows, "doc_id long, toxic int")
    return with_conflicting_columns(
        documents(spark, clean_texts + toxic_texts)
    ), with_conflicting_columns(labels_df)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with many near-duplicates of one toxic text containing the harmless word ``bystander``."""
    near_duplicates = [f"{insulting(0)} bystander copy{i}" for i in range(200)]
    clean_texts = [
        generate_text(seed, 120) for seed in range(1000, 1300)
    ] + EDGE_CASE_TEXTS
    return train_toxicity(
        *make_labelled_data(
            spark,
            clean_texts,
            [insulting(seed) for seed in range(60)] + near_duplicates,
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == reference_segments(scores)


def test_null_distribution_predicts_high_scoring_segment_count():
    rng = np.random.default_rng(1)
    train_scores, holdout_scores = (
        [
            segment.score
            for segment in find_maximal_segments(rng.normal(-1, 1.5, 200_000))
        ]
        for _ in range(2)
    )
    expected = np.exp(
        -SegmentNullDistribution.fit(train_scores, 200_000, floor=2.0).surprise(
            6.0, 200_000
        )
    )
    assert sum(score >= 6 for score in holdout_scores) == pytest.approx(
        expected, rel=0.3
    )


def test_model_learns_only_insults(model):
    assert model.log_odds.keys() == set(INSULTS)
    assert model.neutral < 0


def test_finds_all_toxic_passage_spans_in_long_text(spark, model):
    first = "Grobble, you SNURK"
    second = "vläx w1 vläx"
    text = (
        f"İ🙂 {generate_text(1, 20_000)} {first}! {generate_text(2, 20_000)} ({second})"
    )
    toxic_row, clean_row = collect_sorted(
        score_toxicity(
            documents(spark, [text, generate_text(3, 40_000) + " bystander"]), model
        )
    )
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        second,
    ]
    assert all(passage.p_value < 0.01 for passage in toxic_row.passages)
    assert toxic_row.score > 0.9 and clean_row.score < 0.1 and clean_row.passages == []


def test_edge_case_texts_score_low_and_pass_filter_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, insulting(99)],
            [None] * len(EDGE_CASE_TEXTS) + [1],
        )
    )
    assert all(
        0 < row.score < 0.5
        for row in score_toxicity(docs_df, model).collect()
        if row.doc_id is None
    )
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.where("doc_id IS NULL").collect()
    )


@pytest.mark.parametrize(
    "marks",
    [[], [(0, 1), (1, 1)], [(0, 0), (0, 0)], [(None, 1), (0, None), (1, 7), (99, 1)]],
)
def test_drops_nothing_when_training_labels_lack_a_class(spark, marks):
    docs_df = documents(spark, [insulting(1), insulting(2), None])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity(
                docs_df, make_dataframe(spark, marks, "doc_id long, toxic int")
            ),
        ).count()
        == 3
    )


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = make_labelled_data(
        spark,
        [generate_text(seed, 60) for seed in range(100, 400)],
        list(map(insulting, range(60))),
    )
    fitted_model = train_toxicity(docs_df, labels_df, max_examples=200)
    assert fitted_model.log_odds and fitted_model == train_toxicity(
        docs_df.repartition(3), labels_df.repartition(2), max_examples=200
    )
