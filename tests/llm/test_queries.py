"""Tests for the named queries and the corpus pipeline, using sample tables and synthetic cases."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_dataframe
from tests.compare import assert_rows, get_sample_data_dir
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from tests.llm.test_packing import validate_bins
from tests.llm.test_toxicity import insulting
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.vocabularies import get_tokenizer_path
from tillroll.sql_text import load_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = ["documents", "labels", "pages", "embeddings"]


def write_corpus(data_dir, **tables):
    """Write the given rows using the sample table schemas. Omitted tables are written empty."""
    for name in TABLES:
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def compute_roc_auc(scores, labels):
    positive, negative = (
        [scores[doc_id] for doc_id in labels if labels[doc_id] == label]
        for label in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positive for b in negative)
        / len(positive)
        / len(negative)
    )


def read_held_out_labels(label_col):
    return {
        row["doc_id"]: row[label_col]
        for row in read_sample_rows("labels", "sf0.1")
        if held_out(row["doc_id"])
    }


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, "exact_duplicate_groups"),
        (queries.url_verdicts, "url_verdicts_without_aliases"),
    ],
)
def test_queries_match_reference_sql(spark, query, statement):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_sql(statement))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "Hello world"}])
    main(["document_token_counts", "--data", data_dir, "--out", f"{data_dir}/out"])
    assert_rows(spark.read.parquet(f"{data_dir}/out"), [(1, 11, 2, False)])


def test_detects_toxicity_in_held_out_documents(spark):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(
            spark, get_sample_data_dir("sf0.1")
        ).collect()
    }
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labels = read_held_out_labels("toxic")
    confusion_matrix = Counter(
        (label, rows[doc_id].predicted) for doc_id, label in labels.items()
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1])
        > 0.9
    )
    assert (
        compute_roc_auc({doc_id: row.score for doc_id, row in rows.items()}, labels)
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        row | {"toxic": row["toxic"] ^ held_out(row["doc_id"])}
        for row in read_sample_rows("labels", "sf0.01")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=read_sample_rows("documents", "sf0.01"), labels=labels
    )
    assert queries.train_toxicity_model(
        spark, flipped_dir
    ) == queries.train_toxicity_model(spark, get_sample_data_dir("sf0.01"))


def test_high_quality_held_out_documents_are_more_similar_to_target(spark):
    scores = {
        row.doc_id: -row.score
        for row in queries.quality_likeness(
            spark, get_sample_data_dir("sf0.1")
        ).collect()
    }
    assert compute_roc_auc(scores, read_held_out_labels("quality")) > 0.8


def test_sample_document_tokens_are_packed_exactly_once(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    pieces = queries.packed_documents(spark, get_sample_data_dir("sf0.001")).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == {
        doc["doc_id"]: len(tokenizer.encode(doc["text"])) + 1
        for doc in read_sample_rows("documents")
    }
    assert token_counts.total() / (2048 * len(validate_bins(pieces, 2048))) > 0.95


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {
        seed: insulting(seed) if seed < 40 else generate_text(seed, 120)
        for seed in range(240)
    }
    labels = [{"doc_id": doc_id, "toxic": int(doc_id < 40)} for doc_id in texts]
    long_text = generate_text(999, 5000)
    texts |= {
        300: insulting(300),
        301: texts[50],
        302: long_text,
        303: long_text + " edited",
        304: None,
        305: "",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, f"s{len(text or '') % 7}", None)
        for doc_id, text in texts.items()
    ]
    docs = make_dataframe(spark, [*rows, rows[60]], DOCUMENTS_SCHEMA)
    data_dir = write_corpus(
        tmp_path, documents=[row.asDict() for row in docs.collect()], labels=labels
    )

    docs, removed_ids = with_conflicting_columns(docs), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        before, after = Counter(docs.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and after <= before
        docs, removed_ids[name] = filtered_df, sorted(
            row.doc_id for row in (before - after).elements()
        )
    assert removed_ids == {
        "toxicity": [*range(40), 300],
        "exact_dedup": [50, 60, 304],
        "simhash_near_dedup": [303],
    }

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    validate_bins(pieces, 2048)
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in docs.collect()}
    assert_rows(corpus_pipeline.pack_sequences(spark, docs, data_dir), pieces)
