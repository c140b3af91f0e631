import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillroll.llm.exact_dedup import (
    LEDGER_SCHEMA,
    drop_exact_duplicates,
    duplicate_groups,
    sha256,
    stream_exact_dedup,
)
from tillroll.sources.stored import StoredTable
from tillroll.streaming.runner import Stream


class DedupStreamHarness:
    """Manages the input directory, ledger table and checkpoint of a streaming deduplication query."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.inbox = root / "in #box"
        self.inbox.mkdir()
        StoredTable.open_or_create(spark, str(root / "ledger"), LEDGER_SCHEMA)

    def add(self, *rows):
        doc_ids, texts = zip(*rows, strict=True)
        table = pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
        pq.write_table(
            table,
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
            row_group_size=2,
        )

    def run(self, digest=sha256, before_commit=None):
        ledger = StoredTable(
            self.spark, str(self.root / "ledger"), LEDGER_SCHEMA, before_commit
        )
        stream = Stream(
            str(self.root / "progress"), files_per_batch=1, state_partitions=2
        )
        stream_exact_dedup(str(self.inbox), ledger, stream, digest).awaitTermination()
        return duplicate_groups(ledger.read()).drop("locator")


@pytest.fixture
def corpus(spark, tmp_path):
    return DedupStreamHarness(spark, tmp_path)


def test_only_byte_identical_texts_are_duplicates(corpus, either_size):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, "é"),
        (2, "é"),
        (3, "É"),
        (4, "é "),
        (5, "é"),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, long_text + "."),
    ]
    rows += [(0, long_text), (None, "é"), (None, "alone")]
    corpus.add(*rows)
    groups = {"é": (5, 3), "": (7, 2), long_text: (8, 2)}
    expected = [
        (
            doc_id,
            keep_id,
            size,
            doc_id == keep_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
        for keep_id, size in [groups.get(text or "", (doc_id, 1))]
    ]
    assert_rows(corpus.run(), expected)


def test_hash_collisions_are_resolved_by_byte_comparison(corpus):
    corpus.add((1, "aa"), (2, "ab"), (3, "aa"))
    corpus.add((4, "ab"), (5, "ac"), (0, "aa"))
    assert_rows(
        corpus.run(digest=lambda content: length(content).cast("string")).drop(
            "digest"
        ),
        [
            (0, 3, 3, False),
            (1, 3, 3, False),
            (3, 3, 3, True),
            (2, 4, 2, False),
            (4, 4, 2, True),
            (5, 5, 1, True),
        ],
    )


def test_stream_fails_when_digest_matches_missing_source_row(corpus):
    corpus.add((1, "a"), (2, "b"))
    corpus.run()
    pq.write_table(pa.table({"doc_id": [1], "text": ["a"]}), corpus.inbox / "0.parquet")
    corpus.add((3, "b"))
    with pytest.raises(StreamingQueryException, match="no longer"):
        corpus.run()


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a", "a", "a", "b", "c", "c", None], [1, 2, 2, 2, None, None, 3]
        )
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(2, "a"), (2, "b"), (None, "c"), (3, None)]
    assert_rows(
        deduped_df.select("doc_id", "text", "locator"),
        [(*row, "locator") for row in expected],
    )
