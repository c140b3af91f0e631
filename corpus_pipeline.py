"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, then sequence packing.

Each stage takes a session, the previous stage's output, and the input data directory. All stages except the last only
filter rows and preserve every column. Null texts are treated as empty, so all texts without words are deduplicated to
one row. Rows with null or duplicate ids are processed normally. An empty table produces an empty packing plan.

Stages that pass text to Python lower the session's Arrow batch size. The setting must still be in effect when their
output is written, so only ``run`` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import read_table, count_sequence_tokens, train_toxicity_model
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tasks import SLICE_BYTES, sanitize_text
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import session_settings
from tillroll.sources.folders import new_scratch_location

# Executors make several off-heap copies of each batch and retain that memory across stages.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a sequence position. Near duplicates are already removed, so each text is its own cluster."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    cluster_id = xxhash64(sanitize_text("text")).alias("cluster_id")
    return pack_documents(
        docs.select("doc_id", "source", cluster_id, count_sequence_tokens(spark))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage and reading it back."""
    scratch_dir = new_scratch_location(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with session_settings(spark, {_ARROW_BATCH_BYTES_CONF: str(SLICE_BYTES)}):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
