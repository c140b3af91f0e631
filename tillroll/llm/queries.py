"""Queries that run each operator on a full table with standard settings. All take a session and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from tillroll.llm import (
    cross_entropy,
    exact_dedup,
    neighbours,
    packing,
    sentence_pieces,
    simhash,
    toxicity,
)
from tillroll.llm.token_counts import count_tokens, token_count
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.url_filters import ALLOW, BLOCK, filter_urls, create_rules_df
from tillroll.llm.vocabularies import get_tokenizer_path
from tillroll.operators.joins import flag_if_exists
from tillroll.sources.folders import new_scratch_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of doc ids whose labels are held out from training. Null ids are not held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").where(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), train_labels)


def count_sequence_tokens(spark: SparkSession) -> Column:
    """Return an ``n_tokens`` column with each text's length in a training sequence, including its end token."""
    return (token_count(spark, "text", get_tokenizer_path(BYTE_TOKENIZER)) + 1).alias(
        "n_tokens"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, each with at most one piece per source or near-duplicate cluster."""
    fingerprint = simhash.simhash("text").alias("fingerprint")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", count_sequence_tokens(spark), fingerprint
    )
    return packing.pack_documents(
        simhash.with_connected_components(docs).withColumnRenamed("root", "cluster_id")
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return sentence_pieces.encode_and_verify(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id retained by deduplication."""
    groups = exact_dedup.find_exact_duplicates(spark, f"{folder}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its URL or an alias."""
    return filter_urls(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def token_file_checksums(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    location = location or new_scratch_location(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, location, get_tokenizer_path(WORD_TOKENIZER), END_ID)
    stored_docs = read_token_files(spark, location, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 1,024 tokens."""
    return count_tokens(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER),
        limit=1024,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, toxic passages and holdout flag."""
    scores = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using documents labelled high quality as the target corpus."""
    target_labels = read_table(spark, folder, "labels").where(
        (col("quality") == 1) & ~is_held_out()
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cross_entropy.cross_entropy_difference(
        flag_if_exists(docs, target_labels, ["doc_id"], "is_good"), "is_good"
    )


QUERIES = [
    packed_documents,
    piece_ids,
    near_duplicate_groups,
    exact_duplicate_groups,
    url_verdicts,
    token_file_checksums,
    document_token_counts,
    toxicity_scores,
    nearest_embeddings,
    quality_likeness,
]
