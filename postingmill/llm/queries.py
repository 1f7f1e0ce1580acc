"""Queries that run each corpus operator over the full tables in a dataset directory."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    neighbours,
    pieces,
    simhash,
    token_counts,
    token_shards,
    toxicity,
    url_filter,
)
from postingmill.llm.documents import text_or_empty
from postingmill.llm.tasks import map_texts
from postingmill.scratch import new_folder_path
from postingmill.session import spread

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
CONTEXT_TOKENS = 4096
NEIGHBOUR_COUNT = 10
QUERY_STRIDE = 100
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate matching the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _lowered_sha256(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in lowercased], pa.string()
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "text_sha256", map_texts(_lowered_sha256, "string", F.col("text"))
    )
    groups = exact_dedup.duplicate_groups(docs, normalize=pc.ascii_lower)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(
        spread(docs), toxicity.train(docs, training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    encoded = pieces.round_trip(
        spread(read_table(spark, data_dir, "documents")), model_path
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULES_SCHEMA)
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def token_shard_checksums(
    spark: SparkSession, data_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_folder_path(spark, "token-shards")
    stored_docs = token_shards.write_token_shards(
        docs, output_dir, tokenizer_path, WORD_END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line."""
    deduplicated = line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "lines_kept", "lines_removed")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("bigint"))
    return token_counts.count_tokens(docs, tokenizer_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its position in a mixture that downweights dominant sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, mixing.smoothed_source_weights(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, queries, NEIGHBOUR_COUNT)
