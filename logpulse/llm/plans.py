"""Ready jobs over the stored tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each takes ``(spark, data_dir)``.  Tokenizer files are looked up in the folder that
``TOKENIZER_DIR`` names unless another is given; every machine needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import bpe, centroids, decontamination, line_dedup, neighbours, ngram_join, quality, secret_scan, sharding, simhash, warc
from logpulse.llm import token_counts as counting
from logpulse.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both with the token count."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", bpe.token_count(F.col("coded.ids")).alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the ids is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= model.threshold).cast("int")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in every document."""
    return secret_scan.secret_digests(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and describe each record as read back."""
    return warc.archived(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document."""
    return counting.token_counts(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts."""
    return sharding.sharded(read_table(spark, data_dir, "documents"), shards=40)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document already holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, min_words=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), query_every=20, k=20)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their four-word shingles."""
    return ngram_join.ngram_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all vectors into 16 clusters, after three rounds of moving their centroids."""
    return centroids.clustered(read_table(spark, data_dir, "embeddings"), clusters=16, rounds=3)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of four-word shingles differ in four bits at most."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), size=4, distance=4)
