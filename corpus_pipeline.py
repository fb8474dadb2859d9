"""Clean a text corpus and encode it for training.

Poor documents go, passages that repeat are cut, one document of each group of near
copies stays, documents that hold benchmark items go, and what is left is encoded.
Every stage takes ``(spark, docs, data_dir)`` with the columns of ``documents`` and
works on all rows the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import bpe, decontamination, line_dedup, ngram_join, quality
from logpulse.llm.storage import saved
from logpulse.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the classifier's threshold."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= model.threshold)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents that were nothing else."""
    edited = line_dedup.without_repeated_lines(docs, min_words=50)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    return (edited.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their five-word shingles, keep the one with the smallest id."""
    copies = ngram_join.ngram_groups(docs, size=5, percent=80).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; items of under five words also stand in clean texts and don't count."""
    found = decontamination.leaks(docs, read_table(spark, data_dir, "benchmark"), min_words=5).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the packed token ids of every text and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.withColumn("token_ids", bpe.encoded(F.col("text"), ranks))
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality", keep_good),
    ("repeated passages", cut_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written once."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return docs
