"""Token counts of whole documents without encoding them one by one.

Texts are cut into pre-tokens, the pieces that a byte-level BPE tokenizer encodes
on their own.  Each distinct pre-token of the corpus is encoded once; a
document's count is the sum over its pre-tokens of frequency times tokens.
Nothing of a document's token ids is ever built.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpulse.llm.pieces import Splitter


class PreTokens:
    """The pre-tokens of texts under one tokenizer file, and how many tokens each gives."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        rules = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        if settings["normalizer"] or rules.get("type") != "ByteLevel" or rules.get("add_prefix_space") \
                or not rules.get("use_regex", True) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{tokenizer_path}: not a plain byte-level BPE tokenizer")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = Splitter()
        self.added = {t["content"] for t in added}
        names = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(names)})").split if names else lambda text: [text]
        vocabulary = [piece for piece in self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size())],
                                                                    skip_special_tokens=False) if "�" not in piece]
        self.single = {piece for piece, n in zip(vocabulary, self.count(vocabulary)) if n == 1 and self(piece) == [piece]}

    def __call__(self, text: str) -> list[str]:
        parts = self.cut(text)
        if len(parts) == 1:
            return self.split(text)
        return [piece for part in parts for piece in ([part] if part in self.added else self.split(part))]

    def count(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@functools.lru_cache(maxsize=2)
def pre_tokens(tokenizer_path: str) -> PreTokens:
    """This process's pre-tokens for a tokenizer file."""
    return PreTokens(tokenizer_path)


#: A piece that so many documents of a batch share has its rows dealt to so many tasks.
SHARED_BY, DEALT_TO = 1000, 16


def pre_token_frequencies(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``piece, known, doc_ids``: which documents hold a pre-token, once for each time it occurs.

    There is a row for each distinct pre-token of a batch of documents.  Pre-tokens
    that are a token of the vocabulary (a fixed table that every task holds) are
    summed at once: rows with a null piece list documents with ``known`` such tokens.
    """
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = pre_tokens(tokenizer_path)
        single = cut.single
        for batch in batches:
            found: dict[str | int, list[int]] = defaultdict(list)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                pieces = cut(text.as_py())
                unknown = [piece for piece in pieces if piece not in single]
                for piece in unknown:
                    found[piece].append(doc_id)
                found[len(pieces) - len(unknown)].append(doc_id)
            yield pa.record_batch({
                "piece": pa.array([key if isinstance(key, str) else None for key in found], pa.string()),
                "known": pa.array([None if isinstance(key, str) else key for key in found], pa.int64()),
                "doc_ids": pa.array(list(found.values()), pa.list_(pa.int64()))})

    return docs.mapInArrow(frequencies, "piece string, known bigint, doc_ids array<bigint>")


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have 0 tokens.  Rows that share a ``doc_id`` are counted together,
    as parts of one document; rows without one are left out.  Names of special tokens
    inside a text count as that token.  ``tokenizer_path`` (a ``tokenizers`` file) must
    exist on every machine.

    Frequencies are dealt out by pre-token and sorted, so that the task that holds a
    pre-token encodes it once and joins the count to all its documents.  One that
    very many documents share is spread over ``DEALT_TO`` tasks.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spread = F.when(F.col("piece").isNull() | (F.size("doc_ids") >= SHARED_BY), F.xxhash64(F.element_at("doc_ids", 1)) % DEALT_TO)
    frequencies = pre_token_frequencies(docs, tokenizer_path).repartition("piece", spread).sortWithinPartitions("piece")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = pre_tokens(tokenizer_path).count
        known: dict[str, int] = {}
        for batch in batches:
            pieces = batch["piece"].drop_null().to_pylist()
            new = [piece for piece in dict.fromkeys(pieces) if piece not in known]
            known = {piece: known[piece] for piece in pieces[:1] if piece in known} | dict(zip(new, count(new)))
            each = batch["known"].fill_null(0).to_numpy(zero_copy_only=False).copy()
            each[batch["piece"].is_valid().to_numpy(zero_copy_only=False)] = [known[piece] for piece in pieces]
            doc_ids, place = np.unique(batch["doc_ids"].flatten().to_numpy(), return_inverse=True)
            tokens = np.repeat(each, batch["doc_ids"].value_lengths().to_numpy())
            yield pa.record_batch({"doc_id": doc_ids, "n": np.bincount(place, tokens, len(doc_ids)).astype(np.int64)})

    nothing = F.lit(0).cast("bigint")
    sizes = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("bytes"), nothing.alias("n"))
    parts = frequencies.mapInArrow(counted, "doc_id bigint, n bigint").select("doc_id", nothing.alias("bytes"), "n")
    return (sizes.union(parts).groupBy("doc_id").agg(F.sum("bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
