"""Corpus operators against the tokenizer libraries, brute force and exact round trips, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpulse.llm import (bpe, decontamination, line_dedup, neighbours, ngram_join, quality, secret_scan, sharding,
                          token_counts, warc)
from logpulse.llm.pieces import SPLIT_PATTERN

COLUMNS = "doc_id bigint, text string, key string, n bigint, version string"  # the last three clash with inner names
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS * 20)
TEXTS = {1: "It's a  test, isn't it?\n\n", 2: None, 3: "", 4: "漢字 Ề ՘ 🙂\x00 don't", 5: "It's a  test, isn't it?\n\n", 6: " \n\t ",
         7: "see <|endoftext|> here", 8: LONG, 9: LONG + " more", 10: "a" * 3000}


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1, "v") for i, t in texts.items()], COLUMNS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library_and_decodes(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in docs(spark, TEXTS).select("doc_id", bpe.round_trip(F.col("text"), path).alias("c")).collect():
        text = TEXTS[row.doc_id] or ""
        assert bytes(row.c.ids) == array("I", library.encode_ordinary(text)).tobytes()
        assert bytes(row.c.decoded) == text.encode()


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs(spark, TEXTS), path).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in TEXTS.items()}


def test_shards_are_even_gapless_and_reproducible(spark):
    table = docs(spark, {i: f"text {i % 7}" for i in range(101)})
    rows = sharding.sharded(table, shards=8).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values()) and {len(s) for s in slots.values()} <= {12, 13}
    assert sorted(rows) == sorted(sharding.sharded(table.repartition(5), shards=8).collect())
    assert sharding.sharded(table.limit(0)).count() == 0
    assert sorted(sharding.permuted(np.arange(1000), 1000)) == list(range(1000))


def test_archives_give_every_page_back(spark):
    big = "<p>é</p>" * 300
    html = {1: big, 2: None, 3: "", 4: big, 5: "<a>\r\n\r\n</a>", 6: big}
    pages = spark.createDataFrame([(i, f"http://x.example/{i}" if i % 2 else None, h, "k") for i, h in html.items()], "page_id bigint, url string, html string, key string")
    for r in warc.archived(pages).collect():
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.page_id in (1, 4) else ("response", None))
        assert r.payload is None or bytes(r.payload) == payload


def test_large_page_ids_keep_their_pages(spark):
    first, big = 2**60 + 1, "<p>page</p>" * 200
    html = {first: big, first + 1: big, first + 2: big, first + 3: "small", 2: None}
    pages = spark.createDataFrame([(i, "http://x.example/", h) for i, h in html.items()], "page_id bigint, url string, html string").repartition(3)
    rows = {r.page_id: r for r in warc.archived(pages).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {first: first + 2, first + 1: first + 2, first + 2: None, first + 3: None, 2: None}
    for i, r in rows.items():
        payload = bytes(rows[r.refers_to or i].payload)
        assert payload == (html[i] or "").encode() and r.payload_digest == hashlib.sha1(payload).hexdigest()


def test_quality_ranks_held_out_texts():
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(WORDS, 80)) + "." for _ in range(200)] + [" ".join(rng.choice(WORDS, 8).tolist() * 10).upper() + "!!" for _ in range(200)]
    labels, values = np.repeat([1, 0], 200), np.array([quality.features(t) for t in texts])
    model = quality.fit(values[::2], labels[::2])
    assert ((model.scores(texts[1::2]) >= 0.7) == labels[1::2]).mean() > 0.98
    assert len(model.scores([None, "", "x"])) == 3 and quality.fit(values[:5], labels[:5]).scores(["x"])[0] == pytest.approx(0.7)


def test_pattern_secrets_and_their_places(spark):
    # All credentials here are made up for the test.
    texts = {1: 'é token = "' + "ab12" * 10 + '"', 2: None, 3: "password: abc secret=AKIA" + "Z9" * 10, 4: "x" * 50}
    rows = {r.doc_id: r for r in secret_scan.secret_digests(docs(spark, texts)).collect()}
    assert rows[1].spans == "assign:2:51,hex:11:51" and (rows[3].n_assign, rows[3].n_access) == (1, 1) and rows[2].spans == rows[4].spans == ""


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).tolist() for i in range(200)} | {200: None, 201: [0.0] * 8, 202: [float("nan")] * 8, 203: [None] * 8, -1: [9.0] * 7}
    vectors[7] = vectors[5]
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, 20, 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = np.array([vectors[i] for i in range(200)])
    for q in range(0, 200, 20):
        scores = (x * x[q]).sum(1)
        assert found[q] == [int(i) for i in np.lexsort([np.arange(200), -scores]) if i != q][:5]


def compared_in_full(texts, size, percent):
    """Set size and smallest linked id of every text, from comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in texts for b in texts if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_ngram_groups_equal_brute_force(spark):
    texts = TEXTS | {i: " ".join(WORDS[:60] + WORDS[i * 3:i * 3 + i % 9]) for i in range(20, 60)} | {70: "A b", 71: "a B"}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs(spark, texts), 4, 85).collect()}
    assert found == compared_in_full(texts, 4, 85)


def test_copies_with_scattered_edits_keep_all_links(spark):
    texts = {}
    for i in range(90):  # copies of one text that was lost, each with one to four words of its own
        words = WORDS[:140]
        for k in range(1 + i % 4):
            words[(i * 37 + k * 41) % 140] = f"own{i}x{k}"
        texts[i] = " ".join(words)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs(spark, texts), 4, 85).collect()}
    expected = compared_in_full(texts, 4, 85)
    assert found == expected and 1 < len({group for _, group in expected.values()}) < 90


def test_repeated_passages_are_cut_once(spark):
    passage = [" ".join(WORDS[i * 20:i * 20 + 20]) for i in range(3)]
    texts = {1: "\n".join(["one", *passage, "end"]), 2: "\n".join(["two", *passage, "", "rest"]), 3: passage[0], 4: None, 5: ""}
    table = docs(spark, texts)
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(table.union(table.where("doc_id = 1"))).collect()}
    assert rows == {1: (texts[1], 0), 2: ("two\n\nrest", 3), 3: (passage[0], 0), 4: (None, 0), 5: ("", 0)}


def test_benchmark_items_are_found_in_documents(spark):
    item = " ".join(WORDS[100:130])
    texts = {i: " ".join(WORDS[i:i + 60]) for i in range(200, 240)} | {1: f"{texts_before()} {item} and more", 2: None, 3: "", 4: texts_before()}
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "too short")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()] == [(1, 0)]
    assert decontamination.leaks(docs(spark, texts), benchmark.limit(0)).count() == 0
    assert decontamination.common_in_order([b"a", b"b", b"c"], [b"a", b"x", b"c"]) == 2


def test_copies_in_capitals_are_found_with_accents(spark):
    item = " ".join(f"ñé{word}öß" for word in WORDS[:30])
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = {1: f"{texts_before()} {item.upper()}"} | {i: texts_before() for i in range(2, 40)}
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()] == [(1, 0)]


def test_items_that_many_documents_hold_are_found(spark):
    item = " ".join(WORDS[100:130])
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = {i: f"{texts_before()} {item}" if i % 3 == 0 else texts_before() for i in range(60)}
    found = {r.doc_id for r in decontamination.leaks(docs(spark, texts), benchmark).collect()}
    assert found == set(range(0, 60, 3))


def test_rewordings_without_the_rarest_words_are_found(spark):
    common, rare = WORDS[:24], [f"rare{i}" for i in range(10)]
    item = " ".join(rare + common)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = {i: " ".join(WORDS[k % 50] for k in range(i, i + 40 * 7, 7)) for i in range(2, 80)}
    texts[1] = " ".join([f"other{i}" for i in range(10)] + common) + ". " + " ".join(WORDS[200:260])
    texts[0] = " ".join(WORDS[200:260]) + " " + item
    benchmark = benchmark.selectExpr("item_id", "concat(text, '. w22 w23') AS text")
    assert {r.doc_id for r in decontamination.leaks(docs(spark, texts), benchmark).collect()} == {0, 1}


def test_short_items_are_found_as_they_stand(spark):
    benchmark = spark.createDataFrame([(0, "Paris, France"), (1, "42"), (2, " ?! "), (3, " ".join(WORDS[100:130]))], "item_id bigint, text string")
    texts = {1: "It is paris (FRANCE).", 2: "France, not Paris. 420", 3: None, 4: "42 paris france 42", 5: " ".join(WORDS[90:140])}
    expected = {(1, 0), (4, 0), (4, 1)}
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()} == expected | {(5, 3)}
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs(spark, texts), benchmark.where("item_id < 3")).collect()} == expected
    assert decontamination.leaks(docs(spark, texts), benchmark.where("item_id < 3"), min_words=5).count() == 0


def test_leak_search_reads_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    item = " ".join(WORDS[100:130])
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = docs(spark, {i: texts_before() for i in range(20)} | {20: item}).withColumn("text", counted("text"))
    assert [r.doc_id for r in decontamination.leaks(texts, benchmark).collect()] == [20]
    assert read.value == 21


def test_long_items_are_found_whole(spark):
    item = " ".join(f"p{i}" for i in range(700))
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = {1: f"{texts_before()} {item} {texts_before()}", 2: texts_before(), 3: item[:1200]}
    assert [(r.doc_id, r.overlap) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()] == [(1, 1.0)]


def test_latent_space_and_thresholds_use_every_document(spark, monkeypatch):
    def no_sample(*args, **kwargs):
        raise AssertionError("documents were left out")

    monkeypatch.setattr(type(spark.range(1)), "sample", no_sample)
    monkeypatch.setattr(type(spark.range(1)), "limit", no_sample)
    vocabulary = spark.sparkContext.broadcast({word.encode(): i for i, word in enumerate(WORDS)})
    rows = docs(spark, {i: " ".join(WORDS[i:i + 150]) for i in range(250)} | {250: None, 251: "none known"})
    weight = np.linspace(1, 2, len(WORDS))
    expected = np.zeros((len(WORDS), decontamination.COMMON))
    start = np.random.default_rng(0).normal(size=expected.shape)
    for i in range(250):
        for begin, end in ((i, i + 96), (i + 96, i + 150)):
            passage = np.where((np.arange(len(WORDS)) >= begin) & (np.arange(len(WORDS)) < end), weight, 0)
            if passage.any():
                expected += np.outer(passage, passage @ start) / (passage @ passage)
    basis = decontamination.common_directions(rows, vocabulary, weight)
    assert np.allclose(basis @ (basis.T @ expected), expected, atol=1e-3)
    found, spaces = decontamination._latent_spaces(rows, [[word.encode() for word in WORDS[100:130]]], vocabulary)
    assert len(found) == len(WORDS) and all(-1 < least[0] < 1 for _, by_width in spaces for _, _, least in by_width.values())


def test_thresholds_count_every_passage(spark):
    vocabulary = spark.sparkContext.broadcast({word.encode(): i for i, word in enumerate(WORDS)})
    items = [np.arange(begin, begin + 30) for begin in (0, 100, 150)]
    spaces = [decontamination._latent_items(items, np.ones(len(WORDS)), np.zeros((len(WORDS), 1)))]
    first, later = "other " * 96, " ".join(WORDS[100:130])
    alone = decontamination._least_cosines(docs(spark, dict.fromkeys(range(20), first)), vocabulary, items, spaces)
    both = decontamination._least_cosines(docs(spark, dict.fromkeys(range(20), first + later)), vocabulary, items, spaces)
    assert both[0] < alone[0] - 0.1


def texts_before():
    return " ".join(WORDS[:50])
