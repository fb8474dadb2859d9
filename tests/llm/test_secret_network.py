"""The network of the secret scan on credentials that no pattern matches.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import string

from logpulse.llm import secret_scan

WORDS = "report of the harbour office on tides winds and ships that left during spring with their cargo".split()


def prose(draw, count=30):
    return " ".join(draw.choice(WORDS) for _ in range(count))


def test_unlabelled_credentials_are_found_and_names_are_not(spark):
    draw = random.Random(4)
    texts, places = {}, {}
    for i in range(120):
        before = prose(draw) + " "
        secret = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(32)) + "7a"
        name = "-".join([*draw.sample(WORDS, 4), "harbour", str(draw.randrange(1990, 2030))])
        value = (secret, name)[i % 2]
        texts[i], places[i] = before + value + " " + prose(draw), f"model:{len(before)}:{len(before) + len(value)}"
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, found string")
    spans = {r.doc_id: r.spans for r in secret_scan.secret_digests(table).collect()}
    assert sum(spans[i] == places[i] for i in range(0, 120, 2)) >= 57
    assert sum(spans[i] != "" for i in range(1, 120, 2)) <= 3


def test_few_empty_and_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert secret_scan.secrets(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None), (1, None), (None, "12 34"), (2, ""), (3, "api_key: " + "f00d" * 5000)]
    found = sorted((r.doc_id or 0, r.n_assign, r.n_hex) for r in secret_scan.secret_digests(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 1)]


def test_examples_keep_the_form_of_candidates():
    made, labels = secret_scan.examples(["the tides of 1998 and after"], least=50)
    assert len(made) == len(labels) == 100 and labels.sum() == 50
    assert all(secret_scan.CANDIDATE.fullmatch(value) for _, value, _ in made)
