"""Cutting repeated passages against a plain comparison of all line runs, on small invented texts."""

from __future__ import annotations

import random

from logpulse.llm import line_dedup


def cut_in_full(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Compare every shortest run of ``min_words`` words with all runs before it."""
    runs = []
    for doc_id, text in texts.items():
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.strip()]
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                words = [len(line.split()) for _, line in lines[i:j + 1]]
                if sum(words) >= min_words and min(sum(words[1:]), sum(words[:-1])) < min_words:
                    runs.append((doc_id, lines[i][0], lines[j][0], [line for _, line in lines[i:j + 1]]))
    runs.sort(key=lambda run: run[:3])
    cut = set()
    for doc_id, first, last, content in runs:
        source = next(run for run in runs if run[3] == content)
        if source[0] != doc_id or source[2] < first:
            cut |= {(doc_id, n) for n in range(first, last + 1)}
    return {doc_id: "\n".join(line for n, line in enumerate(text.split("\n")) if (doc_id, n) not in cut) for doc_id, text in texts.items()}


def test_cuts_equal_a_full_comparison(spark):
    draw = random.Random(11)
    lines = ["a b c", "d", "e f", " g h i j ", "k l", "m n o p q r s", "", "t u v"]
    texts = {i: "\n".join(draw.choices(lines, k=draw.randrange(1, 14))) for i in range(60)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table, min_words=8).collect()}
    assert found == cut_in_full(texts, 8) and found != texts


def test_a_line_repeated_in_a_row_leaves_one_whole_passage(spark):
    line = " ".join(f"w{i}" for i in range(10))
    table = spark.createDataFrame([(1, "\n".join([line] * 20)), (2, "\n".join([line] * 5))], "doc_id bigint, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(table).collect()}
    assert rows == {1: ("\n".join([line] * 5), 15), 2: ("", 5)}


def test_other_columns_stay_whatever_their_names(spark):
    names = ["row", "runs", "version", "here", "__id", "a.b", "removed_lines"]
    passage = "\n".join(f"word{i} word" for i in range(30))
    table = spark.createDataFrame([(i, passage, *names) for i in (1, 2, None)], ["doc_id", "text", *names])
    found = line_dedup.without_repeated_lines(table)
    assert found.columns == table.columns and line_dedup.without_repeated_lines(table.limit(0)).count() == 0
    assert {tuple(r) for r in found.collect()} == {(1, passage, *names[:-1], 0), (2, "", *names[:-1], 30), (None, passage, *names[:-1], 0)}
