"""Finding credentials in texts: fixed patterns plus a small character network.

Patterns find assignments, access keys and long hexadecimal strings.  Every other
token of 16 characters or more with letters and digits is a candidate, which a
convolutional network judges by its characters and those around it.  The network
learns credentials from the pattern findings and from drawn strings set into the
corpus' own text; against them stand names of the same form, built from that text's
words and numbers.  Candidates themselves carry no label and are never learned from.
Probabilities are calibrated on held-out examples, and the cut keeps the recall that
is asked for.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved

#: Kind, characters of which every match holds one, pattern, the group whose length counts, its least length.
PATTERNS = (
    ("assign", ":=", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", "K", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", "", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Tokens of 16 characters or more with a digit and a letter, for the network to judge.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=@-])")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]{2,}")
BEFORE, AFTER, PASSAGE = 24, 8, 96
FINDING = "struct<kind:string,start:int,end:int,before:string,value:string,after:string>"
JUDGED = "struct<kind:string,start:int,end:int,score:double>"


def findings(text: str) -> list[tuple]:
    """Pattern findings and further candidates of a text, by place.

    Each has its kind, start and end, and the credential (of an assignment, what is
    assigned) with the characters before and after it.
    """
    found = []
    for kind, needed, pattern, group, least in PATTERNS:
        if not needed or any(c in text for c in needed):
            found += [(kind, *m.span(), m.start(group)) for m in pattern.finditer(text) if len(m[group]) >= least]
    covered = {place for _, a, b, _ in found for place in range(a, b)}
    if DIGIT.search(text):
        found += [("model", *m.span(), m.start()) for m in CANDIDATE.finditer(text) if covered.isdisjoint(range(*m.span()))]
    order = {"assign": 0, "access": 1, "hex": 2, "model": 3}
    return [(kind, a, b, text[max(0, own - BEFORE):own], text[own:b], text[b:b + AFTER])
            for kind, a, b, own in sorted(found, key=lambda f: (f[1], order[f[0]]))]


def passage(text: str) -> str:
    """A short piece of the text, from a place that its checksum picks."""
    start = zlib.crc32(text.encode()) % max(1, len(text) - PASSAGE + 1)
    return text[start:start + PASSAGE]


def _drawn_credential(rng: np.random.Generator) -> str:
    alphabet = rng.choice(["0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
                           string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_"])
    while not CANDIDATE.fullmatch(drawn := "".join(rng.choice(list(alphabet), rng.integers(16, 49)))):
        pass
    return drawn


def _ordinary_name(words: list[str], rng: np.random.Generator) -> str:
    """Words and numbers joined as in file names, paths, versions and dates."""
    joint, parts = rng.choice(["-", "_", "/", "", "+"]), []
    while len(joint.join(parts)) < 16 or not DIGIT.search(parts[-1] + parts[0]):
        word = str(rng.choice(words))
        number = str(rng.integers(10 ** rng.integers(1, 9)))
        parts.append(number if parts and rng.random() < 0.4 else rng.choice([word, word.title(), word.upper()], p=[0.6, 0.3, 0.1]))
    return joint.join(parts)


def examples(passages: list[str], least: int = 1000, seed: int = 0) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """A credential (label 1) and an ordinary name (label 0), each within the same passage; a few passages serve repeatedly."""
    rng = np.random.default_rng(seed)
    made = []
    for text in passages * -(-least // len(passages)):
        words = WORD.findall(text) or ["text"]
        place = int(rng.integers(len(text) + 1))
        before, after = text[max(0, place - BEFORE):place], text[place:place + AFTER]
        made += [(before, _drawn_credential(rng), after), (before, _ordinary_name(words, rng), after)]
    return made, np.tile([1, 0], len(made) // 2)


def _codes(before: str, value: str, after: str) -> np.ndarray:
    """Characters as numbers; those of the candidate itself are told from its surroundings."""
    ascii_codes = np.frombuffer((before + value + after).encode("latin-1", "replace"), np.uint8).astype(int)
    codes = np.clip(ascii_codes, 31, 127) - 31
    codes[len(before):len(before) + len(value)] += 97
    return np.concatenate([np.zeros(WIDTH - 1, int), codes + 1])


WIDTH, FILTERS, SYMBOLS = 5, 16, 2 * 97 + 1


@dataclass(frozen=True)
class SecretNetwork:
    """Convolution over characters, the maximum of each filter, and a calibrated logistic unit."""

    kernels: np.ndarray  # WIDTH x SYMBOLS x FILTERS
    weights: np.ndarray  # FILTERS + 1
    slope: float
    shift: float
    threshold: float

    def strength(self, codes: np.ndarray) -> float:
        steps = len(codes) - WIDTH + 1
        maps = sum(self.kernels[k, codes[k:k + steps]] for k in range(WIDTH))
        return float(np.maximum(maps.max(0), 0) @ self.weights[:-1] + self.weights[-1])

    def probability(self, before: str, value: str, after: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.strength(_codes(before, value, after)) + self.shift, -30, 30))))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(examples: list[tuple[str, str, str]], labels: np.ndarray, recall: float = 0.99, steps: int = 400, seed: int = 0) -> SecretNetwork:
    """Train on (before, value, after) examples of both labels.

    A fifth is held out to calibrate the probabilities and to set the threshold: even
    odds, or as much less as it takes to find the share ``recall`` of its secrets.
    For half of the batches the surroundings are blanked, so that a value must also
    convince by itself.
    """
    rng = np.random.default_rng(seed)
    length = 128  # of a training example; whole values are judged later
    codes = np.zeros((len(examples), length), int)
    for row, example in zip(codes, examples):
        own = _codes(*example)[:length]
        row[:len(own)] = own
    held = np.zeros(len(labels), bool)
    for label in (0, 1):
        held[rng.permutation(np.flatnonzero(labels == label))[::5]] = True
    sides = [np.flatnonzero(~held & (labels == label)) for label in (0, 1)]
    kernels, weights = rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), rng.normal(0, 0.3, FILTERS + 1)
    state = [np.zeros_like(x) for x in (kernels, kernels, weights, weights)]
    reach, filters = length - WIDTH + 1, np.arange(FILTERS)
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(side, 32) for side in sides])
        seen = np.where((codes[batch] <= 97) & (step % 2 == 0), 0, codes[batch])
        maps = sum(kernels[k, seen[:, k:k + reach]] for k in range(WIDTH))
        place = maps.argmax(1)
        pooled = np.maximum(np.take_along_axis(maps, place[:, None], 1)[:, 0], 0)
        error = (_sigmoid(pooled @ weights[:-1] + weights[-1]) - labels[batch]) / len(batch)
        back = error[:, None] * weights[:-1] * (pooled > 0)
        gradients = [1e-4 * kernels, np.append(error @ pooled, error.sum()) + 1e-4 * weights]
        for k in range(WIDTH):
            np.add.at(gradients[0][k], (np.take_along_axis(seen, place + k, 1), filters[None]), back)
        for values, gradient, i in ((kernels, gradients[0], 0), (weights, gradients[1], 2)):
            state[i] += 0.1 * (gradient - state[i])
            state[i + 1] += 0.01 * (gradient**2 - state[i + 1])
            values -= 0.01 * (state[i] / (1 - 0.9**step)) / (np.sqrt(state[i + 1] / (1 - 0.99**step)) + 1e-8)
    network = SecretNetwork(kernels, weights, 1.0, 0.0, 0.5)
    strengths, truth = np.array([network.strength(row) for row in codes[held]]), labels[held]
    slope, shift, spread = 1.0, 0.0, strengths.std() + 1e-9
    for _ in range(500):
        error = _sigmoid(slope * strengths + shift) - truth
        slope, shift = slope - 0.5 * ((error * strengths).mean() / spread**2 + 0.01 * slope), shift - 0.5 * error.mean()
    positives = np.sort(_sigmoid(slope * strengths[truth == 1] + shift))
    return SecretNetwork(kernels, weights, slope, shift, min(0.5, float(positives[int((1 - recall) * len(positives))])))


def secrets(docs: DataFrame, recall: float = 0.99, sample_rows: int = 2000) -> DataFrame:
    """``doc_id, findings`` for every document, findings by place with kind, start, end and score.

    ``docs`` needs ``doc_id, text``; other columns are ignored, rows are kept as they
    are, and null texts count as empty.  Pattern findings always stay, whatever the
    network makes of them; what it finds itself has the kind ``model``.  It is trained
    on at most ``sample_rows`` different credentials that patterns found and as many
    different passages (those with the smallest hashes).  Places are code points, ends
    exclusive.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [findings(text) for text in batch["text"]],
                                "passage": [passage(text) for text in batch["text"]]})

    found = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .mapInPandas(find, f"doc_id bigint, found array<{FINDING}>, passage string"), "secret-candidates")
    # credentials of the candidates' own form, each once however often it was copied
    known = (found.select(F.inline("found")).where("kind != 'model' AND length(value) >= 16 AND value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'")
             .groupBy("value").agg(F.min(F.struct("before", "after")).alias("around"))
             .orderBy(F.xxhash64("value"), "value").limit(sample_rows).collect())
    passages = [row.passage for row in found.where("passage != ''").select("passage").distinct()
                .orderBy(F.xxhash64("passage"), "passage").limit(sample_rows).collect()]
    made, labels = examples(passages or [" "])
    network = fit([(r.around.before, r.value, r.around.after) for r in known] + made, np.concatenate([np.ones(len(known), int), labels]), recall)

    @F.pandas_udf(f"array<{JUDGED}>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            out = []
            for own in lists:
                scored = [(f["kind"], f["start"], f["end"], network.probability(f["before"], f["value"], f["after"])) for f in own]
                out.append([f for f in scored if f[0] != "model" or f[3] >= network.threshold])
            yield pd.Series(out, dtype=object)

    return found.select("doc_id", judged("found").alias("findings"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of pattern findings per document, a digest of their places, and all spans as text."""
    spans = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    kind = lambda name: F.size(F.filter("findings", lambda f: f["kind"] == name)).cast("bigint").alias(f"n_{name}")
    return secrets(docs).select(
        "doc_id", kind("assign"), kind("access"), kind("hex"),
        F.sha2(spans(F.filter("findings", lambda f: f["kind"] != "model")), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
