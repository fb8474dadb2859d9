"""Finding benchmark items in documents by latent semantic retrieval.

Passages become TF-IDF vectors over the words of the benchmark; no other word can
bring a passage nearer to an item.  Spark sums up a randomised singular value decomposition
of the corpus' passages.  Its strongest directions are what ordinary text has in common,
so they are taken out, and the items are decomposed into what then sets them apart.  In
that latent space every slice of every document is compared with every item by cosine.
An item's threshold comes from trial leaks: reworded copies of it, one put into every
passage of every document.  What is close is then confirmed word by word: a copy shares a long common
subsequence with the item, a paraphrase a shorter one and the words of the item's
answer, its last sentence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved

#: Directions of the corpus that are taken out, and directions that the items are compared in.
COMMON, RANK = 32, 64
#: An item of which less than this length is left without the common directions keeps them.
LOST = 0.5
#: Items that share a latent space.
ITEMS = 256
#: Words of a block; slices are runs of blocks, of so many at least, and begin a block apart.
BLOCK, WIDTH = 32, 3
#: Trial rewordings of each item, steps that their cosines are counted in, and share of trial leaks that may fall below the threshold.
REWORDINGS, STEPS, MISSED = 64, 2000, 0.01
#: Shares of an item that a copy and a paraphrase have in order; share of its answer's words in a paraphrase.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
#: Scattered words are a leak only if they hold this share of the weight of the item's rare words, which have this weight at least.
SCATTERED, RARE = 0.45, 3.0
#: Items of fewer words are phrases, which count only as they stand.
PHRASE = 5
#: Words searched at a time; longer texts are cut, with an overlap.  Passages that are decomposed, and that take up trial leaks, at a time.
WORDS, TOGETHER, TRIALS = 1 << 16, 48, 4096

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def _plain(text: str | None) -> bytes:
    """The text in UTF-8 with letters of all scripts in one case and spaces for ASCII punctuation."""
    return (text or "").casefold().encode().translate(_PLAIN).strip()


def words(text: str | None) -> list[bytes]:
    """Words in UTF-8 with letters of all scripts in one case, without ASCII punctuation."""
    return _plain(text).split()


def common_in_order(a: list, b: list) -> int:
    """Length of the longest common subsequence; the bits of one number stand for ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    free = full = (1 << len(a)) - 1
    for word in b:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def _places(own: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """Each word's place in the vocabulary, -1 for words that no item has."""
    return np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int64, len(own))


def _texts_places(texts: list[str | None], vocabulary: dict[bytes, int]) -> Iterator[np.ndarray]:
    """``_places`` of the words of each text, in 32 bits; all texts are split and looked up at once."""
    def strings(values: list[bytes | None]) -> pa.Array:
        return pa.array(values, pa.large_binary()).cast(pa.large_string())

    split = pc.ascii_split_whitespace(strings([_plain(text) or None for text in texts]))
    found = pc.index_in(split.flatten(), strings(list(vocabulary))).fill_null(len(vocabulary))
    places = np.array([*vocabulary.values(), -1], np.int32)[found.to_numpy()]
    sizes = pc.list_value_length(split).fill_null(0).to_numpy()
    for end, size in zip(sizes.cumsum(), sizes):
        yield places[end - size:end]


def placed(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id, places``: documents as their words' places in the vocabulary, packed; such documents stay as they are."""
    if "places" in docs.columns:
        return docs

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [places.tobytes() for places in _texts_places(batch["text"].to_pylist(), vocabulary.value)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "places"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, "doc_id bigint, places binary")


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32)


def _weights(docs: DataFrame, vocabulary, size: int) -> np.ndarray:
    """Inverse document frequency of every word, 1 at least, so that common words count too."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, last, total = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for packed in batch["places"]:
                own = np.maximum(_unpacked(packed), -1)
                order = np.arange(len(own))
                last[own] = order
                found[own[last[own] == order]] += 1  # each word counts where it stands last
            total += len(batch)
        found[size] = total
        used = np.flatnonzero(found)
        yield pd.DataFrame({"place": used, "n": found[used]})

    counts = placed(docs, vocabulary).select("places").mapInPandas(count, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size + 1)
    n[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return 1 + np.log((n[size] + 1) / (n[:size] + 1))


def common_directions(docs: DataFrame, vocabulary, weight: np.ndarray, seed: int = 0) -> np.ndarray:
    """An orthonormal basis of the strongest directions of all TF-IDF passages, each of length 1.

    Spark sums the passages' products with a random matrix; only a matrix of the
    basis' size reaches the driver.
    """
    start = np.random.default_rng(seed).normal(size=(len(weight), COMMON)).astype(np.float32)
    names = [f"x{i}" for i in range(COMMON)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(weight), COMMON))

        def add(parts: list[np.ndarray]) -> None:
            """Add some passages, as a matrix over the words that they hold."""
            passage, place = np.repeat(np.arange(len(parts)), [len(part) for part in parts]), np.concatenate(parts)
            passage, place = passage[place >= 0], place[place >= 0]
            used = np.flatnonzero(np.bincount(place, minlength=len(weight)))
            column[used] = np.arange(len(used))
            times = np.bincount(passage * len(used) + column[place], minlength=len(parts) * len(used)).reshape(len(parts), -1)
            vectors = _unit((times * weight[used]).astype(np.float32))
            total[used] += vectors.T @ (vectors @ start[used])

        column, held = np.zeros(len(weight), np.int64), []
        for batch in batches:
            for packed in batch["places"]:
                own = _unpacked(packed)
                for begin in range(0, len(own), BLOCK * WIDTH):
                    held.append(own[begin:begin + BLOCK * WIDTH])
                    if len(held) == TOGETHER:
                        add(held)
                        held = []
        if held:
            add(held)
        used = np.flatnonzero(total.any(1))
        yield pd.DataFrame(total[used], columns=names).assign(place=used)

    sums = (placed(docs, vocabulary).select("places").mapInPandas(partial, ", ".join(f"{x} double" for x in names) + ", place int")
            .groupBy("place").agg(*(F.sum(x).alias(x) for x in names)).toArrow())
    out = np.zeros((len(weight), COMMON))
    out[sums["place"].to_numpy()] = np.column_stack([sums[x].to_numpy() for x in names])
    return np.linalg.qr(out)[0]


def blocks_for(n_words: int) -> int:
    """Blocks of the slices that an item of so many words is compared with: it always fits into one."""
    width = WIDTH
    while width * BLOCK < n_words + BLOCK:
        width *= 2
    return width


def _sums(images: np.ndarray, run: np.ndarray, place: np.ndarray, runs: int) -> np.ndarray:
    """Sum of the images of the words of each run; few runs at a time, so that they stay in the processor's cache."""
    sums = np.zeros((runs, images.shape[1]), np.float32)
    run, place = run[place >= 0], place[place >= 0]
    firsts = np.append(np.flatnonzero(np.diff(run, prepend=-1)), len(run))
    for k in range(0, len(firsts) - 1, TOGETHER):
        begins, end = firsts[k:min(k + TOGETHER, len(firsts) - 1)], firsts[min(k + TOGETHER, len(firsts) - 1)]
        sums[run[begins]] = np.add.reduceat(images.take(place[begins[0]:end], axis=0), begins - begins[0])
    return sums


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _latent_items(items: list[np.ndarray], weight: np.ndarray, common: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of the words, those of the items, and those of rewordings of each item."""
    vectors = np.zeros((len(weight), len(items)))
    for i, own in enumerate(items):
        np.add.at(vectors[:, i], own, weight[own])
    whole = _unit(vectors.T).T
    apart = whole - common @ (common.T @ whole)
    # An item that many documents hold is itself a common direction: it stays as it is.
    apart = np.where(np.linalg.norm(apart, axis=0) < LOST, whole, apart)
    space = np.linalg.svd(apart, full_matrices=False)[0][:, :RANK]
    images, latent = weight[:, None] * space, _unit(vectors.T @ space)
    random, reworded = np.random.default_rng(seed), np.zeros((REWORDINGS, len(items), space.shape[1]), np.float32)
    for i, own in enumerate(items):
        kept = random.random((REWORDINGS, len(own))).argsort(1) < np.ceil(PARAPHRASE * len(own))  # so many words stay
        reworded[:, i] = kept @ images[own]
    return images.astype(np.float32), latent.astype(np.float32), reworded


def _least_cosines(docs: DataFrame, vocabulary, items: list[np.ndarray], spaces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each item's least cosine with a passage that holds it, but for ``MISSED`` of them.

    Every passage of every document takes up a rewording of every item; Spark counts the
    cosines by steps, so only these counts reach the driver.
    """
    passage = BLOCK * WIDTH
    added = np.array([(blocks_for(len(own)) * BLOCK - len(own)) / passage for own in items], np.float32)  # of what stands around
    tables = docs.sparkSession.sparkContext.broadcast(spaces)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(items) * STEPS, np.int64)

        def add(parts: list[np.ndarray]) -> None:
            wording = np.array([zlib.crc32(own.tobytes()) % REWORDINGS for own in parts])
            run, place = np.repeat(np.arange(len(parts)), [len(own) for own in parts]), np.concatenate(parts)
            for k, (images, latent, reworded) in enumerate(tables.value):
                around = _sums(images, run, place, len(parts))
                share = added[k * ITEMS:k * ITEMS + len(latent)]
                first, found = (k * ITEMS + np.arange(len(latent))) * STEPS, []
                for w in np.unique(wording):
                    leak, own = reworded[w], around[wording == w]
                    along = (leak * latent).sum(1) + share * (own @ latent.T)
                    length = (leak**2).sum(1) + 2 * share * (own @ leak.T) + share**2 * (own**2).sum(1)[:, None]
                    step = ((along / np.sqrt(np.maximum(length, 1e-9)) + 1) * (STEPS / 2)).astype(np.int64).clip(0, STEPS - 1)
                    found.append((step + first).ravel())
                counts[:] += np.bincount(np.concatenate(found), minlength=len(counts))

        held = []
        for batch in batches:
            for packed in batch["places"]:
                own = np.maximum(_unpacked(packed), -1).astype(np.int64)
                for begin in range(0, max(1, len(own)), passage):
                    held.append(own[begin:begin + passage])
                    if len(held) == TRIALS:
                        add(held)
                        held = []
        if held:
            add(held)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"place": used, "n": counts[used]})

    sums = placed(docs, vocabulary).select("places").mapInPandas(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(items) * STEPS, np.int64)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    below = counts.reshape(-1, STEPS).cumsum(1)
    return (below > MISSED * below[:, -1:]).argmax(1) * (2 / STEPS) - 1


def _confirmed(item: list[int], answer: set[int], rare: dict[int, float], passage: list[int]) -> tuple[float, float] | None:
    """Shares of the item and its answer in a passage, or None if that is no leak.

    Common words turn up in order in any long passage.  So the words must lie within
    twice the item's length, or the item's rare words must be among them.
    """
    def shares(part: list[int]) -> tuple[float, float] | None:
        overlap = common_in_order(item, part) / len(item)
        share = len(answer.intersection(part)) / max(len(answer), 1)
        return (overlap, share) if overlap >= COPY or overlap >= PARAPHRASE and share >= ANSWER else None

    found = shares(passage)
    if not found or rare and sum(rare[word] for word in rare.keys() & passage) >= SCATTERED * sum(rare.values()):
        return found
    starts = range(0, max(1, len(passage) - len(item)), max(1, len(item) // 4))
    return max(filter(None, (shares(passage[k:k + 2 * len(item)]) for k in starts)), default=None)


def _distinct_held(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, distinct: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """How many of the distinct words stand in each passage of the text; ``bits`` has a zero for every place and is left so."""
    # Short passages are filled up with their last word, which adds none.
    passages = text[np.minimum(begins[:, None] + np.arange((ends - begins).max()), ends[:, None] - 1)]
    held = np.zeros(len(begins), np.int64)
    for start in range(0, len(distinct), 64):
        some = distinct[start:start + 64]
        bits[some] = _BITS[:len(some)]
        held += np.bitwise_count(np.bitwise_or.reduce(bits[passages], axis=1))
        bits[some] = 0
    return held


def _near(parts: list[np.ndarray], spaces: list[tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each item with the slices of the parts that are close to it in its latent space: their parts and first words."""
    counts = np.array([-(-len(part) // BLOCK) for part in parts])
    bases = np.cumsum(counts) - counts
    block = np.concatenate([base + np.arange(len(part)) // BLOCK for base, part in zip(bases, parts)])
    place = np.concatenate(parts)
    if not (place >= 0).any():
        return
    for images, by_width in spaces:
        sums = np.zeros((counts.sum() + 1, images.shape[1]))
        _sums(images, block, place, counts.sum()).cumsum(0, np.float64, sums[1:])
        for width, (items, latent, least) in by_width.items():
            slices = np.maximum(counts - width + 1, 1)
            part = np.repeat(np.arange(len(parts)), slices)
            step = np.arange(len(part)) - np.repeat(np.cumsum(slices) - slices, slices)
            begin = bases[part] + step
            vectors = _unit(sums[np.minimum(begin + width, bases[part] + counts[part])] - sums[begin]).astype(np.float32)
            item, row = np.nonzero((vectors @ latent.T >= least).T)
            for rows in np.split(row, np.flatnonzero(np.diff(item)) + 1) if len(row) else ():
                yield items[item[0]], part[rows], step[rows] * BLOCK
                item = item[len(rows):]


def _latent_spaces(docs: DataFrame, items: list[list[bytes]], vocabulary) -> tuple[np.ndarray, list[tuple]]:
    """Word weights, and for every ``ITEMS`` items their latent space with the items by width of the slices they need."""
    known = vocabulary.value
    weight = _weights(docs, vocabulary, max(known.values()) + 1)
    common = common_directions(docs, vocabulary, weight)
    places = [_places(item, known) for item in items]
    fitted = [_latent_items(places[start:start + ITEMS], weight, common) for start in range(0, len(items), ITEMS)]
    thresholds = _least_cosines(docs, vocabulary, places, fitted)
    spaces = []
    for k, (images, latent, _) in enumerate(fitted):
        start = k * ITEMS
        widths, least = np.array([blocks_for(len(own)) for own in places[start:start + ITEMS]]), thresholds[start:start + ITEMS]
        spaces.append((images, {int(width): (start + np.flatnonzero(widths == width), latent[widths == width], least[widths == width]) for width in np.unique(widths)}))
    return weight, spaces


def leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """``doc_id, item_id, overlap, answer``: each benchmark item that a document holds.

    ``overlap`` is the share of the item's words found in order, ``answer`` that of its
    last sentence's words found at all.  ``docs`` needs ``doc_id, text``, ``benchmark``
    needs ``item_id, text``; other columns are ignored.  Null and empty texts hold
    nothing.  Items of fewer than ``PHRASE`` words are found only where all their words
    stand in a row; those of fewer than ``min_words`` words are left out.
    Word frequencies, latent space and thresholds come from all documents, and every slice is
    searched.  The benchmark is taken to fit in memory.
    """
    items = [(r["item_id"], words(r["text"]), words(re.split(r"[.!?]\s+", r["text"].strip())[-1]))
             for r in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().orderBy("item_id", "text").collect()]
    items = [item for item in items if len(item[1]) >= max(min_words, 1)]
    schema = "doc_id bigint, item_id bigint, overlap double, answer double"
    spark = docs.sparkSession
    if not items:
        return spark.createDataFrame([], schema)
    known = {word: i for i, word in enumerate(sorted({word for _, own, _ in items if len(own) >= PHRASE for word in own}))}
    # Words that only phrases and answers have are looked for, but are no part of the vectors: they have places below -1.
    known |= {word: -2 - i for i, word in enumerate(sorted({word for _, own, answer in items for word in own + answer} - known.keys()))}
    vocabulary = spark.sparkContext.broadcast(known)
    docs = saved(placed(docs.select("doc_id", "text"), vocabulary), "document-words")
    phrases: dict[int, list[tuple[int, list[int]]]] = {}
    for item_id, own, _ in items:
        if len(own) < PHRASE:
            phrases.setdefault(known[own[0]], []).append((item_id, [known[word] for word in own]))
    items = [item for item in items if len(item[1]) >= PHRASE]
    weight, spaces = _latent_spaces(docs, [item for _, item, _ in items], vocabulary) if items else (np.zeros(0), [])
    items = [(item_id, [known[word] for word in item], {known[word] for word in answer}) for item_id, item, answer in items]
    rare = [{place: weight[place]**2 for place in {*item} if weight[place] >= RARE} for _, item, _ in items]
    tables = spark.sparkContext.broadcast(([(item_id, item, np.unique(item), answer, own) for (item_id, item, answer), own in zip(items, rare)], spaces))
    longest = max((len(item) for _, item, _ in items), default=0)
    overlap = BLOCK * max((width for _, by_width in spaces for width in by_width), default=WIDTH)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, spaces = tables.value
        bits = np.zeros(len(vocabulary.value) + 1, np.uint64)

        def confirmed(held: list[tuple]) -> dict[tuple[int, int], tuple[float, float]]:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            # What stands around a part belongs to the passages at its ends.
            first = np.array([min(offset, longest) for _, _, offset, _ in held])
            around = [own[offset - before:offset + len(places) + longest] for before, (_, own, offset, places) in zip(first, held)]
            text, ends = np.concatenate(around), np.cumsum([len(own) for own in around])
            starts = ends - [len(own) for own in around]
            for i, part, begin in _near([places for *_, places in held], spaces):
                item_id, item, distinct, answer, rare = items[i]
                begin = starts[part] + first[part] + begin
                end = np.minimum(begin + blocks_for(len(item)) * BLOCK + len(item), ends[part])
                begin = np.maximum(begin - len(item), starts[part])
                enough = _distinct_held(text, begin, end, distinct, bits) >= PARAPHRASE * len(item) - (len(item) - len(distinct))
                for k in np.flatnonzero(enough):
                    found = _confirmed(item, answer, rare, text[begin[k]:end[k]].tolist())
                    if found:
                        key = held[part[k]][0], item_id
                        best[key] = max(best.get(key, found), found)
            return best

        for batch in batches:
            found, held, size = {}, [], 0
            for doc_id, packed in zip(batch["doc_id"], batch["places"]):
                own = _unpacked(packed)
                for i in np.flatnonzero(np.isin(own, [*phrases])) if phrases else ():
                    found |= {(doc_id, item_id): (1.0, 1.0) for item_id, phrase in phrases[own[i]] if own[i:i + len(phrase)].tolist() == phrase}
                for offset in range(0, max(1, len(own) - overlap), WORDS) if len(own) else ():
                    held.append((doc_id, own, offset, own[offset:offset + WORDS + overlap]))
                    size += len(held[-1][3])
                    if size >= WORDS:
                        for key, shares in confirmed(held).items():
                            found[key] = max(found.get(key, shares), shares)
                        held, size = [], 0
            for key, shares in (confirmed(held) if held else {}).items():
                found[key] = max(found.get(key, shares), shares)
            yield pd.DataFrame([(*key, *shares) for key, shares in found.items()], columns=["doc_id", "item_id", "overlap", "answer"])

    return docs.mapInPandas(search, schema)
