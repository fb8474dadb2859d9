"""Byte-level BPE encoding and decoding with a ready-made vocabulary of ranks.

A piece of text is encoded without replaying its merges.  An Aho-Corasick
automaton over the vocabulary (bytes written as Latin-1 characters) gives the
longest token that starts at every position.  The encoder walks from longest
match to longest match, falls back to shorter tokens where two neighbours could
not have survived the merges side by side, and steps back from dead ends, each
of which it remembers.  Whether two tokens can stand side by side is worked out
once per pair.  The result equals the merge procedure's, in linear time.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.llm.pieces import SPLIT_PATTERN, Splitter

#: Encoded pieces a worker keeps at most, and the longest piece (characters) it keeps.
CACHED_PIECES, CACHED_LENGTH = 400_000, 64
#: Pairs of tokens whose compatibility a worker remembers at most.
KNOWN_PAIRS = 1_000_000


class BytePairEncoder:
    """Encodes single pieces and whole texts by a vocabulary ``{token bytes: rank}``.

    All 256 single bytes must be in the vocabulary and rank lowest.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = Splitter(pattern)
        self.words: dict[int, bytes] = {rank: word for word, rank in ranks.items()}
        self.lengths = {rank: len(word) for word, rank in ranks.items()}
        self.bytes_only = max(rank for word, rank in ranks.items() if len(word) == 1)
        if self.bytes_only != 255:
            raise ValueError("the single bytes must have the ranks 0 to 255")
        self.apart: dict[int, bool] = {}  # by left << 32 | right
        self.halves: dict[int, tuple[int, int]] = {}
        self.shorter: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for rank in sorted(self.words):
            if rank > self.bytes_only:
                self._find_halves(rank)
        for rank, word in self.words.items():
            if self._mergeable(rank):  # others only stand for a whole piece
                self.automaton.add_word(word[::-1].decode("latin-1"), rank)
                if len(word) > 1:
                    self.shorter[rank] = next(filter(self._mergeable, self._prefixes(word)))
        self.automaton.make_automaton()
        self.cache: dict[str, bytes] = {}

    def _prefixes(self, word: bytes) -> Iterator[int]:
        return (self.ranks[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in self.ranks)

    def _mergeable(self, rank: int) -> bool:
        return rank <= self.bytes_only or rank in self.halves

    def _find_halves(self, rank: int) -> None:
        """Note the two tokens whose merge makes a token, if merging can lead to it."""
        word = self.words[rank]
        for left in self._prefixes(word):
            right = self.ranks.get(word[len(self.words[left]):])
            if right is not None and max(left, right) < rank and self._stay_apart(left, right, rank):
                self.halves[rank] = (left, right)
                return

    def can_neighbour(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side."""
        pair = left << 32 | right
        if pair not in self.apart:
            if len(self.apart) >= KNOWN_PAIRS:
                self.apart.clear()
            self.apart[pair] = self._stay_apart(left, right, len(self.ranks) + 1)
        return self.apart[pair]

    def _stay_apart(self, left: int, right: int, soonest: int) -> bool:
        """Undo merges on both sides, latest first: no merge across the border may come before ``soonest``."""
        words = self.words
        while True:
            across = self.ranks.get(words[left] + words[right])
            if across is not None and across < soonest:
                return False
            if max(left, right) <= self.bytes_only:
                return True
            if left > right:
                if left not in self.halves:
                    return False
                soonest, left = left, self.halves[left][1]
            else:  # of equal merges the leftmost comes first, so one across the border would win
                if right not in self.halves:
                    return False
                soonest, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, shorter, apart = self.lengths, self.shorter, self.apart
        # Read backwards, matches end where tokens start; the longest of each comes first.
        longest = dict([*self.automaton.iter(piece[::-1].decode("latin-1"))][::-1])
        tokens: list[int] = []
        dead: set[int] = set()
        left = len(piece)  # bytes still to encode
        token = longest[left - 1]
        while left:
            rest = left - lengths[token]
            if rest not in dead and (not tokens or (apart[pair] if (pair := tokens[-1] << 32 | token) in apart
                                                    else self.can_neighbour(tokens[-1], token))):
                tokens.append(token)
                left, token = rest, longest.get(rest - 1)
            elif token in shorter:
                token = shorter[token]
            else:
                dead.add(left)
                token = tokens.pop()
                left += lengths[token]
        return tokens

    def _packed(self, piece: str) -> bytes:
        ids = array("I", self.encode_piece(piece.encode()))
        packed = ids.tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self.cache) >= CACHED_PIECES:
                self.cache.clear()
            self.cache[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        get, packed = self.cache.get, self._packed
        return b"".join([get(piece) or packed(piece) for piece in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, array("I", ids)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def encoder(ranks_path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """This process's encoder for a rank file."""
    return BytePairEncoder(read_ranks(ranks_path), pattern)


def encoded(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers (binary).

    Null and empty texts give empty ids.  ``ranks_path`` must exist on every
    machine.  Special tokens are never made: their names are ordinary text.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(ranks_path, pattern)
        for texts in batches:
            yield pd.Series([own.encode(text) for text in texts], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def round_trip(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of ``ids``, as ``encoded`` gives them, and ``decoded``, the bytes they stand for.

    Both steps share a worker process and its tables.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(ranks_path, pattern)
        for texts in batches:
            ids = [own.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": map(own.decode, ids)})

    return both(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null ids give empty bytes."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(ranks_path, pattern)
        for packed in batches:
            yield pd.Series([own.decode(bytes(one)) for one in packed], dtype=object)

    return decode(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column) -> Column:
    """How many tokens packed ids hold."""
    return (F.octet_length(ids) / 4).cast("long")
