"""Splitting text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import functools

import regex
import tiktoken

#: Contractions, words, numbers and symbol runs with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _stand_ins() -> tuple[dict[int, str], regex.Pattern, regex.Pattern]:
    """Characters that ``regex`` and the tokenizer libraries class differently.

    The libraries carry different Unicode versions.  Each such character maps
    to a plain letter, digit or symbol of the class the tokenizers give it.
    The two patterns find them: a quick one that may be wrong, and the exact one.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}

    def members(pattern: str) -> tuple[set[str], set[str]]:
        probe = tiktoken.Encoding("class-probe", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        return set(bytes(probe.encode_ordinary(everything)).decode()), set(regex.findall(pattern, everything))

    letters, own_letters = members(r"\p{L}")
    numbers, own_numbers = members(r"\p{N}")
    odd = (letters ^ own_letters) | (numbers ^ own_numbers)
    table = {ord(c): "a" if c in letters else "1" if c in numbers else "!" for c in odd}
    starts = [code for code in sorted(table) if code - 1 not in table]
    ends = [code for code in sorted(table) if code + 1 not in table]
    ranges = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))
    first = min(table, default=0x10FFFF)
    return table, regex.compile(f"[\\U{first:08x}-\U0010ffff]"), regex.compile(f"[{ranges}]" if odd else r"(?!)")


class Splitter:
    """``splitter(text)`` lists the pieces of ``text``; joined they give it back."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.find = regex.compile(pattern)
        self.table, self.maybe_odd, self.odd = _stand_ins()

    def __call__(self, text: str) -> list[str]:
        if not self.maybe_odd.search(text) or not self.odd.search(text):
            return self.find.findall(text)
        return [text[m.start():m.end()] for m in self.find.finditer(text.translate(self.table))]
