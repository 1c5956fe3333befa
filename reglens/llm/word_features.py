"""Hashed character features of every word of many texts at once.

Texts are laid end to end as bytes, and words and their features are found with
array operations, so no word costs a step of its own.  A word is a run of
letters (bytes beyond ASCII count as letters), in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

BITS = 18
LETTER_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


_BASE = np.uint64(0xD1342543DE82EF95)
_UNDO = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
#: Words handled at once, which bounds the memory beside the texts.
SLICE = 200_000


@dataclass
class Words:
    """The words of some texts: their bytes in ``line``, ``start`` and ``end``
    there, and ``key``, a number that equal words share."""

    line: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def take(self, which: slice | np.ndarray) -> Words:
        return Words(self.line, self.start[which], self.end[which], self.key[which])

    def distinct(self) -> tuple[Words, np.ndarray]:
        """One of each distinct word, and each word's number among them."""
        codes, found = pd.factorize(self.key)
        example = np.empty(len(found), np.int64)
        example[codes] = np.arange(len(codes))
        return self.take(example), codes


def cut_words(texts: list[str | None]) -> tuple[Words, np.ndarray]:
    """The words of ``texts``, and the number of each text's first word, with
    the number of all words at the end."""
    return words_between_blanks([(t or "").lower().encode().translate(LETTER_BYTES) for t in texts])


def words_between_blanks(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Like ``cut_words``, of texts whose words already lie between blanks (0x20)."""
    line = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = line != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    start, end = edges[::2], edges[1::2]
    return Words(line, start, end, _keys(line, start, end)), np.searchsorted(start, begins)


def _keys(line: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, the same for equal words.

    A word's bytes times rising powers of a base are the difference of two
    running sums; undoing the power at its start makes places equal.
    """
    keys = [np.empty(0, np.uint64)]
    for low in range(0, len(start), SLICE):
        a, b = start[low:low + SLICE], end[low:low + SLICE]
        origin, size = a[0], b[-1] - a[0]
        sums = np.cumsum(np.cumprod(np.full(size, _BASE)) * (line[origin:origin + size] + np.uint64(1)))
        sums = np.concatenate((np.zeros(1, np.uint64), sums))
        keys.append((sums[b - origin] - sums[a - origin]) * np.cumprod(np.full(size, _UNDO))[a - origin])
    return np.concatenate(keys)


def _slot(key: np.ndarray, salt: int) -> np.ndarray:
    mixed = (key ^ np.uint64(salt * 0x2545F4914F6CDD1D % (1 << 64))) * _FACTOR
    return ((mixed ^ (mixed >> np.uint64(29))) * _FACTOR >> np.uint64(64 - BITS)).astype(np.int32)


def _letters(words: Words, n: int, at_end: bool) -> np.ndarray:
    """The first or last ``n`` bytes of each word as one number."""
    key = np.zeros(len(words.start), np.uint64)
    for i in range(n):
        at = words.end - 1 - i if at_end else words.start + i
        inside = at >= words.start if at_end else at < words.end
        key = key << np.uint64(8) | np.where(inside, words.line[np.minimum(np.maximum(at, 0), len(words.line) - 1)], 0).astype(np.uint64)
    return key


def affixes(words: Words, prefixes: tuple[int, ...], suffixes: tuple[int, ...]) -> np.ndarray:
    """A row for each word: slots of its prefixes and suffixes of the given
    lengths in bytes, and of the whole word."""
    columns = [_slot(_letters(words, n, False), n) for n in prefixes]
    columns += [_slot(_letters(words, n, True), 16 + n) for n in suffixes]
    return np.stack([*columns, _slot(words.key, 40)], axis=1)


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the three-byte sequences centred on each byte of the words, a
    blank at either end included, and where each word's begin."""
    size = words.end - words.start
    begins = np.concatenate(([0], np.cumsum(size)[:-1])) if len(size) else size
    at = np.arange(size.sum()) + np.repeat(words.start - begins, size)
    key = (words.line[at - 1].astype(np.uint64) << np.uint64(16) | words.line[at].astype(np.uint64) << np.uint64(8)
           | words.line[at + 1].astype(np.uint64))
    return _slot(key, 50), begins
