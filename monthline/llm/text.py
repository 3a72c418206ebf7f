"""Whole-batch text primitives over the bytes of an Arrow string column.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; ``A-Z`` is
lower-cased where asked, and no other letter is touched.  Every function works
on all texts of a batch at once, so a task spends nanoseconds a byte and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NEWLINE = 10
CHUNK_BYTES = 2_000_000
HASH_BITS = 50  # of a hash packed with the number of its text

# An odd multiplier and its inverse modulo 2**64: the hash of any byte range follows from prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``INVERSE**i`` for i < n at least."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((BASE, INVERSE)):
            _powers[i] = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, base, np.uint64))])
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts: text i is ``data[bounds[i]:bounds[i + 1]]``; ``first`` is the batch row of text 0."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix_hashes(self, fold_case: bool) -> np.ndarray:
        values = (LOWER[self.data] if fold_case else self.data).astype(np.uint64)
        values += np.uint64(1)
        values *= powers(len(values) + 1)[0][: len(values)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string or binary column in groups of about ``limit`` bytes; a null is an empty text.

    A group has at most 2**(64 - HASH_BITS) texts, so that ``packed`` can number them.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = min(max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1), row + (1 << (64 - HASH_BITS)))
        yield Texts(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """All words of some texts in order: byte range, text number and hash of each; words of text i are ``of[i]:of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    of: np.ndarray
    hash: np.ndarray


def words(texts: Texts, fold_case: bool = True) -> Words:
    space = SPACE[texts.data]
    n = len(space)
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < n)]
    starts[inner] = ~space[inner]
    ends[inner - 1] = ~space[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    of = np.searchsorted(start, texts.bounds)
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(of)), of, range_hashes(texts.prefix_hashes(fold_case), start, end))


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from ``prefix_hashes``; equal bytes give equal hashes in any text."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n values; the last n - 1 places have none."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = mix(total + hashes[i : i + len(total)] + np.uint64(i + 1))
    return total


def packed(of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Text number and hash in one integer each, so that one sort groups equal values of a text."""
    return (of.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line of every text; an empty text has one empty line."""
    cuts = np.flatnonzero(texts.data == NEWLINE)
    of = np.searchsorted(cuts, texts.bounds)
    per_text = np.diff(of) + 1
    text = np.repeat(np.arange(len(texts)), per_text)
    last = np.cumsum(per_text) - 1
    start, end = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    is_last = np.zeros(len(text), bool)
    is_last[last] = True
    end[is_last], end[~is_last] = texts.bounds[1:], cuts
    start[last - per_text + 1] = texts.bounds[:-1]
    start[1:][~is_last[:-1]] = cuts + 1
    return start, end, text


def characters(texts: Texts) -> np.ndarray:
    """Prefix counts of code points: ``c[e] - c[s]`` characters start in ``data[s:e]``."""
    return np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
