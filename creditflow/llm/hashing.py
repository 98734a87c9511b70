"""Vectorised hashing of the words and word windows of Arrow text columns.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Hashes are 64-bit and depend only on the bytes, so any task
on any machine gives the same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed together up to this many bytes; a longer one is hashed alone.
CHUNK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
#: The same table with A-Z valued as a-z.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = -(-n // (1 << 18)) << 18
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors)
    return _powers, _inverses


class SpanHasher:
    """Hashes any spans of one sequence of 64-bit values in constant time each."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _GOLDEN)


@dataclass
class Words:
    """The words of consecutive texts, flat.

    ``first[i]:first[i + 1]`` are the words of text ``row + i``; ``starts`` and
    ``ends`` are their byte positions in ``data``, ``offsets`` those of the texts.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hash_bytes: SpanHasher

    def __len__(self) -> int:
        return len(self.first) - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every window of ``width`` words inside one text."""
        n = len(self.hashes)
        if n < width:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + width <= last)
        return at, SpanHasher(self.hashes)(at, at + width)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``most`` bytes, each of at least one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def words(column: pa.Array, fold_case: bool = False, between: np.ndarray = WHITESPACE) -> Iterator[Words]:
    """The words of every text of a column, in chunks of bounded size.

    ``between`` tells for each byte value whether it separates words.
    """
    table = FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES
    all_data, all_offsets = text_bytes(column)
    for row, end in row_chunks(all_offsets):
        offsets = all_offsets[row : end + 1] - all_offsets[row]
        data = all_data[all_offsets[row] : all_offsets[end]]
        inside = ~between[data]
        edges = np.zeros(len(data) + 1, dtype=bool)
        edges[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edges[1:-1]
        ends[:-1] &= ~inside[1:] | edges[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hash_bytes = SpanHasher(table[data])
        yield Words(row, data, offsets, hash_bytes(starts, ends), np.searchsorted(starts, offsets), starts, ends, hash_bytes)
