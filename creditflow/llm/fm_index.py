"""A compressed full-text index over sequences of words, searched many queries at a time.

The index holds the Burrows-Wheeler transform of all sequences in a wavelet
tree of packed bits.  Backward search extends every query by the word before it
in one step for all queries; where that fails, a query gives up its last words
until it can go on.  The lengths found on the way are the matching statistics.
"""

from __future__ import annotations

import numpy as np


class _LeastOf:
    """Least value of any range, in constant time per range."""

    def __init__(self, values: np.ndarray):
        self._width, levels = len(values), [values]
        while 2 << (len(levels) - 1) <= len(values):
            half, last = 1 << (len(levels) - 1), levels[-1]
            level = last.copy()
            level[:-half] = np.minimum(last[:-half], last[half:])
            levels.append(level)
        self.height, self._table = len(levels), np.concatenate(levels)

    def span(self, level: int, start: np.ndarray) -> np.ndarray:
        """Least of ``2 ** level`` values from each start."""
        return self._table[level * self._width + start]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        base = level * self._width
        return np.minimum(self._table[base + start], self._table[base + end - (1 << level)])


class WaveletTree:
    """Counts a symbol before any place of a sequence, one packed bit row per level."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self._bits = max(1, int(kinds - 1).bit_length())
        self._zeros, words, counts = [], [], []
        row = symbols
        for level in reversed(range(self._bits)):
            bit = (row >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, -len(bit) % 64 + 64)), bitorder="little").view("<u8")
            words.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int32)]).astype(np.int32))
            self._zeros.append(int((~bit).sum()))
            row = np.concatenate([row[~bit], row[bit]])
        self._words, self._counts = words, counts
        every = np.arange(kinds)
        self._first = self._descend(every, np.zeros(kinds, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for i, level in enumerate(reversed(range(self._bits))):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self._counts[i][word] + np.bitwise_count(self._words[i][word] & below)
            places = np.where(symbols >> level & 1, self._zeros[i] + ones, places - ones)
        return places

    def count_before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._descend(symbols, places) - self._first[symbols]


class WordIndex:
    """Index of word sequences, each owned by a document."""

    def __init__(self, codes: np.ndarray, first: np.ndarray, documents: np.ndarray):
        """``codes[first[i]:first[i + 1]]`` is the sequence of ``documents[i]``."""
        sizes, n = np.diff(first), len(codes) + len(first) - 1
        distinct, symbols = np.unique(codes, return_inverse=True)
        self.starts = first[:-1] + np.arange(len(sizes))
        self.ends = self.starts + sizes
        self.text = np.zeros(n, dtype=np.int64)  # 0 ends a sequence
        inside = np.ones(n, dtype=bool)
        inside[self.ends] = False
        self.text[inside] = symbols + 1
        # Only the order of the documents matters.
        self.documents = np.unique(documents, return_inverse=True)[1].astype(np.int32)
        ranks = self._ranks(n, inside, len(sizes))
        order = np.empty(n, dtype=np.int64)
        order[ranks[-1]] = np.arange(n)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(distinct) + 1))])
        self._tree = WaveletTree(self.text[order - 1], len(distinct) + 1)
        self._owner = _LeastOf(np.repeat(self.documents, sizes + 1)[order])
        self._common = _LeastOf(self._shared_lengths(order, ranks))
        self._n = n

    def _ranks(self, n: int, inside: np.ndarray, sequences: int) -> list[np.ndarray]:
        """Ranks of all suffixes by their first 1, 2, 4, ... words; ends of sequences all differ."""
        rank = self.text + sequences
        rank[~inside] = np.arange(sequences)
        ranks, reach = [], 1
        while True:
            order = np.argsort(rank, kind="stable")
            new = np.empty(n, dtype=np.int64)
            new[order] = np.concatenate([[0], np.cumsum(np.diff(rank[order]) > 0)])
            ranks.append(new)
            if new[order[-1]] == n - 1:
                return ranks
            after = np.zeros(n, dtype=np.int64)
            after[:-reach] = new[reach:]
            rank, reach = new * n + after, 2 * reach

    @staticmethod
    def _shared_lengths(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one before it in order; 0 at both ends."""
        a, b, n = order[:-1].copy(), order[1:].copy(), len(order)
        length = np.zeros(n - 1, dtype=np.int64)
        for level in reversed(range(len(ranks))):
            rank = ranks[level]
            same = (a < n) & (b < n)
            same[same] = rank[a[same]] == rank[b[same]]
            step = same * (1 << level)
            a, b, length = a + step, b + step, length + step
        return np.concatenate([[0], length, [0]]).astype(np.int32)

    def _widened(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger interval around each, and the words that its suffixes share."""
        common = self._common
        length = np.maximum(common.span(0, low), common.span(0, high))
        for level in reversed(range(common.height)):
            step = 1 << level
            at = low - step + 1
            down = at >= 0
            down[down] = common.span(level, at[down]) >= length[down]
            low = low - down * step
            up = high + step <= self._n + 1
            up[up] = common.span(level, high[up]) >= length[up]
            high = high + up * step
        low, high = np.where(length > 0, low, 0), np.where(length > 0, high, self._n)
        return low, high, length

    def repeated(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every window of ``width`` words that an earlier document has too.

        Returns the number of its sequence and its place there.
        """
        place, low = self.ends - 1, np.zeros(len(self.starts), dtype=np.int64)
        high, length = np.full(len(low), self._n), np.zeros(len(low), dtype=np.int64)
        lane, found = np.arange(len(low)), []
        while True:
            # A query that can no longer reach a whole window is done.
            going = place - self.starts[lane] + 1 + length >= width
            going &= place >= self.starts[lane]
            if not going.all():
                lane, place, low, high, length = (x[going] for x in (lane, place, low, high, length))
            if not len(lane):
                break
            word = self.text[place]
            both = self._tree.count_before(np.tile(word, 2), np.concatenate([low, high]))
            new_low, new_high = self._first[word] + both[: len(lane)], self._first[word] + both[len(lane) :]
            some = new_high > new_low
            some[some] = self._owner(new_low[some], new_high[some]) < self.documents[lane[some]]
            alone = ~some & (length == 0)
            if (short := np.flatnonzero(~some & ~alone)).size:
                low[short], high[short], length[short] = self._widened(low[short], high[short])
            low, high = np.where(some, new_low, low), np.where(some, new_high, high)
            length = length + some
            whole = some & (length >= width)
            found.append((lane[whole], place[whole]))
            place = place - (some | alone)
        lanes, places = (np.concatenate([f[i] for f in found]) if found else np.empty(0, dtype=np.int64) for i in (0, 1))
        return lanes, places - self.starts[lanes]
