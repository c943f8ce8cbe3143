"""A compressed full-text index over sequences of numbers, searched backwards.

The text's Burrows-Wheeler transform is held in a wavelet tree of packed bits.
Suffixes are sorted by their first ``depth`` symbols, which is all that
searches for patterns of up to that length need.
"""

from __future__ import annotations

import numpy as np

# For each bit of a 64-bit word, the bits below it.
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Counts how often a symbol occurs before a place, one packed bit row per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            self.levels.append((bit, packed, before, np.int32(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.starts = self._descend(np.arange(n_symbols, dtype=np.int32), np.zeros(n_symbols, dtype=np.int32))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = places >> 6
            ones = before[word] + np.bitwise_count(packed[word] & _BELOW[places & 63])
            places = np.where(symbols & (1 << bit), ones + zeros, places - ones)
        return places

    def count_before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._descend(symbols, places) - self.starts[symbols]


class FMIndex:
    """Index of a text of symbols 0 .. n_symbols - 1."""

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int):
        rank = text.astype(np.int64)
        n, length = len(text), 1
        self.suffixes = np.argsort(rank, kind="stable")
        while length < depth:
            following = np.zeros(n, dtype=np.int64)
            following[: n - length] = rank[length:] + 1
            pair = rank * (int(rank.max()) + 2) + following
            self.suffixes = np.argsort(pair, kind="stable")
            ordered = pair[self.suffixes]
            rank[self.suffixes] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
            length *= 2
        self.tree = WaveletTree(text[self.suffixes - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))]).astype(np.int32)

    def extend_left(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of patterns with one more symbol in front."""
        symbols = np.tile(symbols, 2)
        both = self.smaller[symbols] + self.tree.count_before(symbols, np.concatenate([low, high]))
        return both[: len(low)], both[len(low):]

    def matching_statistics(
        self, text: np.ndarray, longest: int, ends: np.ndarray | None = None, least: int = 1,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of ``ends`` (all places), the longest match ending there, up to ``longest``, and its suffix interval.

        Only matches found at ``least`` places of the indexed text or more
        count: with 2, a text that is itself indexed is matched with the rest.
        """
        ends = np.arange(len(text)) if ends is None else ends
        length = np.zeros(len(ends), dtype=np.int64)
        text = text.astype(np.int32)
        low, high = np.zeros(len(ends), dtype=np.int32), np.full(len(ends), len(self.suffixes), dtype=np.int32)
        alive = np.arange(len(ends))
        for step in range(longest):
            alive = alive[ends[alive] >= step]
            symbols = text[ends[alive] - step]
            if step:
                next_low, next_high = self.extend_left(symbols, low[alive], high[alive])
            else:
                next_low, next_high = self.smaller[symbols], self.smaller[symbols + 1]
            matched = next_high - next_low >= least
            alive = alive[matched]
            low[alive], high[alive] = next_low[matched], next_high[matched]
            length[alive] += 1
        return length, low, high
