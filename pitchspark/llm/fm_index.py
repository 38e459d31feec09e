"""A compressed index of word sequences, searched backwards from their ends.

The index keeps the word before each suffix, in the order of the sorted
suffixes, as a wavelet tree: one bit a word and level, with running counts.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits, and how many of them are set before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, end: np.ndarray) -> np.ndarray:
        rest = self.words[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[end >> 6] + np.bitwise_count(rest)


class WaveletTree:
    """Symbols from 0 to ``size`` - 1, and how often one of them stands before a place."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = symbols >> bit & 1 == 1
            self.levels.append((bit, BitVector(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.starts = self.descend(np.arange(size), np.zeros(size, np.int64))

    def descend(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            set_before = ones.ones(end)
            end = np.where(symbol >> bit & 1 == 1, zeros + set_before, end - set_before)
        return end

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.descend(symbol, end) - self.starts[symbol]


def sorted_suffixes(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The order of all suffixes, and the rank of each by its first 1, 2, 4 ... symbols.

    No run of symbols longer than ``longest`` may occur twice.
    """
    rank, width, ranks = symbols.astype(np.int64), 1, {}
    while True:
        order = np.argsort(rank, kind="stable")
        by_rank = rank[order]
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.append(0, by_rank[1:] != by_rank[:-1]))
        ranks[width] = rank
        if width > longest or rank[order[-1]] == len(rank) - 1:
            return order, ranks
        rank = rank * (len(rank) + 1) + np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
        width *= 2


class FmIndex:
    """An index of ``texts`` (arrays of word hashes), each from the document ``docs[i]``, for matches of ``least`` words."""

    def __init__(self, texts: list[np.ndarray], docs: np.ndarray, least: int):
        self.sizes = np.array([len(text) for text in texts])
        self.least = least
        ends = np.cumsum(self.sizes + 1) - 1  # each text is followed by a mark of its own
        words, numbers = np.unique(np.concatenate(texts), return_inverse=True)
        marks = np.zeros(ends[-1] + 1, bool)
        marks[ends] = True
        symbols = np.zeros(len(marks), np.int64)
        symbols[~marks] = numbers + 1
        self.ends, self.symbols = ends, symbols
        self.order, ranks = sorted_suffixes(np.where(marks, np.cumsum(marks), symbols + len(texts)), int(self.sizes.max()))
        self.first = np.searchsorted(symbols[self.order], np.arange(len(words) + 1))
        self.tree = WaveletTree(symbols[self.order - 1], len(words) + 1)
        starts = self.runs(ranks, least)
        doc = np.repeat(docs, self.sizes + 1)[self.order]
        self.earliest = np.minimum.reduceat(doc, starts)
        self.run_of = np.cumsum(np.isin(np.arange(len(symbols)), starts, assume_unique=True)) - 1
        self.shorter = np.append(self.runs(ranks, least - 1), len(symbols))

    def runs(self, ranks: dict[int, np.ndarray], length: int) -> np.ndarray:
        """Where, among the sorted suffixes, those begin that share their first ``length`` words."""
        if length == 0:
            return np.zeros(1, np.int64)
        width = min(max(ranks), 1 << length.bit_length() - 1)
        # Two overlapping runs of ``width`` words make up the first ``length`` words.
        new = np.zeros(len(self.order) - 1, bool)
        for offset in {*range(0, length - width, width), length - width}:
            rank = ranks[width][np.minimum(self.order + offset, len(self.order) - 1)]
            new |= rank[1:] != rank[:-1]
        return np.flatnonzero(np.append(True, new))

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stream the texts through the index: text, start and earliest document of each window of ``least`` words.

        All texts advance together, a word at a time from their ends. A match
        never grows beyond ``least`` words: before it takes in a word on the left
        it gives up the last one on the right.
        """
        text = np.flatnonzero(self.sizes >= self.least)
        low, high = np.zeros(len(text), np.int64), np.full(len(text), len(self.symbols))
        found = [(np.empty(0, np.int64),) * 3]
        for step in range(1, int(self.sizes.max()) + 1):
            going = self.sizes[text] >= step
            text, low, high = text[going], low[going], high[going]
            symbol = self.symbols[self.ends[text] - step]
            if step > self.least:
                run = np.searchsorted(self.shorter, low, side="right")
                low, high = self.shorter[run - 1], self.shorter[run]
            low, high = (self.first[symbol] + self.tree.count(symbol, end) for end in (low, high))
            if step >= self.least:
                found.append((text, self.sizes[text] - step, self.earliest[self.run_of[low]]))
        return tuple(np.concatenate(column) for column in zip(*found))
