"""Full-text index of a sequence of symbols: backward search over its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Symbol 0 ends a run: zeros are told apart by their position, so that no comparison
    goes beyond the end of a run.
    """
    n = len(symbols)
    zeros = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(zeros)
    rank[zeros] = np.arange(len(zeros))
    width = 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2


class FmIndex:
    """Finds all occurrences of many phrases in a text of symbols (0: end of a run, must come last)."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.before = symbols[order - 1]
        top = int(symbols.max()) + 1
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top))))
        # Wavelet tree, one level for each bit: how many of the first i symbols have the bit set.
        self.levels = []
        rest = self.before
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))))
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))
        sampled = (order % sample_every == 0) | (self.before == 0)
        self.samples = np.where(sampled, order, -1)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``at`` symbols of the transform."""
        low = np.zeros_like(at)
        for bit, ones in self.levels:
            up = ((symbol >> bit) & 1).astype(bool)
            zeros = self.size - int(ones[-1])
            low = np.where(up, zeros + ones[low], low - ones[low])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase; a phrase is a row, padded with zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        known = int(len(self.smaller) - 1)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, lengths[live] - back]
            absent = symbol >= known
            high[live[absent]] = low[live[absent]]
            live, symbol = live[~absent], symbol[~absent]
            start = self.smaller[symbol]
            low[live], high[live] = start + self.rank(symbol, low[live]), start + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one and add the steps."""
        found, rows, left, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(left):
            sample = self.samples[rows]
            done = sample >= 0
            found[left[done]] = sample[done] + steps
            rows, left = rows[~done], left[~done]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.rank(symbol, rows)
            steps += 1
        return found
