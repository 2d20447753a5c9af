"""A compressed index of a sequence of symbols that finds every place of many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; every separator (symbol 0) counts as a different smallest symbol."""
    count = len(symbols)
    separators = symbols == 0
    rank = symbols.astype(np.int64) + separators.sum()
    rank[separators] = np.arange(separators.sum())
    width = 1
    while True:
        following = np.zeros(count, dtype=np.int64)
        following[: max(0, count - width)] = rank[width:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key)
        key = key[order]
        places = np.cumsum(np.append(0, key[1:] != key[:-1]))[:count]
        rank = np.empty(count, dtype=np.int64)
        rank[order] = places
        if not count or places[-1] == count - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Counts of any symbol before any place, from one bit plane per binary digit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.planes: list[np.ndarray] = []
        self.zeros: list[int] = []
        self.shifts = range(int(largest).bit_length() - 1, -1, -1)
        for shift in self.shifts:
            ones = (symbols >> shift & 1).astype(bool)
            self.planes.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._down(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, plane, zeros in zip(self.shifts, self.planes, self.zeros):
            ones = plane[place]
            place = np.where(symbol >> shift & 1 == 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._down(symbol, place) - self.first[symbol]

    def access(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place and how often it occurs before."""
        symbol = np.zeros(len(place), dtype=np.int64)
        for shift, plane, zeros in zip(self.shifts, self.planes, self.zeros):
            ones = plane[place]
            bit = plane[place + 1] - ones
            symbol |= bit.astype(np.int64) << shift
            place = np.where(bit == 1, zeros + ones, place - ones)
        return symbol, place - self.first[symbol]


class FMIndex:
    """Index of runs of symbols 1 to ``largest``, each run followed by a separator 0."""

    def __init__(self, symbols: np.ndarray, largest: int, sample: int = 16):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.size = len(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])[:-1]
        self.ranks = WaveletMatrix(before, largest)
        # kept suffix positions: every so many, and the start of each run, where no step back leads on
        kept = (order % sample == 0) | (before == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept, dtype=np.int32)])
        self.positions = order[kept]

    def search(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the patterns ``symbols[start : start + length]``: pattern number and position."""
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), self.size, dtype=np.int64)
        alive = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            moving = alive[lengths[alive] >= step]
            symbol = symbols[starts[moving] + lengths[moving] - step]
            low[moving] = self.smaller[symbol] + self.ranks.rank(symbol, low[moving])
            high[moving] = self.smaller[symbol] + self.ranks.rank(symbol, high[moving])
            alive = alive[high[alive] > low[alive]]
        counts = (high - low)[alive]
        pattern = np.repeat(alive, counts)
        row = np.repeat(low[alive] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return pattern, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros(len(row), dtype=np.int64)
        open_rows, steps = np.arange(len(row)), 0
        while len(open_rows):
            at = row[open_rows]
            known = self.kept[at + 1] > self.kept[at]
            found[open_rows[known]] = self.positions[self.kept[at[known]]] + steps
            open_rows = open_rows[~known]
            symbol, count = self.ranks.access(row[open_rows])
            row[open_rows] = self.smaller[symbol] + count
            steps += 1
        return found
