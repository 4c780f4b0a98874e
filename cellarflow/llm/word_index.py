"""An FM-index over sequences of whole numbers, in numpy.

It finds where given phrases occur, all phrases at once: a backward search narrows each phrase
to a range of sorted suffixes by ranks in a wavelet matrix, and occurrences are located by
stepping back in the text to the nearest suffix whose position was kept.
"""

from __future__ import annotations

import numpy as np

KEEP_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order, by prefix doubling. Each 0 is a symbol of its own and ends what is compared."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), text + ends.sum()).astype(np.int64)
    width = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-width] = rank[width:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        rank[order] = new
        if new[-1] == len(text):
            return order
        width *= 2


class WaveletMatrix:
    """Ranks of symbols: how often a symbol occurs before a place, one step for each bit of the largest symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        self.bits = max(1, int(largest).bit_length())
        for bit in reversed(range(self.bits)):
            ones = symbols >> bit & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.first = self._down(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[places]
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._down(symbols, places) - self.first[symbols]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The symbols at ``places``."""
        symbols = np.zeros(len(places), np.int64)
        for bit, before, zeros in self.levels:
            ones = before[places]
            one = before[places + 1] > ones
            symbols |= one.astype(np.int64) << bit
            places = np.where(one, zeros + ones, places - ones)
        return symbols


class WordIndex:
    """The index of a text of symbols from 1; 0 separates parts that no phrase may span."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([[0], text, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.size, largest = len(text), int(text.max())
        self.wavelet = WaveletMatrix(text[order - 1], largest)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        # Positions at the start of a part are kept too, so that no step leads over a separator.
        kept = (order % KEEP_EVERY == 0) | (text[order - 1] == 0)
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (number of the phrase, position in the text).

        ``phrases`` has a row for each phrase, filled up with -1 on the left; a phrase may hold
        symbols that the text does not have.
        """
        found = np.flatnonzero((phrases < len(self.start) - 1).all(1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[found, column]
            more = np.flatnonzero(symbol >= 0)
            low[more], high[more] = (self.start[symbol[more]] + self.wavelet.rank(symbol[more], side[more]) for side in (low, high))
            left = low < high
            found, low, high = found[left], low[left], high[left]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(found, count), self.locate(rows) - 1

    def locate(self, rows: np.ndarray) -> np.ndarray:
        positions, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            kept = self.kept_before[rows + 1] > self.kept_before[rows]
            positions[waiting[kept]] = self.positions[self.kept_before[rows[kept]]] + steps
            waiting, rows = waiting[~kept], rows[~kept]
            symbol = self.wavelet.at(rows)
            rows, steps = self.start[symbol] + self.wavelet.rank(symbol, rows), steps + 1
        return positions
