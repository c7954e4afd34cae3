"""Repetitions of a sequence, found in its grammar.

The sequence is compressed as Re-Pair does: frequent pairs of neighbouring symbols
become symbols of their own until one is left.  Each round replaces all pairs that
are more frequent than the pairs they overlap.  A repetition is searched where the
halves of a symbol meet, once for each different symbol, and then holds wherever
the symbol stands; the smallest symbol that contains a repetition shows all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from boardtrend.llm.words import mix

LEAST = 24  # items of a run
TURNS = 3  # times that a run's period fits into it
_OVERLAP = 4  # items that a run repeats beside any border inside it, at least: min over q of max(LEAST / 2 - q, q / 2)


@dataclass
class Symbols:
    """The different symbols of a round, each by one place where it stands, and all their places."""

    start: np.ndarray
    border: np.ndarray  # where its second half begins
    end: np.ndarray
    symbol: np.ndarray  # of each place
    place: np.ndarray


def _replaced(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those more frequent than the pairs beside them, and every other one in a row of equal ones."""
    count = np.bincount(pairs)
    rank = (count[pairs] << 32) + (mix(pairs.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)  # ties in any order
    rank[~inside] = 0
    first = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
    value = np.r_[0, rank[first], 0]
    peak = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    row = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rank)]))
    return np.flatnonzero(peak[row] & ((np.arange(len(rank)) - first[row]) % 2 == 0))


def grammar(items: np.ndarray, part: np.ndarray) -> Iterator[Symbols]:
    """Pair up ``items`` until each part is a single symbol; symbols too short for a run are left out."""
    symbols, place = items, np.arange(len(items) + 1)
    while len(symbols) > 1:
        inside = part[place[:-2]] == part[place[1:-1]]
        if not inside.any():
            return
        pairs = np.unique(symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:], return_inverse=True)[1]
        at = _replaced(pairs, inside)
        _, shown, symbol = np.unique(pairs[at], return_index=True, return_inverse=True)
        start, border, end = place[at], place[at + 1], place[at + 2]
        long = (end - start >= LEAST)[shown]
        number = np.cumsum(long) - 1
        kept = long[symbol]
        if kept.any():
            yield Symbols(start[shown][long], border[shown][long], end[shown][long], number[symbol[kept]], start[kept])
        symbols = symbols.copy()
        symbols[at] = int(symbols.max()) + 1 + symbol
        symbols, place = np.delete(symbols, at + 1), np.delete(place, at + 1)
        symbols = np.unique(symbols, return_inverse=True)[1]


class Matches:
    """How far two places of a sequence agree, by names for all stretches of 1, 2, 4, ... items."""

    def __init__(self, items: np.ndarray, longest: int):
        self.names = [items]
        while (width := 1 << len(self.names)) <= longest:
            last = self.names[-1]
            pairs = last[: len(items) - width + 1] * (int(last.max()) + 1) + last[width // 2 :]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forward(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal items from ``a`` and ``b`` on, up to ``limit``."""
        return self._extend(a, b, limit, 1)

    def backward(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal items before ``a`` and ``b``, up to ``limit``."""
        return self._extend(a, b, limit, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        reached = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            width, names = 1 << level, self.names[level]
            open_ = np.flatnonzero(reached + width <= limit)
            step = reached[open_] if way > 0 else -reached[open_] - width
            same = names[a[open_] + step] == names[b[open_] + step]
            reached[open_[same]] += width
        return reached


def _border_runs(symbols: Symbols, matches: Matches) -> tuple[np.ndarray, ...]:
    """Runs across the border of each symbol: the symbol, start, end and smallest period."""
    periods = (symbols.end - symbols.start) // TURNS
    symbol = np.repeat(np.arange(len(periods)), periods)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    start, border, end = symbols.start[symbol], symbols.border[symbol], symbols.end[symbol]
    # At least half of a run lies on one side of the border, and repeats there.
    names, last = matches.names[2], len(matches.names[2]) - 1
    after = (border + period + _OVERLAP <= end) & (names[np.minimum(border, last)] == names[np.minimum(border + period, last)])
    before = (border - period - _OVERLAP >= start) & (names[np.maximum(border - _OVERLAP, 0)] == names[np.maximum(border - period - _OVERLAP, 0)])
    a = np.r_[border[after], border[before] - period[before]]
    symbol, period, start, border, end = (np.r_[values[after], values[before]] for values in (symbol, period, start, border, end))
    b = a + period
    low = a - matches.backward(a, b, a - start)
    high = b + matches.forward(a, b, end - b)
    run = (high - low >= np.maximum(LEAST, TURNS * period)) & (low < border) & (high > border)
    symbol, low, high, period = symbol[run], low[run], high[run], period[run]
    order = np.lexsort([period, high, low, symbol])
    symbol, low, high, period = symbol[order], low[order], high[order], period[order]
    new = np.r_[True, (symbol[1:] != symbol[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])][: len(symbol)]
    return symbol[new], low[new], high[new], period[new]


def find_runs(items: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a sequence of small integers: start, end and smallest period, by start and then period.

    A run lies within one part, is at least LEAST items and TURNS periods long,
    and can't be extended.  ``part`` numbers the parts in order.
    """
    bounds = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(items)]
    matches = Matches(items, max(4, int(np.diff(bounds).max(initial=0))))
    found = [np.empty((3, 0), np.int64)]
    for symbols in grammar(items, part):
        symbol, low, high, period = _border_runs(symbols, matches)
        order = np.argsort(symbols.symbol, kind="stable")
        places = np.bincount(symbols.symbol, minlength=len(symbols.start))
        copies = places[symbol]
        run = np.repeat(np.arange(len(symbol)), copies)
        number = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
        moved = symbols.place[order][(np.cumsum(places) - places)[symbol[run]] + number] - symbols.start[symbol[run]]
        found.append(np.array([low[run] + moved, high[run] + moved, period[run]]))
    start, end, period = np.concatenate(found, axis=1)
    # What goes on outside its symbol is a part of a run that a larger symbol shows.
    at = np.searchsorted(bounds, start, side="right")
    left, right = np.maximum(start - 1, 0), np.minimum(end, len(items) - 1)
    whole = ((start == bounds[at - 1]) | (items[left] != items[left + period])) & ((end == bounds[at]) | (items[right] != items[right - period]))
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]
