"""Sorted suffixes of word sequences, by prefix doubling over NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Suffixes:
    """Suffixes in sorted order.

    ``order`` holds the places where they begin. ``levels[t]`` ranks all places by their
    first 2**t symbols: equal ranks mean equal symbols.
    """

    order: np.ndarray
    levels: list[np.ndarray]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols that the suffixes at ``a`` and at ``b`` (another place each) begin with."""
        a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for t in range(len(self.levels) - 1, -1, -1):
            step = (self.levels[t][a] == self.levels[t][b]).astype(np.int64) << t
            a, b, length = a + step, b + step, length + step
        return length


def sort_suffixes(symbols: np.ndarray, common: int = 0, longest: int | None = None) -> Suffixes:
    """Sort the suffixes of ``symbols`` (integers from 0).

    With ``common``, suffixes that share fewer symbols with every other one may be left out. Each round doubles the length compared and sorts only the places that are
    still equal to others. With ``longest``, suffixes that agree in as many symbols
    may stay in any order.
    """
    n = len(symbols)
    counts = np.bincount(symbols, minlength=1)
    rank = np.append((np.cumsum(counts) - counts)[symbols], -1)  # place of the first equal one in sorted order
    tied = np.flatnonzero(counts[symbols] > 1)
    levels, kept, length = [rank], tied if common else np.arange(n), 1
    while len(tied) and (longest is None or length < longest):
        after = rank[np.minimum(tied + length, n)]
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        group = rank[tied]
        new = np.ones(len(tied) + 1, bool)
        new_group = group[1:] != group[:-1]
        new[1:-1] = new_group | (after[1:] != after[:-1])
        first = np.flatnonzero(new[:-1])
        begins = np.flatnonzero(np.append(True, new_group))
        at = np.arange(len(tied))
        offset = at[first] - begins[np.searchsorted(begins, first, "right") - 1]
        rank = rank.copy()
        rank[tied] = group + np.repeat(offset, np.diff(np.append(first, len(tied))))
        tied = tied[~(new[:-1] & new[1:])]
        levels.append(rank)
        length *= 2
        if length <= common:
            kept = tied
    return Suffixes(kept[np.argsort(rank[kept], kind="stable")], levels)
