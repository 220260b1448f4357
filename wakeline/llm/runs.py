"""Stretches of text in which the same words come round again and again."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.suffixes import sort_suffixes
from wakeline.session import ship_package

BLOCK_WORDS = 200_000  # words of several texts that are sorted together
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "text string, n_words long, runs array<struct<start:long,length:long,period:long>>"


class Symbols(dict):
    """Numbers for the words of one text, from ``first`` on, in the order they are met."""

    def __init__(self, first: int) -> None:
        self.first = first

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.first + len(self)
        return number


def maximal_pairs(
    places: list[int], shared: list[int], before: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of every repetition among sorted suffixes.

    ``shared[k]`` says how many words the suffixes ``k`` and ``k + 1`` have in
    common. The intervals of equal common length form a tree, built from
    its leaves upwards. A node lists the places of its words in text order, and ``before``
    puts each in the class of the word to its left. Where two children meet,
    a place and its neighbour from the other child, if of another class, are a pair that can't be
    extended to either side. If the distance is small against the common length,
    that pair spans a run.
    """

    def merged(a: list[int], b: list[int], common: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        reach = common // (min_repeats - 1)
        for x in b:
            at = bisect_left(a, x)
            for y in a[max(at - 1, 0) : at + 1]:
                period = abs(x - y)
                if period <= reach and period + common >= min_words and before[x] != before[y]:
                    found.append((min(x, y), max(x, y) + common, period))
        if len(b) * 8 > len(a):
            a += b
            a.sort()
        else:
            for x in b:
                insort(a, x)
        return a

    found: list[tuple[int, int, int]] = []
    open_nodes: list[tuple[int, list[int]]] = []
    for place, common in zip(places, [*shared, -1]):
        node = [place]
        while open_nodes and open_nodes[-1][0] >= common:
            length, other = open_nodes[-1]
            node = merged(other, node, length)
            open_nodes.pop()
        if common >= 0:
            open_nodes.append((common, node))
        yield from found
        found.clear()


def candidates(symbols: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that can begin a run, and how much each shares with the next.

    The two ends of a run with period q share at least ``min_repeats - 1`` times q
    words. Suffixes that share too few, or stand too far from all others that begin alike, are left out.
    """
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    suffixes = sort_suffixes(symbols, common=least)
    order = suffixes.order
    if len(order) < 2:
        return order[:0], order[:0]
    shared = suffixes.shared(order[:-1], order[1:])
    group = np.append(0, np.cumsum(shared < least))
    by_place = np.lexsort((order, group))
    gap = np.diff(order[by_place])
    together = np.diff(group[by_place]) == 0
    closest = np.full(group[-1] + 1, len(symbols) + 1)
    np.minimum.at(closest, group[by_place][1:][together], gap[together])
    most = np.zeros(group[-1] + 1, np.int64)
    np.maximum.at(most, group[1:][shared >= least], shared[shared >= least])
    near = (closest * (min_repeats - 1) <= most)[group]
    shared = np.where(shared >= least, shared, 0)
    return order[near], np.append(shared, 0)[near][:-1] if near.any() else order[:0]


def find_runs(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text, a list of words, by start and period."""
    parts, used = [], 0
    starts = np.cumsum([0, *map(len, texts)])
    for words in texts:
        symbols = Symbols(used)  # no text shares numbers with another
        parts.append(np.fromiter(map(symbols.__getitem__, words), np.int64, len(words)))
        used += len(symbols)
    joined = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    order, shared = candidates(joined, min_words, min_repeats)
    before = np.append(-1, joined[:-1])
    periods: dict[tuple[int, int], int] = {}
    for start, end, period in maximal_pairs(order.tolist(), shared.tolist(), before, min_words, min_repeats):
        periods[start, end] = min(period, periods.get((start, end), period))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if periods:
        owner = np.searchsorted(starts, [start for start, _ in periods], "right") - 1
        for (start, end), text in zip(periods, owner.tolist()):
            out[text].append((start - int(starts[text]), end - start, periods[start, end]))
    return [sorted(x, key=lambda run: (run[0], run[2])) for x in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run only repeats: of each run, the first period stays."""
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~gone).tolist()] if runs else words


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The documents with every run of repeated words cut down to its first period.

    A run is a stretch of consecutive words with a smallest period, that no
    neighbouring word extends with the same period. It has at least ``min_words`` words and
    ``min_repeats`` (2 or more) periods. Words are separated by ASCII white space and compared as they are.

    All columns stay but for ``text``, which holds the remaining words joined by
    one space. ``n_words`` (of the original text) and ``runs`` (``start`` in words from 0, ``length``,
    ``period``; by start, then period) are added or replaced. A null text stays null and has no
    words; each row is dealt with alone, so repeated rows get equal results. An empty table gives no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    ship_package(docs.sparkSession)

    @F.arrow_udf(SCHEMA)
    def clean(texts: pa.Array) -> pa.Array:
        kept, counts, found = [], [], []

        def finish(block: list[list[bytes]]) -> None:
            for words, runs in zip(block, find_runs(block, min_words, min_repeats)):
                kept.append(b" ".join(collapsed(words, runs)))
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])

        block, held = [], 0
        for text in texts:
            block.append((text.as_py() or b"").split())
            held += len(block[-1])
            if held >= BLOCK_WORDS:
                finish(block)
                block, held = [], 0
        finish(block)
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(found, pa.list_(RUN))]
        return pa.StructArray.from_arrays(columns, names=["text", "n_words", "runs"])

    found = clean.asNondeterministic()(F.col("doc.text").cast("binary"))
    return (
        docs.select(F.struct("*").alias("doc")).select("doc", found.alias("found"))
        .select(
            F.col("doc").withField("text", F.when(F.col("doc.text").isNotNull(), F.col("found.text")))
            .withField("n_words", F.col("found.n_words")).withField("runs", F.col("found.runs")).alias("doc")
        ).select("doc.*")
    )
