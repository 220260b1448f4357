"""Benchmark items that stand word for word in documents."""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.suffixes import sort_suffixes
from wakeline.session import ship_package

SHARD_WORDS = 1 << 20  # words of documents in one suffix array
BLOCK_BYTES = 32 << 20  # text of benchmark items that a task holds at a time
PAIR_BITS = 22
# A-Z in lower case; all other ASCII characters but digits and letters separate words.
LETTERS = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def pair_slots(symbols: np.ndarray) -> np.ndarray:
    """A place in a table of 2**PAIR_BITS for every two neighbouring words."""
    mixed = (symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def narrowed(values: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many ranges of sorted suffixes at once: the first with a word not before (or ``after``) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = values[order[np.minimum(middle, len(order) - 1)]]
        onward = open_ & ((here <= wanted) if after else (here < wanted))
        low = np.where(onward, middle + 1, low)
        high = np.where(open_ & ~onward, middle, high)
    return low


class Questions:
    """The words of benchmark items, and where each of their windows begins."""

    def __init__(self, texts: list[bytes | None], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        parts, begins, widths, items, at = [], [], [], [], 0
        for item, text in enumerate(texts):
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if found:
                width = min(window, len(found))
                begins.append(at + np.arange(len(found) - width + 1))
                widths.append(np.full(len(begins[-1]), width))
                items.append(np.full(len(begins[-1]), item))
                parts.append([*found, 0])
                at += len(found) + 1
        joined = lambda x: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)
        self.symbols, self.begin, self.width, self.item = map(joined, (parts, begins, widths, items))
        self.first = np.append(0, np.flatnonzero(self.symbols == 0) + 1)  # where each item with words begins
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.pairs[pair_slots(self.symbols)] = True

    def likely(self, symbols: np.ndarray) -> np.ndarray:
        """Which words of documents can be part of a window: all neighbours around them are neighbours in an item too."""
        least = int(self.width.min())
        apart = np.append(0, np.cumsum(~(self.pairs[pair_slots(symbols)] & (symbols[1:] > 0))))
        begins = symbols[: len(symbols) - least + 1] > 0
        begins &= apart[least - 1 :] == apart[: len(apart) - least + 1]
        so_far = np.concatenate([[0], np.cumsum(begins), np.full(least - 1, begins.sum())])
        at = np.arange(len(symbols))
        return so_far[at + 1] > so_far[np.maximum(at + 1 - least, 0)]

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest stretches that documents and items share: item, word of the item, place in ``symbols``, words.

        The words of the documents become a suffix array, in which
        the text from every window on is looked up, word by word. Windows that follow
        each other in an item and in a document join up to one match.
        """
        none = (np.zeros(0, np.int64),) * 4
        if not len(self.begin) or len(symbols) < self.width.min():
            return none
        inside = self.likely(symbols)
        if not inside.any():
            return none
        kept = np.flatnonzero(inside | np.append(False, inside[:-1]))  # with one more after each stretch, as its end
        shard = np.where(inside, symbols, 0)[kept]
        longest = int(self.width.max())
        order = sort_suffixes(shard, longest=longest).order
        padded = np.append(shard, np.zeros(longest, np.int64))
        low, high = np.zeros(len(self.begin), np.int64), np.full(len(self.begin), len(order))
        for depth in range(longest):
            live = np.flatnonzero((self.width > depth) & (low < high))
            wanted = self.symbols[self.begin[live] + depth]
            first = narrowed(padded[depth:], order, low[live], high[live], wanted, after=False)
            high[live] = narrowed(padded[depth:], order, first, high[live], wanted, after=True)
            low[live] = first
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        place = kept[order[np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which]]]
        begin = self.begin[which]
        sorted_ = np.lexsort((place, place - begin))
        which, place, begin = which[sorted_], place[sorted_], begin[sorted_]
        starts = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(begin, prepend=-2) != 1))
        count = np.diff(np.append(starts, len(place)))
        which, begin = which[starts], begin[starts]
        own = self.first[np.searchsorted(self.first, begin, "right") - 1]
        return self.item[which], begin - own, place[starts], count - 1 + self.width[which]


def _matches_in_block(docs: DataFrame, items: pa.Table, kind: str, window: int) -> DataFrame:
    """``docs`` with ``found``: the words of ``text`` and its matches with these items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)  # at most about BLOCK_BYTES
    held: list[Questions] = []

    @F.arrow_udf(f"n_words long, matches array<struct<item_id:{kind},item_word:long,word:long,words:long>>")
    def find(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Questions(shared.value.column("text").to_pylist(), window))
        questions, ids = held[0], shared.value.column("item_id").combine_chunks()
        number, counts, out = questions.numbers.get, [], []

        def finish(parts: list[np.ndarray]) -> None:
            starts = np.cumsum([0, *map(len, parts)])
            item, item_word, place, words = questions.matches(np.concatenate(parts))
            doc = np.searchsorted(starts, place, "right") - 1
            sorted_ = np.lexsort((item_word, item, place))
            columns = [ids.take(pa.array(item[sorted_])), *(pa.array(x[sorted_]) for x in (item_word, place - starts[doc], words))]
            rows = pa.StructArray.from_arrays(columns, names=["item_id", "item_word", "word", "words"])
            ends = np.append(0, np.cumsum(np.bincount(doc, minlength=len(parts))))
            out.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows))

        parts, size = [], 0
        for text in texts:
            words = words_of(text.as_py())
            counts.append(len(words))
            parts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
            parts[-1] = np.append(parts[-1], 0)
            size += len(words)
            if size >= SHARD_WORDS:
                finish(parts)
                parts, size = [], 0
        if parts:
            finish(parts)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.concat_arrays(out)], names=["n_words", "matches"])

    return docs.withColumn("found", find.asNondeterministic()(F.col("text").cast("binary")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents hold ``window`` or more consecutive words of a benchmark item.

    Returns for each row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words inside a match)
    and ``matches``: ``item_id``, ``item_word`` and ``word`` (where the match begins in the item and in the
    document, in words from 0) and ``words``, its length. Matches are as long as possible.

    Words are letters, digits and non-ASCII characters, with A-Z in lower case. An item with
    fewer words than ``window`` matches as a whole. Null and empty texts have no words, and neither side
    matches then. Items that repeat are matched one by one, under their ids; rows of ``docs`` that repeat get equal
    results. If either table is empty, nothing matches.

    All items are compared with all documents, at most about ``block_bytes`` of items at a time; only such a block is
    sent to all executors.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_matches_in_block(texts, items.where(block == i).toArrow(), kind, window) for i in range(blocks)]
    if blocks > 1:  # equal rows have equal matches, so they can be counted and gathered by content
        digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
        every = reduce(DataFrame.union, [x.select("doc_id", digest, "found", F.lit(i).alias("block")) for i, x in enumerate(found)])
        gathered = every.groupBy("doc_id", "digest").agg(
            F.max("found.n_words").alias("n_words"), F.count_if(F.col("block") == 0).cast("int").alias("rows"),
            F.array_distinct(F.flatten(F.collect_set("found.matches"))).alias("matches"),
        )
        result = gathered.select("doc_id", "n_words", "matches", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("col")
    else:
        result = found[0].select("doc_id", "found.*")
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["word"].alias("start"), (m["word"] + m["words"]).alias("end"))))
    step = lambda seen, x: F.struct(
        F.greatest(seen["end"], x["end"]).alias("end"),
        (seen["n"] + F.greatest(x["end"] - F.greatest(seen["end"], x["start"]), F.lit(0))).alias("n"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return result.select("doc_id", "n_words", F.reduce(spans, zero, step)["n"].alias("n_hit"), "matches")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item, unchanged; rows that share an affected row's ``doc_id`` go too."""
    hit = benchmark_matches(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
