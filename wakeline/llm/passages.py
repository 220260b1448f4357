"""Passages that repeat within and across documents, by hashes of their words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.storage import stored
from wakeline.session import ship_package

MIN_WORDS = 30
WORD = re.compile(r"\S+")
BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


HASHES = WordHashes()


def windows(text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words, and the anchor of each.

    The anchor is the smallest hash of the shorter word sequences inside the
    window. It depends on the window's words alone, and neighbouring windows mostly share it.
    """
    words = text.lower().split()
    if len(words) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers = np.full(len(words) + 1, BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(len(words) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words)) * powers[:-1], out=sums[1:])
    sequences = lambda k: (sums[k:] - sums[:-k]) * inverse[: len(words) - k + 1]
    span = 1 << max(0, (n * 2 // 3).bit_length() - 1)
    least, step = sequences(n - span + 1), 1
    while step < span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return sequences(n).view(np.int64), least.view(np.int64)


def _stretches(min_words: int):
    """For ``mapInArrow``: each run of windows with one anchor, with 32 bits of every window's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, parts, sizes, held = [], [], [], [], 0
            for i, text in enumerate(batch.column(1).to_pylist()):
                hashes, least = windows(text, min_words)
                if len(hashes):
                    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                    rows.append(np.full(len(starts), i))
                    anchors.append(least[starts])
                    sizes.append(np.diff(starts, append=len(hashes)))
                    parts.append((hashes >> 32).astype(np.int32))
                    held += len(hashes)
                if rows and (held > 500_000 or i == len(batch) - 1):
                    yield _batch(batch.column(0), rows, anchors, parts, sizes)
                    rows, anchors, parts, sizes, held = [], [], [], [], 0
            if rows:
                yield _batch(batch.column(0), rows, anchors, parts, sizes)

    return run


def _batch(docs: pa.Array, rows: list, anchors: list, parts: list, sizes: list) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [docs.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(anchors)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))],
        names=["doc_id", "anchor", "parts"],
    )


def repeated_spans(text: str, known: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Begin and end of every passage whose words all lie in repeated windows of ``min_words`` words.

    A window is repeated if ``known`` has its anchor or its key (it stands in an
    earlier document), or if it stands in this text before, without overlap.
    """
    hashes, anchors = windows(text, min_words)
    if not len(hashes):
        return []
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    again = np.arange(len(hashes)) - first[which] >= min_words
    if len(known):
        again |= np.isin(anchors, known) | np.isin(anchors ^ (hashes >> 32), known)
    if not again.any():
        return []
    change = np.zeros(len(hashes) + min_words, np.int64)
    change[: len(hashes)] += again
    change[min_words:] -= again
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # begins and ends by turns; the last window's end is always one
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[i][0], places[j - 1][1]) for i, j in zip(edges[::2].tolist(), edges[1::2].tolist())]


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans; of the white space around a span, what precedes it stays."""
    out, at = [], 0
    for start, end in spans:
        out.append(text[at:start])
        at = end + len(text[end:]) - len(text[end:].lstrip()) if end < len(text) else end
    return "".join([*out, text[at:]])


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without passages that stand earlier, and the offsets of what went.

    All columns stay but for ``text``; ``removed`` is added or replaced: begin and end (in
    characters of the original text) of every span taken out.

    A passage is ``min_words`` consecutive words or more, wherever it begins and ends;
    case and white space don't count. Its occurrence in the smallest ``doc_id``,
    and there the first, stays. Later ones are removed from their first
    to their last repeated word, so stock phrases stay. Null and empty texts stay as they are. Rows
    that repeat a ``doc_id``, or have none, are compared with other documents
    but not with each other. An empty table gives no rows.

    All windows of ``min_words`` words are compared, grouped by their anchors. Most
    anchors stand in one document only, or always among the same words, and are settled
    as a whole; only where the words around an anchor differ does each window become a row.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    stretches = (
        docs.where("doc_id is not null and text is not null").select("doc_id", "text")
        .mapInArrow(_stretches(min_words), f"doc_id {kind}, anchor long, parts array<int>")
    )
    shared = (
        stretches.select("doc_id", "anchor", F.xxhash64("parts").alias("form")).groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("form") == F.max("form")).alias("whole"))
        .where("first < last").select("anchor", "first", "whole")
    )
    met = stored(
        stretches.join(shared, "anchor").where("not whole or doc_id > first")
        .select("doc_id", "anchor", "whole", F.when(~F.col("whole"), F.col("parts")).alias("parts")),
        "shared-stretches",
    )
    keys = met.where("not whole").select("doc_id", "anchor", F.explode("parts").alias("part")).select(
        "doc_id", F.col("anchor").bitwiseXOR(F.col("part").cast("long")).alias("key")
    )
    first = (
        keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        .select("key", "first")
    )
    later = (
        keys.join(first, "key").where("doc_id > first").select("doc_id", "key")
        .union(met.where("whole").select("doc_id", "anchor"))
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("key").alias("known"))
    )

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def clean(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, known):
            spans = [] if text is None else repeated_spans(text, np.array([] if digests is None else digests, np.int64), min_words)
            rows.append((cut(text, spans) if spans else text, [{"start": i, "end": j} for i, j in spans]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    return (
        docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id")).join(later, "id", "left")
        .select("doc", clean("doc.text", "known").alias("clean"))
        .select(F.col("doc").withField("text", F.col("clean.text")).withField("removed", F.col("clean.removed")).alias("doc"))
        .select("doc.*")
    )
