"""Byte-level BPE: encoding texts to token ids and decoding them again."""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_package

CACHED_PIECES = 300_000  # resolved pieces that a worker remembers before it starts afresh
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # as Unicode defines it
# Letters, decimal digits, other signs and white space as Python's own classes see them.
COMMON = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

ODD_LATIN = "\x1c\x1d\x1e\x1f²³¹¼½¾".encode("latin-1")  # the characters below U+0100 seen otherwise


@lru_cache
def exact_patterns() -> tuple[re.Pattern, re.Pattern]:
    """The split pattern with all classes written out, and the characters that need it.

    It is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Python's classes differ from Unicode's for numbers that aren't decimal
    digits, and for four control characters.
    """
    ranges: dict[str, list[str]] = {}
    first, kind = 0, ""
    for point in range(sys.maxunicode + 2):
        category = unicodedata.category(chr(point)) if point <= sys.maxunicode else ""
        now = category if category in ("Nd", "Nl", "No") else category[:1]
        if now != kind:
            ranges.setdefault(kind, []).append(f"\\U{first:08x}-\\U{point - 1:08x}")
            first, kind = point, now
    letters, odd = "".join(ranges["L"]), "".join(ranges["Nl"] + ranges["No"])
    numbers = "".join(ranges["Nd"]) + odd
    unusual = [chr(x) for x in range(sys.maxunicode + 1) if chr(x).isalnum() and unicodedata.category(chr(x))[0] not in "LN"]
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    ), re.compile(f"[\\x1c-\\x1f{odd}{re.escape(''.join(unusual))}]")


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    exact, needs = exact_patterns()
    try:  # most texts, and told quickly
        narrow = text.encode("latin-1")
        odd = len(narrow.translate(None, ODD_LATIN)) < len(narrow)
    except UnicodeEncodeError:
        odd = needs.search(text)
    return (exact if odd else COMMON).findall(text)


class PerfectHash:
    """Minimal perfect hash from a fixed set of byte strings to their values.

    Keys fall into small buckets. For each bucket, largest first, a displacement
    is searched that sends its keys to free places of a table as large as the
    set; a bucket with one key simply names its place.
    """

    def __init__(self, values: dict[bytes, int]) -> None:
        self.size, self.buckets = len(values), len(values) // 2 + 1
        groups: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.buckets].append((h, key))
        self.shift = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [-1] * self.size
        free = iter(range(self.size))
        for bucket in sorted(range(self.buckets), key=lambda i: -len(groups[i])):
            group = groups[bucket]
            if len(group) == 1:
                shift = -1 - next(i for i in free if self.keys[i] is None)
            else:
                shift = 0
                while True:
                    places = {self._place(h, shift) for h, _ in group}
                    if len(places) == len(group) and all(self.keys[i] is None for i in places):
                        break
                    shift += 1
            self.shift[bucket] = shift
            for h, key in group:
                place = self._place(h, shift)
                self.keys[place], self.values[place] = key, values[key]

    def _place(self, h: int, shift: int) -> int:
        if shift < 0:
            return -1 - shift
        return ((h ^ shift * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 >> 24 & 0xFFFFFFFFFF) % self.size

    def get(self, key: bytes) -> int:
        """The key's value, or -1 if it isn't in the set."""
        h = xxhash.xxh3_64_intdigest(key)
        place = self._place(h, self.shift[h % self.buckets])
        return self.values[place] if self.keys[place] == key else -1


class PieceIds(dict):
    """Token ids of pieces, as little-endian 32-bit integers, resolved when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.whole = ranks, PerfectHash(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.whole.get(data)
        ids = np.array([rank] if rank >= 0 else self.merged(data), "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def merged(self, data: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first, until no pair is a token.

        Parts form a linked list over the bytes where they begin. The heap holds
        the ranks of pairs; a pair whose parts have changed since is skipped.
        """
        n, ranks = len(data), self.ranks
        end = list(range(1, n + 1))  # where the part that begins here ends; 0: part of another
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                after = end[stop]
                if (r := ranks.get(data[i:after])) is not None:
                    heappush(heap, (r, i, after))
            if i and (r := ranks.get(data[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        return ids


def read_ranks(path: str) -> bytes:
    """A vocabulary file: a line for each token with its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in vocabulary.splitlines() if x)}
        self.ids = PieceIds(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(vocabulary)


def _over_texts(df: DataFrame, column: str, kind: pa.DataType, vocabulary: bytes, convert) -> Iterator:
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        at = None
        for whole in batches:
            at = whole.schema.get_field_index(column) if at is None else at
            for i in range(0, len(whole), 256):
                batch = whole.slice(i, 256)
                values = [convert(own, x) for x in batch.column(at).to_pylist()]
                yield batch.set_column(at, pa.field(column, kind), pa.array(values, kind))

    return run


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, for the contents of a vocabulary file.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. Null
    and empty texts have none; no text is special. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("ids"))
    run = _over_texts(texts, "ids", pa.binary(), vocabulary, lambda own, text: own.encode(text))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """The columns of ``encode``'s result and ``decoded``: the bytes that the ids stand for."""
    rows = encoded.select("doc_id", "ids", F.col("ids").alias("decoded"))
    run = _over_texts(rows, "decoded", pa.binary(), vocabulary, lambda own, ids: own.decode(ids or b""))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
