"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.bpe import CACHED_PIECES, split
from wakeline.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Tokens(dict):
    """Token ids of pieces of text as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in vocabulary.splitlines() if x)}
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split(text)))


@lru_cache(maxsize=2)
def tokens(vocabulary: bytes) -> Tokens:
    """One table for all tasks of a Python worker."""
    return Tokens(vocabulary)


class Packer:
    """Open windows of ``length`` ids, at most ``windows`` of them at a time.

    A piece is (document, start, ids, ids of the whole document).
    """

    def __init__(self, length: int, windows: int) -> None:
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list[tuple]]] = []  # free ids, pieces

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that it fills."""
        full = len(ids) - len(ids) % self.length
        for i in range(0, full, self.length):
            yield [(doc, i, ids[i : i + self.length], len(ids))]
        if full < len(ids):
            yield from self._place((doc, full, ids[full:], len(ids)))

    def _place(self, piece: tuple) -> Iterator[list[tuple]]:
        doc, start, ids, total = piece
        fits = [i for i, (free, _) in enumerate(self.open) if free >= len(ids)]
        if fits:
            best = min(fits, key=lambda i: self.open[i][0])
            free, pieces = self.open.pop(best)
            pieces.append(piece)
            if free == len(ids):
                yield pieces
            else:
                self.open.append((free - len(ids), pieces))
        elif len(self.open) < self.windows:
            self.open.append((self.length - len(ids), [piece]))
        else:  # the fullest goes, filled up with the first part of this piece
            free, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
            yield [*pieces, (doc, start, ids[:free], total)]
            yield from self._place((doc, start + free, ids[free:], total))

    def close(self) -> Iterator[list[tuple]]:
        """Merge what is still open into full windows, and cut the rest at powers of two."""
        rest = [piece for _, pieces in self.open for piece in pieces]
        self.open = []
        left = sum(len(ids) for _, _, ids, _ in rest)
        room, pieces = self._room(left), []
        for doc, start, ids, total in rest:
            while len(ids):
                part = ids[:room]
                pieces.append((doc, start, part, total))
                start, ids, room, left = start + len(part), ids[len(part) :], room - len(part), left - len(part)
                if not room:
                    yield pieces
                    room, pieces = self._room(left), []

    def _room(self, left: int) -> int:
        return self.length if left >= self.length else 1 << max(left, 1).bit_length() - 1


def pack(
    docs: DataFrame, vocabulary: bytes, length: int = 1024, end_id: int = 0, windows: int = 32
) -> DataFrame:
    """Pieces of documents, packed into sequences of ``length`` ids without padding.

    A document's ids are its text's tokens and ``end_id``; null counts as empty.
    Returns for each piece its ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` (ids of the whole document), ``sequence_id``, ``offset`` in
    that sequence and the ``ids`` (little-endian unsigned 32-bit integers).
    ``vocabulary`` is the content of a rank file.

    Each partition of the input is packed on its own, in the order of its rows,
    with a fixed number of open windows. Only its last sequences are shorter
    than ``length``, with lengths that are powers of two. Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokens(shared.value).of, Packer(length, windows)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        kind = None

        def written(done: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in done:
                offset = 0
                for doc, start, ids, total in pieces:
                    rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=names)

        for part in batches:
            kind = part.schema.field(0).type
            for doc, text in zip(part.column(0), part.column(1)):
                written(packer.add(doc.as_py(), np.frombuffer(encode(text.as_py()) + end, "<u4")))
                if len(rows) >= 4000:
                    yield batch()
        written(packer.close())
        if rows:
            yield batch()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
