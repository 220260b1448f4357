"""Exact duplicates through a cuckoo-filter index of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_package

SLOTS = 4  # entries of a bucket
MAX_MOVES = 200  # displaced entries before the table counts as full
SCHEMA = "digest binary, keep_id long, group_size long, withdrawn boolean"


class DigestIndex:
    """Cuckoo filter over live digests, with each digest's own record behind its tag.

    A lookup compares 16-bit tags in two buckets and verifies a hit against the
    whole digest stored there, so a tag shared by chance is no match. An
    insertion that finds both buckets full moves entries on; if that doesn't
    end, the table doubles and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * SLOTS)
        self.records: list[list | None] = [None] * (buckets * SLOTS)
        self.size = 0

    def _place(self, digest: bytes) -> tuple[int, int]:
        tag = int.from_bytes(digest[:2], "little") | 1 << 16
        return tag, int.from_bytes(digest[2:10], "little") & self.mask

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ tag * 0x5BD1E995) & self.mask

    def _slot(self, digest: bytes) -> int:
        tag, bucket = self._place(digest)
        for at in (bucket * SLOTS, self._other(bucket, tag) * SLOTS):
            for slot in range(at, at + SLOTS):
                if self.tags[slot] == tag and self.records[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> list | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.records[slot]

    def insert(self, record: list) -> None:
        """Add a record whose first item is its digest, which must not be live yet."""
        while (record := self._try(record)) is not None:
            live = [x for x in self.records if x is not None]
            self._clear(2 * (self.mask + 1))
            for x in live:
                if (left := self._try(x)) is not None:
                    self.insert(left)

    def _try(self, record: list) -> list | None:
        tag, bucket = self._place(record[0])
        for move in range(MAX_MOVES):
            for at in (bucket * SLOTS, self._other(bucket, tag) * SLOTS):
                for slot in range(at, at + SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.records[slot] = tag, record
                        self.size += 1
                        return None
            bucket = self._other(bucket, tag)
            slot = bucket * SLOTS + move % SLOTS
            self.tags[slot], tag = tag, self.tags[slot]
            self.records[slot], record = record, self.records[slot]
        return record

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.tags[slot], self.records[slot] = 0, None
        self.size -= 1
        return True

    def live(self) -> Iterator[list]:
        return (x for x in self.records if x is not None)


def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per live digest of a partition: largest id and number of rows.

    A withdrawn digest leaves the index and stays in the result only as a mark,
    for the step that follows.
    """
    index = DigestIndex()
    gone = set()
    for batch in batches:
        for digest, top, size, withdrawn in zip(*(column.to_pylist() for column in batch.columns)):
            if withdrawn:
                index.delete(digest)
                gone.add(digest)
            elif digest in gone:
                continue
            elif (record := index.get(digest)) is None:
                index.insert([digest, top, size])
            else:
                record[2] += size
                if top is not None and (record[1] is None or top > record[1]):
                    record[1] = top
    rows = [(*x, False) for x in index.live()] + [(x, None, 0, True) for x in gone]
    names = ["digest", "keep_id", "group_size", "withdrawn"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    for i in range(0, len(rows), 10_000):
        columns = zip(*rows[i : i + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=names)


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest ``doc_id``.

    Returns a row per document: ``doc_id``, ``keep_id``, ``group_size`` (rows
    with that text), ``kept`` and ``text_sha256``. Texts are equal if their
    SHA-256 digests are; null counts as empty. ``withdrawn`` may hold texts
    that must go (column ``text``): their documents get no ``keep_id``, size 0
    and aren't kept. Rows that repeat both id and text stay or go together; a
    row without ``doc_id`` stays only if no row with that text has one.

    Each task indexes the digests it reads and passes on one row for each, so a
    text that makes up a third of all rows is a few rows in the shuffle that
    gathers equal digests for the second index.
    """
    ship_package(docs.sparkSession)

    def digests(texts: DataFrame):
        return F.unhex(F.sha2(F.coalesce(texts["text"], F.lit("")).cast("binary"), 256))

    def rows(texts: DataFrame, top, gone: bool) -> DataFrame:
        return texts.select(
            digests(texts).alias("digest"), top.cast("long").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"), F.lit(gone).alias("withdrawn"),
        )

    events = rows(docs, docs["doc_id"], False)
    if withdrawn is not None:
        events = events.union(rows(withdrawn, F.lit(None), True))
    groups = (
        events.mapInArrow(merge_groups, SCHEMA).repartition("digest").mapInArrow(merge_groups, SCHEMA)
    )
    return (
        docs.select("doc_id", digests(docs).alias("digest")).join(groups, "digest")
        .select(
            "doc_id", "keep_id", "group_size",
            (~F.col("withdrawn") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
