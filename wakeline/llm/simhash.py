"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.components import connected_components
from wakeline.llm.storage import stored
from wakeline.session import ship_package

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z are lower-cased. A bit is
    set if it is set in over half of the shingles' XXH64 values; a shingle
    counts as often as it occurs. A text with fewer words than a shingle is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[-(last + 1):].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in spans), np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``fingerprint`` values. Every one emits all variants within half the distance. Two
    fingerprints share a variant exactly if they are at most ``max_bits`` apart,
    so all that meet at a variant are linked to the first of them; at most as
    many can meet there as a fingerprint has variants.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides emit variants within half of it")
    flips = [sum(1 << i for i in c) for k in range(max_bits // 2 + 1) for c in combinations(range(64), k)]
    flips = [x - (1 << 64) if x >> 63 else x for x in flips]
    variants = prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    first = F.first("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (
        variants.select("fingerprint", first.alias("first")).where("fingerprint != first").distinct()
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= max_bits)
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. Copies share
    one fingerprint, which is compared once. Null and empty texts have
    fingerprint 0 and link like any other. Rows that repeat a ``doc_id`` share
    its component only if their texts link. A row without ``doc_id`` takes the
    component of the others (null if none has an id). An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    classes = stored(
        distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-classes"
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
