"""Language identification of mixed-language text, by spans of words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.words import flat, word_blocks
from wakeline.session import ship_package

BITS = 15  # a byte trigram falls into one of 2 ** BITS features
SWITCH = 12.0  # log-likelihood that a change of language costs
UNKNOWN = "und"

# First code points of Unicode's blocks by script, up to the next entry. "Other" is whatever has no entry of its own.
SCRIPTS = [
    (0x00, "Latin"), (0x2B0, "Other"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"),
    (0x590, "Hebrew"), (0x600, "Arabic"), (0x700, "Syriac"), (0x750, "Arabic"), (0x780, "Thaana"),
    (0x7C0, "Other"), (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "Gurmukhi"), (0xA80, "Gujarati"),
    (0xB00, "Oriya"), (0xB80, "Tamil"), (0xC00, "Telugu"), (0xC80, "Kannada"), (0xD00, "Malayalam"),
    (0xD80, "Sinhala"), (0xE00, "Thai"), (0xE80, "Lao"), (0xF00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"), (0x1780, "Khmer"),
    (0x1800, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"),
    (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7FC, "Other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "Other"), (0xFE70, "Arabic"), (0xFF00, "Latin"),
    (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "Other"), (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


def _letter_bits() -> np.ndarray:
    """The script of every code point that is a letter, as a bit; 0 for all others."""
    points = np.arange(0x110000)
    bits = np.array([1 << SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int64)
    letter = np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, bits[np.searchsorted([x for x, _ in SCRIPTS], points, "right") - 1], 0)


LETTER_BITS = _letter_bits()


def trigrams(data: np.ndarray) -> np.ndarray:
    """Feature of the three bytes that begin at each byte, A-Z lower-cased."""
    low = data.astype(np.uint32)
    low += 32 * ((low >= 65) & (low <= 90)).astype(np.uint32)
    ends = np.append(low, np.array([32, 32], np.uint32))
    mixed = ends[:-2] * np.uint32(0x9E3779B1) + ends[1:-1] * np.uint32(0x85EBCA6B) + ends[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)


def word_scripts(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The scripts of each word's letters, as one bit for each; ``start`` begins the words."""
    bits = np.zeros(len(data), np.int64)
    plain = data < 128
    bits[plain] = LETTER_BITS[data[plain]]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        tail = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
        b, c, d, e = data[lead].astype(np.int64), *(tail[lead + k] & 63 for k in (1, 2, 3))
        point = np.where(b < 0xE0, (b & 31) << 6 | c, np.where(b < 0xF0, (b & 15) << 12 | c << 6 | d, (b & 7) << 18 | c << 12 | d << 6 | e))
        bits[lead] = LETTER_BITS[np.minimum(point, len(LETTER_BITS) - 1)]  # broken bytes can go beyond
    return np.bitwise_or.reduceat(bits, start)


@dataclass
class LanguageModel:
    """Log-likelihoods of byte trigrams and the scripts in use, for each learned language."""

    languages: list[str]
    scores: np.ndarray  # features x languages
    scripts: np.ndarray  # bits of the scripts that each language uses
    switch: float = SWITCH


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language of the rows that a task reads; scripts follow the trigrams."""
    size = (1 << BITS) + 64
    tables: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for block in word_blocks(batch.column(1)):
            feature, scripts = trigrams(block.data), word_scripts(block.data, block.start)
            row = block.row[np.maximum(np.searchsorted(block.start, np.arange(len(block.data)), "right") - 1, 0)]
            for lang in set(langs[np.unique(block.row)]):
                table = tables.setdefault(lang, np.zeros(size, np.int64))
                mine = langs == lang
                table += np.bincount(feature[mine[row]], minlength=size)
                used = scripts[mine[block.row]]
                for k in range(len(SCRIPT_NAMES)):
                    table[(1 << BITS) + k] += np.count_nonzero(used >> k & 1)
    for lang, table in tables.items():
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(at), pa.string()), "feature": pa.array(at, pa.int64()), "n": pa.array(table[at], pa.int64())}
        )


def fit_languages(docs: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Learn from at most ``rows_per_language`` texts of each ``lang`` (by hash of ``doc_id``).

    Rows without text or language teach nothing. What comes back to the driver
    is one count per language and feature, whatever the size of the texts.
    """
    ship_package(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    # Slices of the hash keep its order; their counts tell which of them the smallest hashes lie in.
    places = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).withColumn("slice", F.shiftright("hash", 52))
    so_far = F.sum("n").over(Window.partitionBy("lang").orderBy("slice"))
    room = (
        places.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("n"))
        .select("lang", "slice", (F.lit(rows_per_language) - so_far + F.col("n")).alias("room")).where("room > 0")
    )
    order = Window.partitionBy("lang", "slice").orderBy("hash", "doc_id")
    picked = (
        places.join(room, ["lang", "slice"]).withColumn("place", F.row_number().over(order))
        .where("place <= room").select("doc_id").distinct()
    )
    counts = (
        known.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(picked), "doc_id", "left_semi")  # rows_per_language for each at most
        .select("lang", "text").mapInArrow(_counts, "lang string, feature long, n long")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BITS) + 64, max(len(languages), 1)))
    table[counts["feature"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, used = table[: 1 << BITS] + 0.1, table[1 << BITS :]
    scores = np.log(grams / grams.sum(axis=0))
    common = used >= 0.02 * np.maximum(used.sum(axis=0), 1)
    scripts = (common * (1 << np.arange(64, dtype=np.uint64))[:, None].astype(np.float64)).sum(axis=0).astype(np.int64)
    return LanguageModel(languages, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), scripts)


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi: the best label of each word where a change between words costs ``switch``."""
    total = np.cumsum(scores, axis=0, dtype=np.float64)
    top = int(total[-1].argmax())
    lead = total - total[:, [top]]
    below = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), lead[:-1]]), axis=0)
    others = np.delete(scores, top, axis=1).max(axis=1, initial=-np.inf) - scores[:, top]
    if (lead - below).max() <= switch and others.sum() <= 0:
        return np.full(len(scores), top)  # no stretch, and no path without this language, gains enough
    values, came = scores[0].tolist(), []
    stay = list(range(len(values)))
    for row in scores[1:].tolist():
        most = max(values)
        moved = most - switch
        if moved > min(values):
            high = values.index(most)
            came.append([high if moved > v else k for k, v in zip(stay, values)])
            values = [(moved if moved > v else v) + x for v, x in zip(values, row)]
        else:
            came.append(stay)
            values = [v + x for v, x in zip(values, row)]
    path = [values.index(max(values))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def label_batch(model: LanguageModel, texts: pa.Array) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the text's letters, and spans of every text of a binary column."""
    parts: dict[int, list[tuple]] = {}
    offsets = flat(texts)[1]
    for block in word_blocks(texts):
        scripts = word_scripts(block.data, block.start)
        grams = model.scores[trigrams(block.data)]
        scores = np.add.reduceat(grams, block.start)
        fits = (scripts[:, None] & model.scripts) != 0
        scores[~fits & fits.any(axis=1, keepdims=True)] -= 1e3  # a script that the language doesn't use
        scores[scripts == 0] = 0
        edges = np.append(np.flatnonzero(np.diff(block.row, prepend=-1)), len(block.row)).tolist()
        for i, j in zip(edges, edges[1:]):
            row = int(block.row[i])
            shift = block.at - int(offsets[row])
            parts.setdefault(row, []).append((scores[i:j], scripts[i:j] != 0, block.start[i:j] + shift, block.end[i:j] + shift))
    out: list[tuple[str, float, list[dict]]] = []
    for row in range(len(texts)):
        if row not in parts or not model.languages:
            out.append((UNKNOWN, 0.0, []))
            continue
        scores, letters, start, end = (x[0] if len(x) == 1 else np.concatenate(x) for x in zip(*parts[row]))
        if not letters.any():
            out.append((UNKNOWN, 0.0, []))
            continue
        path = best_path(scores, model.switch)
        weight = np.bincount(path, (end - start) * letters, len(model.languages))
        top = int(weight.argmax())
        first = np.flatnonzero(np.diff(path, prepend=-1))
        last = np.append(first[1:], len(path)) - 1
        spans = [
            {"start": a, "end": b, "lang": model.languages[k]}
            for a, b, k in zip(start[first].tolist(), end[last].tolist(), path[first].tolist())
        ]
        out.append((model.languages[top], float(weight[top] / weight.sum()), spans))
    return out


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, ``score`` and ``spans`` of a text column, as ``identify_languages`` describes them."""

    @F.arrow_udf("lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
    def label(texts: pa.Array) -> pa.Array:
        found = [x for i in range(0, len(texts), 500) for x in label_batch(model, texts[i : i + 500])]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
        kinds = {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}
        columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, names=list(kinds))

    # Spark repeats a deterministic function where a filter and a projection both use it.
    return label.asNondeterministic()(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document.

    Each word gets the log-likelihood of its byte trigrams in the languages that
    use its script; the best path with a cost for every change labels the words.
    ``spans`` lists stretches of one language by UTF-8 byte offset (end
    exclusive), ``lang_pred`` is the language of most of the text and ``score``
    its share. Null texts and texts without letters give ``und``, score 0 and no
    spans. Equal texts get equal results, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
