"""Benchmark windows in documents against a comparison of all windows."""

import random
import re

from wakeline.llm import contamination
from test_corpus import ODD, invented, odd, rows


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def compared(docs, items, window):
    """Words, hit words and items with an occurrence, of every document."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        width = min(window, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if (held := windows.get(tuple(words[i : i + width]))) is not None:
                    found |= held
                    hit |= set(range(i, i + width))
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_matches_equal_all_windows_compared(spark):
    rng = random.Random(22)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "é,x", "٣"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 90))) for i in range(60)] + [(5, "a b"), (5, "a b"), (None, text(40)), (70, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for lengths in ([7, 9, 14], [0, 1, 3, 12]):
        items = [(i, text(rng.choice(lengths))) for i in range(25)] + [(30, None)]
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        for block_bytes in (1 << 20, 90):  # all items at once, and a few at a time
            found = contamination.benchmark_matches(table, benchmark, 6, block_bytes).collect()
            got = [(r.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in found]
            assert sorted(got, key=repr) == compared(docs, items, 6)


def test_longest_match_and_removal(spark):
    rng = random.Random(23)
    item = invented(rng, 40).split()
    texts = [invented(rng, 30), f"{invented(rng, 12)} {' '.join(item[5:30]).upper()} {invented(rng, 9)}", " ".join(item[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")
    (match,), = rows(contamination.benchmark_matches(docs, benchmark).where("doc_id = 1"), "matches")[0]
    assert tuple(match) == ("q", 5, 12, 25)
    assert sorted(rows(contamination.without_benchmark(docs, benchmark))) == [(0, texts[0]), (2, texts[2])]


def test_odd_documents(spark, odd):
    benchmark = spark.createDataFrame([(1, "one"), (2, ""), (None, "without an ID")], "item_id long, text string")
    found = contamination.benchmark_matches(odd, benchmark)
    assert found.count() == len(ODD) and sorted(rows(found.where("n_hit > 0"), "doc_id", "n_hit"), key=repr) == [(5, 1), (6, 1), (6, 1), (None, 3)]
    left = contamination.without_benchmark(odd, benchmark)
    assert left.columns == odd.columns and left.count() == len(ODD) - 4
    assert contamination.benchmark_matches(odd.limit(0), benchmark).count() == 0
    assert contamination.without_benchmark(odd, benchmark.limit(0)).count() == len(ODD)
