"""Periodic runs of words against a search of every period."""

import random

from wakeline.llm import runs
from test_corpus import ODD, odd, rows


def every_run(words, min_words, min_repeats):
    found, n = [], len(words)
    for q in range(1, n // min_repeats + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                part = words[start : i + q]
                smaller = any(part[d:] == part[:-d] for d in range(1, q))
                if len(part) >= max(min_words, min_repeats * q) and not smaller:
                    found.append((start, len(part), q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    """Few different words, often with a periodic end."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 5]))) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.6:
        first = rng.randrange(len(words))
        period = 1 + (len(words) - first) // rng.randint(3, 10)
        words = words[:first] + [words[first + i % period] for i in range(len(words) - first)]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(21)
    texts = [made_up_words(rng) for _ in range(400)]
    docs = spark.createDataFrame([(i, " \n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    for least, repeats in ((6, 4), (2, 2), (10, 3)):
        got = {r.doc_id: r for r in runs.collapse_runs(docs, least, repeats).collect()}
        for i, words in enumerate(texts):
            want = every_run(words, least, repeats)
            assert [(r.start, r.length, r.period) for r in got[i].runs] == want
            gone = {k for start, length, q in want for k in range(start + q, start + length)}
            assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone) and got[i].n_words == len(words)


def test_long_and_odd_texts(spark, odd):
    assert runs.find_runs([[b"a"] * 100_000, [b"a", b"b"] * 50_000], 6, 4) == [[(0, 100_000, 1)], [(0, 100_000, 2)]]
    clean = runs.collapse_runs(odd)
    assert clean.columns == [*odd.columns, "runs"]  # n_words was there and is replaced
    got = rows(clean, "doc_id", "text", "runs")
    assert len(got) == len(ODD) and all(not found for *_, found in got)
    assert {(d, t) for d, t, _ in got if d in (1, 2, 3, 9)} == {(1, None), (2, ""), (3, ""), (9, "a b c d")}
    assert runs.collapse_runs(odd.limit(0)).count() == 0
