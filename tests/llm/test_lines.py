"""Similar lines against a comparison of all pairs."""

import random
from itertools import combinations

import corpus_pipeline
from wakeline.llm import lines
from test_corpus import groups, invented, rows


def test_groups_match_all_pairs(spark):
    """Families of lines that drift apart edit by edit, so that a group's ends are no longer alike."""
    rng = random.Random(31)
    texts = []
    for _ in range(25):
        words = invented(rng, 45).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(45)] = invented(rng, 1)
    rng.shuffle(texts)
    sets = [{t[i : i + 5] for i in range(len(t) - 4)} for t in texts]
    alike = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [d for _, d in sorted(rows(lines.duplicate_lines(docs), "doc_id", "keep_doc_id"))]
    together = sum(kept[a] == kept[b] for a, b in alike)
    assert together >= 0.99 * len(alike) > 500
    assert all(want <= got for want, got in zip(groups(len(texts), alike), kept))  # nothing joined that isn't linked


def test_only_nearly_similar_pairs_are_compared_in_full(spark):
    """Made-up copies of one text with eight words changed in each, most of them too far apart from each other."""
    rng = random.Random(8)
    original, texts = invented(rng, 90).split(), []
    for _ in range(150):
        words = list(original)
        for at in rng.sample(range(90), 8):
            words[at] = invented(rng, 1)
        texts.append(" ".join(words))
    texts += [text + " " + invented(rng, 1) for text in texts[:20]]
    sets = [{t[i : i + 5] for i in range(len(t) - 4)} for t in texts]
    every = list(combinations(range(len(texts)), 2))
    alike = {(a, b) for a, b in every if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    table = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    one_band = table.selectExpr("0L AS band", "key", "0L AS sketch", "key AS group")
    compared = set(rows(lines.pairs_apart(one_band, table), "a", "b"))
    assert alike <= compared and 20 <= len(alike) and len(compared - alike) < 0.1 * len(every)


def test_texts_are_shuffled_once_for_signatures_and_their_lines(spark, capsys):
    """Made-up lines, of which two differ in their last character."""
    rng = random.Random(12)
    texts = [invented(rng, 40) for _ in range(30)]
    texts.append(texts[0] + "!")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = lines.with_bands(lines.distinct_lines(lines.split_lines(docs)))
    assert {text for (text,) in rows(met, "text")} == {texts[0], texts[-1]}
    assert all(size == 2 for (bands,) in rows(met, "bands") for _, size in bands)
    capsys.readouterr()
    met.collect()
    met.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_every_shingle_counts_for_signatures(spark):
    """Made-up pairs of short lines, of which the second has one more character: both have only a few shingles."""
    rng = random.Random(5)
    short = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(short + [x + "!" for x in short])), "doc_id long, text string")
    gone = rows(lines.duplicate_lines(docs).where("not kept"), "doc_id", "keep_doc_id")
    assert all(d == k + 400 for d, k in gone) and len(gone) >= 0.65 * 400


def test_stage_drops_short_near_copies(spark):
    rng = random.Random(6)
    short = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(short + [x + "!" for x in short])), "doc_id long, text string")
    left = dict(rows(corpus_pipeline.distinct_lines(spark, docs, ""), "doc_id", "text"))
    assert [left[i] for i in range(400)] == short and sum(left[i] == "" for i in range(400, 800)) >= 0.65 * 400
