"""The corpus operators against brute force, exact round trips and held-out rows."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from wakeline.llm import bpe, exact, language, licenses, lines, packing, passages, quality, simhash, vectors
from wakeline.llm.components import connected_components

LONG = " ".join(f"Word{i} and more" for i in range(20_000))
# Made up for the test: nulls, empty and very long texts, a repeated row, and columns that clash with the operators' own.
ODD = [
    (1, None, "en"), (2, "", "en"), (3, " \n ", None), (4, LONG, "en"), (5, "one", "de"), (6, "one", "de"), (6, "one", "de"),
    (None, "without an id", "en"), (8, "Ünï çödé ½ ² 漢字 ا \x1c x", "fr"), (9, "a\n\nb  c\t d ", "fr"), (10, "!!! ... 123", None),
]
CLASH = ["id", "key", "digest", "node", "component_id", "gone", "removed", "known", "ids", "group", "line", "found", "n_words"]


def groups(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return docs.select("*", *(F.lit("x").alias(c) for c in CLASH)).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def rows(df, *columns):
    return [tuple(r) for r in df.select(*(columns or ['*'])).collect()]


def invented(rng, n):
    """Random words, made up for the test."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, i) for i in range(101, 140)] + [(i, i + 1) for i in range(200, 600)]
    want = groups(601, links)
    got = dict(rows(connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert got == {x: want[x] for a, b in links if a != b for x in (a, b)}
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")).count() == 0


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = invented(rng, 60).split()
        texts.append(" ".join(base))
        for _ in range(3):
            base = list(base)
            base[rng.randrange(60)] = "edited"
            texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(rows(simhash.near_duplicates(docs, 3, 2), "doc_id", "fingerprint", "component_id"))
    for (_, found, _), text in zip(got, texts):
        words = text.split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
        assert found % (1 << 64) == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if ((got[a][1] ^ got[b][1]) % (1 << 64)).bit_count() <= 2]
    assert links and [c for *_, c in got] == groups(len(texts), links)


def test_simhash_odd_rows(odd):
    got = rows(simhash.near_duplicates(odd), "doc_id", "fingerprint", "component_id")
    assert len(got) == len(ODD)
    assert {(d, c) for d, f, c in got if f == 0} == {(1, 1), (2, 1), (3, 1)}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_simhash_with_repeated_and_missing_ids(spark):
    rng = random.Random(12)
    base = invented(rng, 400).split()
    edited = [*base[:200], "edited", *base[201:]]
    prints = [simhash.fingerprint(" ".join(x).encode(), 3) for x in (base, edited)]
    bits = ((prints[0] ^ prints[1]) % (1 << 64)).bit_count()
    own = invented(rng, 50)
    docs = [(5, " ".join(base)), (4, " ".join(edited)), (5, own), (None, " ".join(base)), (None, invented(rng, 50))]
    got = simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 3, bits + bits % 2)
    assert sorted(rows(got, "doc_id", "component_id"), key=repr) == [(4, 4), (5, 4), (5, 5), (None, 4), (None, None)]


def test_near_lines(spark, odd):
    rng = random.Random(3)
    lines_of = [invented(rng, 40) for _ in range(30)]
    edited = [" ".join([*x.split()[:7], "edited", *x.split()[8:]]) for x in lines_of]
    docs = spark.createDataFrame([(1, "\n".join(lines_of)), (2, "\n".join(["Short one", *edited])), (3, "Short one\n" + lines_of[0].upper())], "doc_id long, text string")
    got = {(d, n): (k, m, kept) for d, n, k, m, kept in rows(lines.duplicate_lines(docs), "doc_id", "line", "keep_doc_id", "keep_line", "kept")}
    assert all(got[1, i] == (1, i, True) for i in range(30))
    assert sum(got[2, i + 1] == (1, i, False) for i in range(30)) >= 29
    assert got[2, 0] == (2, 0, True) and got[3, 0] == (2, 0, False) and got[3, 1] == (1, 0, False)
    left = dict(rows(lines.without_lines(docs, lines.duplicate_lines(docs)), "doc_id", "text"))
    assert left[1] == "\n".join(lines_of) and left[2].startswith("Short one") and left[3] == ""
    found = lines.duplicate_lines(odd)
    assert sorted(rows(found.where("not kept"), "doc_id", "line", "keep_doc_id")) == [(6, 0, 5), (6, 0, 5)]
    expected = [(d, "" if d == 6 else t, *more) for d, t, *more in rows(odd)]
    assert sorted(map(repr, rows(lines.without_lines(odd, found), *odd.columns))) == sorted(map(repr, expected))
    assert lines.duplicate_lines(odd.limit(0)).count() == 0


def test_near_lines_with_scattered_edits(spark):
    rng = random.Random(13)
    lines_of = [invented(rng, 40) for _ in range(30)]
    edited = [" ".join(w + "x" if i in (9, 25) else w for i, w in enumerate(x.split())) for x in lines_of]
    docs = spark.createDataFrame([(0, "\n".join(lines_of)), (1, "\n".join(edited))], "doc_id long, text string")
    gone = rows(lines.duplicate_lines(docs).where("not kept"), "doc_id", "line", "keep_doc_id", "keep_line")
    assert sorted(gone) == [(1, i, 0, i) for i in range(30)]


def test_near_lines_without_spaces(spark):
    rng = random.Random(15)
    signs = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(80))  # made up, in place of a script without spaces
    texts = [signs, signs + "。", signs[:15] + signs[:14:-1]]
    found = lines.duplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows(found.where("not kept"), "doc_id", "keep_doc_id") == [(1, 0)]


def test_repeated_passages(spark, odd):
    rng = random.Random(4)
    sentence = lambda: invented(rng, 12).capitalize() + "."
    passage = " ".join(sentence() for _ in range(5))
    own = [" ".join(sentence() for _ in range(4)) for _ in range(6)]
    docs = spark.createDataFrame(
        [(1, f"{own[0]} {passage}\n{own[1]}"), (2, f"{own[2]} cut {passage} off {own[3]}"), (3, own[4]), (4, f"{own[5]}\n{own[5]}")],
        "doc_id long, text string",
    )
    got = {d: (text, [tuple(x) for x in gone]) for d, text, gone in rows(passages.without_repeats(docs), "doc_id", "text", "removed")}
    texts = dict(rows(docs))
    assert got[1] == (texts[1], []) and got[3] == (texts[3], [])
    (start, end), = got[2][1]
    assert texts[2][start:end] == passage and got[2][0] == f"{own[2]} cut off {own[3]}"
    assert got[4][0].strip() == own[5]
    clean = passages.without_repeats(odd)
    assert clean.columns == odd.columns and clean.count() == len(ODD)
    assert passages.without_repeats(odd.limit(0)).count() == 0


def test_passages_that_begin_within_sentences(spark):
    rng = random.Random(14)
    stock = invented(rng, 20)  # stands everywhere, so that words around it differ
    passage = f"{invented(rng, 16)} {stock} {invented(rng, 16)}"
    texts = [f"{invented(rng, 50)} {stock} {invented(rng, 40)}", f"{invented(rng, 33)} {passage} {invented(rng, 21)}"]
    texts += [f"{invented(rng, i)} {passage.upper()} {invented(rng, 60 - i)}" for i in range(1, 40)]
    got = rows(passages.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "doc_id", "removed")
    assert {d: [texts[d][i:j].lower() for i, j in gone] for d, gone in got} == {d: [passage] if d > 1 else [] for d in range(len(texts))}
    words = " ".join(["again"] * 100)
    assert passages.repeated_spans(words, np.zeros(0, np.int64), 30) == [(30 * 6, len(words))]


def test_bpe_equals_tiktoken_and_decodes(spark, odd, vocabulary):
    known = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=packing.Tokens(vocabulary).encoding._mergeable_ranks, special_tokens={})
    rng = random.Random(5)
    signs = " \n\t'abzéßЖ漢½²Ⅷ٣_-.!\x1c\x85 　" + "".join(chr(rng.randrange(0x20, 0x2000)) for _ in range(300))
    signs = "".join(c for c in signs if c.isprintable() or c.isspace())
    texts = ["".join(rng.choice(signs) for _ in range(60)) for _ in range(300)] + ["x" * 5000, "don't we'll  <|endoftext|>", "ab " * 3000]
    codec = bpe.Codec(vocabulary)
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()
    got = rows(bpe.decode(bpe.encode(odd, vocabulary), vocabulary), "doc_id", "decoded")
    assert sorted(map(repr, ((d, bytes(x)) for d, x in got))) == sorted(repr((d, (t or "").encode())) for d, t, _ in ODD)


def test_perfect_hash_is_minimal():
    values = {str(i).encode(): i for i in range(3000)}
    table = bpe.PerfectHash(values)
    assert len(table.keys) == len(values) and all(table.get(k) == v for k, v in values.items()) and table.get(b"x") == -1


def test_packing_keeps_every_id_once(spark, odd, vocabulary):
    tokens = packing.Tokens(vocabulary)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = rows(packing.pack(docs, vocabulary, length=64, end_id=0, windows=4), "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
    texts, sequences, whole = dict(rows(docs, "doc_id", "text")), {}, {}
    for doc, start, length, total, sequence, offset, ids in sorted(pieces):
        assert len(ids) == 4 * length and len(whole.get(doc, b"")) == 4 * start
        whole[doc] = whole.get(doc, b"") + bytes(ids)
        sequences.setdefault(sequence, []).append((offset, length))
    assert whole == {d: tokens.of(t or "") + b"\0\0\0\0" for d, t in texts.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1].bit_count() == 1
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_languages(spark, odd):
    rng = random.Random(6)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["kru", "zt", "oo"], "ru": ["да", "не", "это"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    docs = spark.createDataFrame([(i, text(x, 30), x) for i, x in enumerate([*parts] * 30)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 60"))
    assert all(a == b for a, b in rows(language.identify_languages(docs, model).join(docs, "doc_id").where("doc_id >= 60"), "lang", "lang_pred"))
    mixed = text("aa", 40) + " " + text("bb", 25)
    (lang, score, spans), = language.label_batch(model, pa.array([mixed.encode()]))
    assert lang == "aa" and 0.4 < score < 0.8 and [x["lang"] for x in spans] == ["aa", "bb"] and spans[1]["end"] == len(mixed)
    scores = np.random.default_rng(0).normal(0, 3, (7, 3))
    best = max(np.ndindex(*(3,) * 7), key=lambda p: sum(scores[range(7), p]) - 4 * np.count_nonzero(np.diff(p)))
    assert language.best_path(scores, 4).tolist() == list(best)
    got = sorted(rows(language.identify_languages(odd, model), "doc_id", "lang_pred", "score"), key=repr)
    assert len(got) == len(ODD) and {d for d, lang, _ in got if lang == "und"} == {1, 2, 3, 10}
    assert language.identify_languages(odd, language.fit_languages(odd.limit(0))).where("lang_pred = 'und'").count() == len(ODD)


def test_letters_of_every_kind():
    model = language.LanguageModel(["aa"], np.zeros((1 << language.BITS, 1), np.float32), np.array([-1]))
    known = lambda texts: [x[0] for x in language.label_batch(model, pa.array([x.encode() for x in texts]))]
    assert known(["\uff21\uff42", "\ufefb", "\uff76\uff85", "\u02b0\u02b2", "\u2102\u211d", "\u00aa", "\U0001d400", "\u6f22"]) == ["aa"] * 8
    assert known(["\u0661\u0662", "\u0967\u0968", "12 \u00d7 \u00f7", "\u2167", "\u0301", "\u24d0", "\U0001f600"]) == ["und"] * 7


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 8))
    near = base[rng.integers(0, 40, 260)] + rng.normal(0, 0.06, (260, 8))
    x = np.vstack([base, near, near[:9], near[:5] * 3])
    labels = [int(i % 2) for i in range(len(x))]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [], [1.0, 2.0]]
    table = [(i, [float(y) for y in v], k) for i, (v, k) in enumerate(zip(x, labels))]
    table += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, table[0][1], None)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    want = groups(len(x), list(zip(*np.nonzero(close))))
    old = vectors.BLOCK
    try:
        for vectors.BLOCK in (32, old):  # many blocks, and one
            got = {r[0]: r[1:] for r in rows(vectors.near_vectors(df))}
            assert [got[i] for i in range(len(x))] == [(close[i].sum(), want[i], want[i] == i) for i in range(len(x))]
            assert all(got[i] == (0, i, True) for i in got if i >= 1000)
    finally:
        vectors.BLOCK = old
    assert vectors.near_vectors(df.limit(0)).count() == 0
    again = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 2.0], 0), (3, [0.1, 9.0], 0), (0, [1.0, 0.01], 0)], "vec_id long, embedding array<double>, label int")
    found = rows(vectors.near_vectors(again.withColumn("node", F.lit("x"))), "vec_id", "n_links", "component_id")
    assert sorted(found) == [(0, 1, 0), (1, 1, 0), (1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_distant_blocks_never_meet(spark):
    rng = np.random.default_rng(9)
    centres = np.eye(6)
    table = [(i, [float(y) for y in centres[i % 6] + rng.normal(0, 0.01, 6)], 0, 6, i % 6, i // 60) for i in range(120)]
    blocks = spark.createDataFrame(table, "node long, embedding array<double>, label int, width int, cell int, part long")
    met = rows(vectors.near_blocks(blocks, 0.98), "cell_a", "part_a", "cell_b", "part_b")
    assert sorted(met) == sorted((c, p, c, q) for c in range(6) for p, q in ((0, 0), (0, 1), (1, 1)))


def test_licenses(spark, odd):
    texts = [
        "All rights reserved. CC BY-NC, cc by cc-by!", "Released under the\tMIT License.", "the license of mit", "general public\nlicense all rights reservedé",
        "x licensed UNDER the Apache license, version 2 (of 2004)",
    ]
    got = sorted(rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))))
    assert got[0] == (0, 10, 4, 0, 8, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert got[1][2:] == (0, None, None, "", "mit", 1.0) and got[2][6] == ""
    assert got[3][1:6] == (6, 1, 0, 0, "gpl") and got[4][6:] == ("apache", 1.0)
    count = dict(rows(licenses.scan_licenses(odd), "doc_id", "n_words"))
    tr = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert count == {d: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(tr))) for d, t, _ in ODD}
    assert licenses.scan_licenses(odd.limit(0)).count() == 0


def test_wrapped_license_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
    texts = [" ".join(["other"] * n) + f"\n# {notice} provided that" for n in range(0, 60, 3)] + [notice.split("\n")[0]]
    got = rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "doc_id", "labels", "score")
    assert sorted(got) == [(i, "bsd", 1.0) for i in range(20)] + [(20, "", 0.0)]


def test_license_names_are_told_apart(spark):
    want = {
        "Released under the Apache license": "apache",
        "The book sold under two thousand copies. Version two of the driving license is released in March, the MIT press says.": "",
        "Licensed under the GNU GPL license version 2.0": "gpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the Software), to deal": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies": "isc",
    }
    docs = spark.createDataFrame([(7, text) for text in want], "doc_id long, text string")  # one id for all
    got = rows(licenses.scan_licenses(docs.withColumn("text", F.concat("text", F.lit(".")))), "doc_id", "n_words", "labels")
    assert sorted(got) == sorted((7, len(re.findall("[A-Za-z0-9]+", text)), label) for text, label in want.items())


def test_license_templates_match_brute_force(spark):
    rng = random.Random(16)
    templates = {k: [invented(rng, n)] for k, n in (("a", 5), ("b", 12), ("c", 30), ("d", 30))}
    templates["d"].append(" ".join(templates["c"][0].split()[:20] + templates["b"][0].split()))  # shares words with others
    texts = []
    for _ in range(150):
        words = rng.choice(rng.choice([*templates.values()])).split()
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), "added")
        texts.append(" ".join([*["before"] * rng.randrange(200), *words[rng.randrange(3):], *["after"] * rng.randrange(9)]))
    want = []
    for text in texts:
        held = {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
        shares = {}
        for label, notices in templates.items():
            for w in map(str.split, notices):
                whole = {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
                shares[label] = max(shares.get(label, 0), len(whole & held) / len(whole))
        want.append((",".join(k for k in shares if shares[k] >= 0.8), max([x for x in shares.values() if x >= 0.8], default=0)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(rows(licenses.scan_licenses(docs, templates=templates), "doc_id", "labels", "score"))
    assert [r[1:] for r in got] == want and len({x for x, _ in want}) > 4


def test_exact_duplicates(spark, odd):
    got = sorted(rows(exact.exact_duplicates(odd), "doc_id", "keep_id", "group_size", "kept"), key=repr)
    assert {r for r in got if r[0] in (1, 2, 5, 6)} == {(1, 2, 2, False), (2, 2, 2, True), (5, 6, 3, False), (6, 6, 3, True)}
    assert (None, None, 1, True) in got and len(got) == len(ODD)
    gone = exact.exact_duplicates(odd, spark.createDataFrame([("one",), ("other",)], "text string"))
    assert {r for r in rows(gone, "doc_id", "keep_id", "kept") if r[0] in (4, 5, 6)} == {(4, 4, True), (5, None, False), (6, None, False)}
    assert exact.exact_duplicates(odd.limit(0)).count() == 0


def test_digest_index_grows_and_forgets():
    index, keys = exact.DigestIndex(buckets=2), [xxhash.xxh3_128_digest(str(i)) for i in range(3000)]
    for i, key in enumerate(keys):
        index.insert([key, i])
    assert index.size == 3000 and all(index.get(k)[1] == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert index.size == 1500 and index.get(keys[0]) is None and all(index.get(k) for k in keys[1::2])


def test_quality_on_held_out_rows(spark, odd):
    rng = random.Random(8)
    words = invented(rng, 60).split()
    good = [" ".join(rng.choices(words, k=80)) for _ in range(150)]
    bad = [" ".join(w + "!!" for w in rng.choices(words, k=80)) for _ in range(100)] + [(rng.choice(words) + " ") * 80 for _ in range(50)]
    table = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(table, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id % 3 != 1").select("doc_id", "quality"))
    got = quality.score_quality(docs, model).join(docs, "doc_id").where("doc_id % 3 = 1").select((F.col("score") >= 0.5).cast("int"), "quality").collect()
    assert sum(a == b for a, b in got) >= 0.93 * len(got)
    scores = [s for s, in rows(quality.score_quality(odd, model), "score")]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(1000, "unlabelledone unlabelledtwo")], "doc_id long, text string"))
    vectors_of = quality.fit_quality(more, docs.select("doc_id", "quality"), rows_per_class=40).vectors
    one, two = (quality._buckets(next(quality.word_blocks(pa.array([x])))) for x in (b"unlabelledone", b"unlabelledtwo"))
    assert np.allclose(vectors_of[one], quality.index_vectors()[one] + quality.index_vectors()[two])
    empty = quality.fit_quality(odd, docs.select("doc_id", "quality").limit(0))
    assert {s for s, in rows(quality.score_quality(odd, empty), "score")} == {0.5}
