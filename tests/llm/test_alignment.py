"""Aligned tokens against ends compared one by one."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import alignment
from test_corpus import ODD, odd, rows


@pytest.fixture(scope="module")
def files():
    names = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in names]


def by_ends(pair, text):
    """Ids of both tokenizers, the written groups, and the linked ids."""
    a, b = (x.tolist() for x in pair.encode(text))
    assert not b or b == pair.processor.encode(text)
    ends = []
    for ids, tokens in ((a, pair.a), (b, pair.b)):
        at, found = 0, {}
        for n, i in enumerate(ids):
            at += len(tokens[i])
            found[at] = n
        ends.append(found)
    groups, links, last_a, last_b = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        i, k = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[last_a : i + 1])) + "|" + ",".join(map(str, b[last_b : k + 1])))
        links.append((a[i], b[k]))
        last_a, last_b = i + 1, k + 1
    return a, b, ";".join(groups), links


def test_alignment_equals_compared_ends(spark, files):
    pair, rng = alignment.tokenizers(*files), random.Random(24)
    signs = "eeeaattinors  \n\tABéß½漢字ا😀'.,<0x41>|"
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(120)] + ["<|endoftext|> <s>", "a▁b", " ", "", "the cat " * 50, "two  spaces   and \n", "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [by_ends(pair, text) for text in texts]
    aligned = alignment.align_tokens(docs, *files)
    got = {r.doc_id: r for r in aligned.collect()}
    for i, (a, b, groups, links) in enumerate(want):
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].groups) == (len(a), len(b), len(links), groups)
        assert [(pair.linked_a[x], pair.linked_b[x]) for x in np.frombuffer(got[i].links, "<i4")] == links
    assert not got[121].n_a  # the second tokenizer takes that sign for a space
    counts = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rated = {d: (best, total) for d, best, total in rows(alignment.compare_tokenizers(docs, *files), "doc_id", "n_best", "count_sum")}
    assert rated == {i: (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i, (*_, links) in enumerate(want)}


def test_overlaps_hold_every_shared_byte(files):
    pair = alignment.tokenizers(*files)
    ids = list(zip(*map(pair.encode, ["unbelievable cathedrals", "", "naïve 漢字"])))
    a, b = alignment._tokens(ids[0], pair.length_a), alignment._tokens(ids[1], pair.length_b)
    got = alignment.overlaps(a, b)
    want = {(x.token, y.token) for x in a.itertuples() for y in b.itertuples() if x.start < y.end and y.start < x.end}
    assert len(got) == len(want) and set(zip(got["a"], got["b"])) == want


def test_odd_texts(odd, files):
    found = alignment.compare_tokenizers(odd, *files)
    assert found.count() == len(ODD)
    assert {tuple(r) for r in found.where(F.col("doc_id") <= 2).drop("doc_id").collect()} == {(0, 0, 0, "", 0, 0, 0)}
    assert alignment.compare_tokenizers(odd.limit(0), *files).count() == 0
