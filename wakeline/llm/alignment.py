"""Tokens of two tokenizers side by side: a byte-level BPE and a sentencepiece model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.bpe import CACHED_PIECES
from wakeline.llm.packing import Tokens
from wakeline.llm.storage import stored
from wakeline.llm.words import flat
from wakeline.session import ship_package

BLOCK_BYTES = 1 << 18  # text that is aligned at a time
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
WORD = re.compile(r" *[^ ]+| +")
LOSSY = np.array([-1], "<i4").tobytes()
SCHEMA = "n_a long, n_b long, n_groups long, groups string, links binary"


class Words(dict):
    """Ids of a sentencepiece model for words with the spaces before them, encoded when first asked for.

    No piece goes on after a word into the next space, so words can be encoded alone. A word whose pieces don't give
    its bytes back is LOSSY.
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor, tokens: list[bytes]) -> None:
        self.processor, self.tokens = processor, tokens

    def __missing__(self, word: str) -> bytes:
        ids = self.processor.encode("a" + word)[1:]  # the first is the "a", put there to keep spaces as they are
        kept = b"".join(map(self.tokens.__getitem__, ids)) == word.encode()
        found = np.array(ids, "<i4").tobytes() if kept else LOSSY
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


class Pair:
    """Two tokenizers: the contents of a rank file (A) and of a sentencepiece model (B).

    Tokens that end at the same byte of a text end alike: one is the end of the other.
    The vocabularies therefore bound the pairs of ids that can be linked. Each has a slot, told by the longer token and the
    length of the other; ``linked_a`` and ``linked_b`` give the ids of every slot (-1 where there is no such pair).
    """

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.encoding = Tokens(ranks).encoding
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a = [b""] * self.encoding.n_vocab
        for token in self.encoding.token_byte_values():
            self.a[self.encoding.encode_single_token(token)] = token
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.b = [bytes([int(x[1], 16)]) if (x := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.words = Words(self.processor, self.b)
        self.length_a, self.length_b = (np.array([len(x) for x in side], np.int64) for side in (self.a, self.b))
        ids_a, ids_b = self._by_bytes(self.a), self._by_bytes(self.b)
        pairs = {(i, k) for i, x in enumerate(self.a) for at in range(len(x)) for k in ids_b.get(x[at:], ())}
        pairs |= {(i, k) for k, x in enumerate(self.b) for at in range(len(x)) for i in ids_a.get(x[at:], ())}
        self.single = np.array([p.startswith("<0x") and len(x) == 1 for p, x in zip(names, self.b)])  # a letter may have a piece too
        begins = np.cumsum([0, *self.length_a + 1, *self.length_b + 1])
        self.begin_a, self.begin_b = begins[: len(self.a)], begins[len(self.a) : -1]
        self.linked_a, self.linked_b = np.full((2, begins[-1]), -1)
        ids = np.array(list(pairs)).T
        slots = self.slots(*ids)
        self.linked_a[slots], self.linked_b[slots] = ids
        # Ids as text, with what may follow them: within a group, and at the end of its side.
        self.text = np.array([f"{i}{end}" for ids, ends in ((self.a, ",|"), (self.b, ",;")) for end in ends for i in range(len(ids))], object)

    @staticmethod
    def _by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            found.setdefault(token, []).append(i)
        return found

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of linked ids."""
        size_a, size_b = self.length_a[a], self.length_b[b]
        return np.where(size_b <= size_a, self.begin_a[a] + np.where(self.single[b], 0, size_b), self.begin_b[b] + size_a)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A (of a space and the text) and of B, which adds that space itself; none if B loses a byte."""
        b = np.frombuffer(b"".join(map(self.words.__getitem__, WORD.findall(" " + text))), "<i4")
        if not text or (b < 0).any():
            return b[:0], b[:0]
        return np.array(self.encoding.encode_ordinary(" " + text), "<i4"), b


@lru_cache(maxsize=2)
def tokenizers(ranks: bytes, model: bytes) -> Pair:
    """One pair for all tasks of a Python worker."""
    return Pair(ranks, model)


def _tokens(ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
    """Every token of a batch: its text, its id, and where it begins and ends in the bytes of all texts."""
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    joined = np.concatenate(ids).astype(np.int64)
    end = np.cumsum(lengths[joined])
    return pd.DataFrame({"start": end - lengths[joined], "doc": doc, "token": np.arange(len(doc)), "id": joined, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens (``a``, ``b``) that share bytes: one of them begins inside the other.

    ``start`` counts on through all texts of the batch, so it tells the document too.
    """
    keys = ["start", "token"]
    begins_a = pd.merge_asof(a[keys], b[keys], on="start")[["token_x", "token_y"]].set_axis(["a", "b"], axis=1)
    begins_b = pd.merge_asof(b[keys], a[keys], on="start")[["token_y", "token_x"]].set_axis(["a", "b"], axis=1)
    together = a["start"].to_numpy()[begins_b["a"]] == b["start"].to_numpy()[begins_b["b"]]  # these are in both
    return pd.concat([begins_a, begins_b[~together]], ignore_index=True)


def align_batch(pair: Pair, texts: list[str]) -> dict[str, list | np.ndarray]:
    """Counts, groups and links of every text."""
    ids_a, ids_b = zip(*map(pair.encode, texts))
    a, b = _tokens(ids_a, pair.length_a), _tokens(ids_b, pair.length_b)
    met = overlaps(a, b)
    end_a, end_b = a["end"].to_numpy(), b["end"].to_numpy()
    at_a, at_b = met["a"].to_numpy(), met["b"].to_numpy()
    together = end_a[at_a] == end_b[at_b]
    last_a, last_b = np.sort(at_a[together]), np.sort(at_b[together])  # the last tokens of each group, in order
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a] = ends_b[last_b] = 1
    # In the written form a group's tokens of A come before those of B, and both before the next group.
    form = np.empty(len(a) + len(b), np.int64)
    form[np.arange(len(a)) + np.append(0, last_b + 1)[np.cumsum(ends_a) - ends_a]] = a["id"].to_numpy() + ends_a * len(pair.a)
    form[np.arange(len(b)) + (last_a + 1)[np.cumsum(ends_b) - ends_b]] = b["id"].to_numpy() + 2 * len(pair.a) + ends_b * len(pair.b)
    n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
    n_groups = np.bincount(a["doc"].to_numpy()[last_a], minlength=len(texts))
    cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
    written = pair.text[form]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
        "groups": ["".join(written[i:j].tolist())[:-1] for i, j in zip(cuts, cuts[1:])],
        "links": pair.slots(a["id"].to_numpy()[last_a], b["id"].to_numpy()[last_b]),
    }


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the tokens of two tokenizers in every text by the bytes they stand for.

    ``ranks`` is the content of a rank file (tokenizer A), ``model`` that of a sentencepiece model (B). Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` and ``links``.

    Wherever tokens of both end at the same byte, a group ends. ``groups`` lists the ids of each, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` has an entry for every two tokens that end together, in text order: the slot
    of their ids in ``Pair``, as a little-endian 32-bit integer. A sees a space before the text, as B adds one. Texts that are null or
    empty, or that a tokenizer doesn't keep byte for byte, have no tokens. Strings of special tokens are plain
    text. Repeated rows get equal results; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))  # two files of fixed size

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(*shared.value)
        for batch in batches:
            texts, first, size = [], 0, 0
            for text in batch.column(1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES or first + len(texts) == len(batch):
                    found = align_batch(pair, texts)
                    links, ends = found["links"].astype("<i4"), np.append(0, np.cumsum(found["n_groups"])).tolist()
                    columns = [
                        batch.column(0).slice(first, len(texts)), *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                        pa.array(found["groups"], pa.string()), pa.array([links[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    texts, first, size = [], first + len(texts), 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {SCHEMA}")


def linked(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows, and where those of each begin and end."""
    data, offsets = flat(links)
    return data[offsets[0] : offsets[-1]].view("<i4"), (offsets - offsets[0]) // 4


def link_counts(aligned: DataFrame, n_slots: int) -> np.ndarray:
    """How often each pair of ids is linked in all texts; as many numbers as the vocabularies allow pairs."""

    def count(batches):
        total = np.zeros(n_slots, np.int64)
        for batch in batches:
            total += np.bincount(linked(batch.column(0))[0], minlength=n_slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "n"])

    summed = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_slots, np.int64)
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return counts


def common_links(aligned: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts as often as all texts together link it. ``count_sum`` adds
    up these counts over a text's links; ``n_best`` of its links have the highest count that
    their id of B has with any id of A.

    ``aligned``, or the part of ``align_tokens``'s result that is of use, is read twice and should be a stored table.
    """
    pair = tokenizers(ranks, model)
    counts = link_counts(aligned, len(pair.linked_b))
    most = np.zeros(len(pair.b) + 1, np.int64)
    np.maximum.at(most, pair.linked_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[pair.linked_b]))  # a number for each possible pair

    @F.arrow_udf("n_best long, count_sum long")
    def rate(links: pa.Array) -> pa.Array:
        counts, best = shared.value
        pairs, ends = linked(links)
        sums = (np.append(0, np.cumsum(x[pairs], dtype=np.int64)) for x in (best, counts))
        return pa.StructArray.from_arrays([pa.array(np.diff(x[ends])) for x in sums], names=["n_best", "count_sum"])

    rest = [c for c in aligned.columns if c != "links"]
    return aligned.select(*rest, rate("links").alias("rated")).select(*rest, "rated.*")


def compare_tokenizers(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Per document: token counts, groups (as a digest), links, and how common these links are in all documents."""
    aligned = stored(
        align_tokens(docs, ranks, model).withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
        .withColumnRenamed("groups", "groups_sha256").withColumn("n_links", (F.octet_length("links") / 4).cast("long")),
        "aligned-tokens",
    )
    return common_links(aligned, ranks, model)
