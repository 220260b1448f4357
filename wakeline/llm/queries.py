"""The corpus operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import alignment, bpe, contamination, exact, language, licenses, lines, packing, passages, quality, simhash, vectors
from wakeline.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def default_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _remainder(n: int):
    """Fixed fold of a document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents, with the group of near-equal lines it is in and whether it stays."""
    return lines.duplicate_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that stand in an earlier place, and the offsets of what went."""
    return passages.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of ids and bytes."""
    vocabulary = default_vocabulary(tokenizer_dir)
    ids = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(ids, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024, as a list of pieces."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), default_vocabulary(tokenizer_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, having learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_remainder(4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document, by phrase and by template."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, having learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(_remainder(3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item, and which items."""
    found = contamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of a byte-level BPE and of a sentencepiece model end together, and which pairs of them are common."""
    ranks, model = (default_vocabulary(tokenizer_dir, name) for name in (VOCABULARY, PIECES))
    return alignment.compare_tokenizers(read_table(spark, data_dir, "documents"), ranks, model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
