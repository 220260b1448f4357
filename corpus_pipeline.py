"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame. ``run`` writes every stage's result as
Parquet to the session's shared folder and reads it back for the next one.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import language, lines, passages, simhash
from wakeline.llm.packing import pack
from wakeline.llm.queries import default_vocabulary
from wakeline.llm.storage import stored
from wakeline.session import ship_package
from wakeline.sources.tables import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is now, if the documents have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go. An unknown ``lang`` is filled in."""
    ship_package(spark)
    found = language.language_of(F.col("doc.text"), language.fit_languages(docs))
    named = docs.select(F.struct("*").alias("doc")).select("doc", found.alias("found"))
    lang = F.coalesce("doc.lang", "found.lang_pred")
    return (
        named.where(F.col("found.lang_pred") != language.UNKNOWN)
        .select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")
    )


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that equal or nearly equal an earlier line."""
    return with_length(lines.without_lines(docs, lines.duplicate_lines(docs)))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    copies = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier document."""
    return with_length(passages.without_repeats(docs).select(*docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1,024 tokens."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("language", identified),
    ("lines", distinct_lines),
    ("near documents", distinct_documents),
    ("passages", distinct_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed training sequences from the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
