"""Near-duplicate lines across all documents, with DataFrame functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.components import connected_components
from wakeline.llm.storage import stored

SHINGLE = 5  # characters of a shingle
MIN_SHINGLES = 4  # with fewer, one more or less is already below SIMILARITY
BANDS, ROWS = 8, 5
AT_ONCE = 32  # shingles that one row of the signature job holds, which saves most of the work of an aggregation for each
SKETCHED = 32  # values of a signature that leave two bits each in its sketch
MOST_APART = 11  # of these may differ; about 5 do at SIMILARITY, and 18 between unlike lines that share a band
# Multiples of the golden ratio, which lie evenly over all 64-bit numbers.
MASKS = [(i * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63) for i in range(BANDS * ROWS)]
SIMILARITY = 0.8
WORDS = 16  # 64-bit words for the parities of a line's shingles


def wide(line: Column) -> Column:
    """The line with four bytes for every character, so that any part of it is found at once."""
    return F.encode(line, "UTF-32")


def last_start(line: Column) -> Column:
    """Where the last shingle of a wide line begins, in bytes from 1."""
    return F.greatest(F.octet_length(line) - (4 * SHINGLE - 1), F.lit(1))


def shingle_at(line: Column, start: Column) -> Column:
    """Hash of the SHINGLE characters of a wide line from a byte on."""
    return F.xxhash64(F.substring(line, start, F.lit(4 * SHINGLE)))


def shingles(line: Column) -> Column:
    """Hashes of the different shingles of a line, from every position."""
    each = lambda x: F.transform(F.sequence(F.lit(1), last_start(x), F.lit(4)), lambda at: shingle_at(x, at))
    return F.array_distinct(F.flatten(F.transform(F.array(wide(line)), each)))  # as an array of one item, so that the line is widened once


def split_lines(docs: DataFrame) -> DataFrame:
    """Every line of every document, lower-cased and trimmed, with a 64-bit hash as its key."""
    line = F.btrim(F.lower("text"))
    return (
        docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "text"))
        .select("doc_id", "line", line.alias("text"))
        .select("doc_id", "line", "text", F.xxhash64("text").alias("key"))
    )


def second_hash(text: Column) -> Column:
    """Tells apart lines that share a key by chance."""
    return F.xxhash64(F.lit(1), text)


def distinct_lines(occurrences: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the different lines."""
    return occurrences.groupBy("key").agg(F.first("text").alias("text"))


def shared_bands(lines: DataFrame) -> DataFrame:
    """Lines that agree with another one in a band of their MinHash signatures, which every shingle counts for.

    ``lines`` has one row for each ``key``. Returns a row for each line and such ``band``, with a
    ``sketch`` of the whole signature and the number of lines of that band, ``size``.
    """
    starts = F.sequence(F.lit(1), last_start(F.col("wide")), F.lit(4 * AT_ONCE))
    # Past a line's end, its last shingle is taken again, which leaves every minimum as it is.
    hashes = [shingle_at(F.col("wide"), F.least(F.col("at") + 4 * i, F.col("last"))).alias(f"h{i}") for i in range(AT_ONCE)]
    hashed = (
        lines.select("key", wide(F.col("text")).alias("wide"))
        .select("key", "wide", last_start(F.col("wide")).alias("last"), F.explode(starts).alias("at")).select("key", *hashes)
    )
    # Hashes are random, so the one nearest to a fixed mask is a random choice too, without hashing again for each mask.
    nearest = lambda mask: F.min(F.least(*(F.col(f"h{i}").bitwiseXOR(F.lit(mask)) for i in range(AT_ONCE))))
    least = [nearest(mask).alias(f"m{i}") for i, mask in enumerate(MASKS)]
    bands = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)]
    bits = [F.shiftleft(F.shiftright(f"m{i}", 8).bitwiseAND(F.lit(3).cast("long")), 2 * i) for i in range(SKETCHED)]
    signed = hashed.groupBy("key").agg(*least).select(
        "key", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("sketch"), F.explode(F.array(*bands)).alias("band")
    )
    return signed.withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1")


def with_bands(lines: DataFrame) -> DataFrame:
    """``key`` and ``text`` of those lines that share a band, with their ``sketch`` and an array of all such ``bands``, each with its ``size``.

    Both sides of the join read the texts from one shuffle, as long as it stands in the same job as the signatures.
    """
    met = shared_bands(lines).groupBy("key").agg(F.min("sketch").alias("sketch"), F.collect_list(F.struct("band", "size")).alias("bands"))
    return lines.join(met, "key")


def central_lines(met: DataFrame) -> DataFrame:
    """For each ``band``, the line (``key`` and ``sketch``) that meets the most others in all of its bands.

    Of many edited copies, that is mostly the text they come from, which is more like each of them than they are like each other.
    """
    weights = met.groupBy("key").agg(F.sum("size").alias("weight"))
    return met.join(weights, "key").groupBy("band").agg(F.max(F.struct("weight", "key", "sketch")).alias("centre"))


def close(a: Column, b: Column) -> Column:
    """Whether two sketches differ in no more than MOST_APART of their values."""
    apart = a.bitwiseXOR(b)
    return F.bit_count(apart.bitwiseOR(F.shiftrightunsigned(apart, 1)).bitwiseAND(F.lit(0x5555555555555555))) <= MOST_APART


def parities(lines: DataFrame) -> DataFrame:
    """``key``, number of different shingles (``n``) and, for each of 64 * WORDS classes of shingles, whether their number is odd (``p0`` and on)."""
    each = lines.select("key", F.explode(shingles(F.col("text"))).alias("shingle"))
    word, bit = F.shiftright("shingle", 6).bitwiseAND(F.lit(WORDS - 1)), F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"p{i}") for i in range(WORDS)]
    return each.groupBy("key").agg(F.count("*").alias("n"), *words)


def may_be_similar() -> Column:
    """False only for lines ``a`` and ``b`` that can't reach SIMILARITY, by their ``parities``.

    Each class whose parity differs holds a shingle that only one of the lines has, and similar lines have few of those.
    """
    differ = reduce(lambda a, b: a + b, (F.bit_count(F.col(f"p{i}_a").bitwiseXOR(F.col(f"p{i}_b"))) for i in range(WORDS)))
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("n_a") + F.col("n_b"))
    return (F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b") - 1e-6) & (differ <= most + 1e-6)


def verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those pairs of keys (``a``, ``b``) whose lines are similar, with a second hash of both."""
    side = lambda x: lines.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}"))
    both = F.struct(shingles(F.col("text_a")).alias("a"), shingles(F.col("text_b")).alias("b"))
    # As arrays of one item, so that the sets and what they share are computed once.
    sizes = F.transform(
        F.array(both), lambda x: F.struct(F.size(F.array_intersect(x["a"], x["b"])).alias("common"), (F.size(x["a"]) + F.size(x["b"])).alias("sum"))
    )
    alike = F.exists(sizes, lambda x: x["common"] >= SIMILARITY * (x["sum"] - x["common"]))
    # Pairs are small but take long, so they are dealt to all tasks and not merged into a few by their size.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "a", "b").distinct().join(side("a"), "a").join(side("b"), "b").where(alike).select(
        "a", "b", second_hash(F.col("text_a")).alias("check_a"), second_hash(F.col("text_b")).alias("check_b")
    )


def ordered(a: str, b: str) -> list[Column]:
    """Two keys as ``a`` and ``b``, the smaller one first."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def pairs_apart(grouped: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of keys (``a``, ``b``) that share a band, are in different groups and may be similar.

    ``grouped`` has ``band``, ``key``, ``sketch`` and ``group``, and ``lines`` the texts. Only lines
    with a close sketch in another group have their shingles counted.
    """
    other = grouped.select(F.col("band").alias("other_band"), F.col("sketch").alias("other_sketch"), F.col("group").alias("other_group"))
    elsewhere = (F.col("band") == F.col("other_band")) & (F.col("group") != F.col("other_group"))
    apart = stored(grouped.join(other, elsewhere & close(F.col("sketch"), F.col("other_sketch")), "left_semi"), "lines-apart")
    apart = apart.join(stored(parities(lines.join(apart.select("key").distinct(), "key", "left_semi")), "line-parities"), "key")
    side = lambda x: apart.select("band", *(F.col(c).alias(f"{c}_{x}") for c in apart.columns if c != "band"))
    return side("a").join(side("b"), "band").where(
        (F.col("group_a") < F.col("group_b")) & close(F.col("sketch_a"), F.col("sketch_b")) & may_be_similar()
    ).select(*ordered("key_a", "key_b"))


def similar_lines(occurrences: DataFrame) -> DataFrame:
    """Verified links that join all similar lines which share a band: keys and second hashes of both ends.

    First, every line is compared with the central one of each of its bands. That joins most groups with
    a link or two for each line, however large they are. Then lines of one band that are still in different groups
    are all compared: by sketch, by the parities of those with a close sketch, and the few left by all of their shingles.
    """
    lines = stored(with_bands(distinct_lines(occurrences.where(F.length("text") >= SHINGLE + MIN_SHINGLES - 1))), "met-lines", compression="zstd")
    met = lines.select("key", "sketch", F.inline("bands"))
    to_centre = met.join(central_lines(met), "band").where((F.col("key") != F.col("centre.key")) & close(F.col("sketch"), F.col("centre.sketch")))
    links = stored(verified(to_centre.select(*ordered("key", "centre.key")), lines), "line-links")
    joined = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    grouped = stored(met.join(joined, "key", "left").select("band", "key", "sketch", F.coalesce("component", "key").alias("group")), "line-groups")
    return links.union(verified(pairs_apart(grouped, lines), lines))


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """Which lines stay: of equal and nearly equal ones, the first by ``doc_id`` and place.

    Returns a row for each line with ``doc_id``, ``line`` (from 0), ``group``
    (equal for lines of one group), ``keep_doc_id``, ``keep_line`` and ``kept``.

    Lines are compared in lower case without outer spaces, by the sets of
    SHINGLE consecutive characters in them. Lines link if they agree in one of
    BANDS MinHash bands and their sets have a Jaccard similarity of
    SIMILARITY or more; groups are everything that links connect. Lines too short
    for MIN_SHINGLES shingles are grouped with equal ones only; empty lines always stay and have no group. Null text is one
    empty line. Rows that repeat a document repeat its lines, and those of one
    place stay or go together. An empty table gives no rows.
    """
    occurrences = split_lines(docs)
    links = stored(similar_lines(occurrences), "line-links")
    ends = links.select(F.col("a").alias("key"), F.col("check_a").alias("check")).union(links.select("b", "check_b")).distinct()
    groups = ends.join(connected_components(links.select("a", "b")).withColumnRenamed("node", "key"), "key")
    # Empty lines have no group. A key of their own each keeps them from meeting in one task.
    empty = F.col("text") == ""
    keyed = stored(
        occurrences.select(
            "doc_id", "line", empty.alias("empty"), F.when(empty, F.xxhash64("doc_id", "line")).otherwise(F.col("key")).alias("key"),
            second_hash(F.col("text")).alias("check"),
        ),
        "line-keys",
    )
    grouped = keyed.join(groups, ["key", "check"], "left").select("doc_id", "line", "empty", F.coalesce("component", "key").alias("group"))
    first = stored(
        grouped.where("not empty").groupBy("group", "empty")
        .agg(F.min(F.struct("doc_id", "line")).alias("keep"), F.count("*").alias("n")).where("n > 1")
        .select("group", "empty", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line").alias("keep_line")),
        "first-lines",
    )
    return grouped.join(first, ["group", "empty"], "left").select(
        "doc_id", "line", F.when(~F.col("empty"), F.col("group")).alias("group"),
        F.when(F.col("keep_line").isNull(), F.col("doc_id")).otherwise(F.col("keep_doc_id")).alias("keep_doc_id"),
        F.coalesce("keep_line", "line").alias("keep_line"),
        (F.col("keep_line").isNull() | (F.col("doc_id").eqNullSafe(F.col("keep_doc_id")) & (F.col("line") == F.col("keep_line")))).alias("kept"),
    )


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The documents with only those lines that ``duplicate_lines`` keeps.

    All columns stay as they are but for ``text``. A document that loses no line is unchanged.
    """
    gone = lines.where("not kept").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    text = F.array_join(
        F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n"
    )
    return whole.join(gone, "id", "left").select(
        F.when(F.col("gone").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", text)).alias("doc")
    ).select("doc.*")
