"""Validation, quarantine and deduplication of raw reports (raw -> validated).

A *batch* is the set of raw rows delivered by one ingest run (one
``ingested_at``). The first batch that delivers a valid copy of a key
(mmsi, base_date_time) wins; later copies never replace it. That rule is
order-free, so it can be evaluated set-wise over any number of batches at
once: the kept copy is the minimum of (batch time, position, ...) per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.validation import REJECT_CODES, reject_reasons
from wakeline.schemas import RAW_COLUMNS, SILVER_COLUMNS

KEY = ["mmsi", "base_date_time"]

# Columns carried from the kept copy into the validated table, in tie-break order
# after the batch time: position first, then the remaining report fields.
_KEPT_ORDER = [
    "lat", "lon", "sog", "cog", "heading", "vessel_name", "vessel_type", "length", "width",
    "source_file",
]


def with_reject_reasons(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reasons", reject_reasons())


def quarantine_rows(marked: DataFrame) -> DataFrame:
    """Every failing copy, repeats kept, with its reasons and delivering batch."""
    return marked.where(F.col("reasons") != "").select(
        *RAW_COLUMNS, "reasons", F.col("ingested_at").alias("batch_at")
    )


def valid_rows(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reasons") == "")


def first_valid_copies(valid: DataFrame) -> DataFrame:
    """One row per key: the copy from the earliest batch, ties broken by position then fields."""
    order = F.struct(
        F.col("ingested_at").alias("batch_at"), *[F.col(c) for c in _KEPT_ORDER]
    )
    # keys hardly repeat: dealing the rows by key first saves a sort before the shuffle
    kept = valid.select(*KEY, "ingested_at", *_KEPT_ORDER).repartition(*KEY).groupBy(*KEY).agg(F.min(order).alias("k"))
    return kept.select(
        *KEY,
        *[F.col(f"k.{c}").alias(c) for c in _KEPT_ORDER],
        F.to_date("base_date_time").alias("event_date"),
        F.col("k.batch_at").alias("batch_at"),
    ).select(*SILVER_COLUMNS)


def dedup_positions(raw: DataFrame) -> DataFrame:
    """Validated table from raw rows: validate first, so a bad copy never displaces a good one."""
    return first_valid_copies(valid_rows(with_reject_reasons(raw)))


def batch_balance(marked: DataFrame) -> DataFrame:
    """Per batch: rows in, distinct valid keys, quarantined rows, keys new to the validated table.

    ``rows_inserted`` counts the batch's distinct valid keys whose earliest
    valid delivery is this batch. The window runs over distinct (key, batch)
    pairs, partitioned by key, so no group grows with a busy vessel.
    """
    per_batch = marked.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reasons") != "").alias("rows_quarantined"),
    )
    key_batches = valid_rows(marked).select(*KEY, "ingested_at").distinct()
    first = F.min("ingested_at").over(Window.partitionBy(*KEY))
    inserted = (
        key_batches.withColumn("is_first", F.col("ingested_at") == first)
        .groupBy("ingested_at")
        .agg(
            F.count(F.lit(1)).alias("rows_valid"),
            F.count_if("is_first").alias("rows_inserted"),
        )
    )
    return per_batch.join(inserted, "ingested_at", "left").select(
        F.col("ingested_at").alias("batch_at"),
        "rows_in",
        F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
        "rows_quarantined",
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
    )


def reject_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per individual code; a row with several reasons counts once under each."""
    codes = F.explode(F.split(F.col("reasons"), ",")).alias("reason")
    counts = quarantine.select(codes).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    order = F.array_position(F.array(*[F.lit(c) for c in REJECT_CODES]), F.col("reason"))
    return counts.where(order > 0).select("reason", "n_rows")


def ingest_run_log(raw: DataFrame) -> DataFrame:
    """Row counts before and after each ingest run (one run per ingested_at).

    Runs are few (one per landing file), so the running total is a window
    over the per-run aggregate, not over raw rows.
    """
    runs = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows_added"))
    w = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select(
        "ingested_at",
        (F.sum("rows_added").over(w) - F.col("rows_added")).alias("rows_before"),
        F.sum("rows_added").over(w).alias("rows_after"),
        "rows_added",
    ).select("ingested_at", "rows_before", "rows_after", "rows_added")
