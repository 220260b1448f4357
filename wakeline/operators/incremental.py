"""Late-data bookkeeping: which days must be republished or rescored.

All of these work on one row per day (the per-day maxima are a distributed
aggregation over the validated table), so windows over the calendar are
small whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Version tag of the scoring recipe; part of every window revision and sample fingerprint.
RECIPE = "speed-r1"
WINDOW_DAYS = 15


def day_batches(silver: DataFrame) -> DataFrame:
    """Latest admitting batch per day of validated rows."""
    return silver.groupBy("event_date").agg(F.max("batch_at").alias("batch_at"))


def stale_days(silver: DataFrame, marks: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Days up to the cutoff never published, with newer rows than published, or the cutoff."""
    cut = F.lit(cutoff).cast("date")
    days = day_batches(silver.where(F.col("event_date") <= cut))
    m = marks.select("event_date", "last_batch_at")
    joined = days.join(m, "event_date", "left")
    stale = (
        F.col("last_batch_at").isNull()
        | (F.col("batch_at") > F.col("last_batch_at"))
        | (F.col("event_date") == cut)
    )
    return joined.where(stale).select("event_date", "batch_at")


def window_revisions(silver: DataFrame, cutoff: str | dt.date, recipe: str = RECIPE) -> DataFrame:
    """Revision hash of the batches behind each day's 15-day window [d - 14, d]."""
    cut = F.lit(cutoff).cast("date")
    days = day_batches(silver)
    entries = days.select(
        "event_date",
        F.unix_date("event_date").alias("_dn"),
        F.concat(
            F.date_format("event_date", "yyyy-MM-dd"),
            F.lit("="),
            F.unix_seconds("batch_at").cast("string"),
        ).alias("_entry"),
    )
    w = Window.orderBy("_dn").rangeBetween(-(WINDOW_DAYS - 1), 0)
    win = entries.select(
        "event_date",
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
        F.sort_array(F.collect_list("_entry").over(w)).alias("_entries"),
    )
    return win.where(F.col("event_date") <= cut).select(
        "event_date",
        "n_days",
        F.sha2(F.concat(F.lit(recipe + "|"), F.array_join("_entries", ",")), 256).alias("revision"),
    )


def pending_score_days(revisions: DataFrame, score_marks: DataFrame) -> DataFrame:
    """Days whose window revision differs from the one last scored (or never scored)."""
    marks = score_marks.select("event_date", "revision")
    return revisions.select("event_date", "revision").join(
        marks, ["event_date", "revision"], "left_anti"
    )


def upsert_marks(old: DataFrame, new: DataFrame, key: str = "event_date") -> DataFrame:
    """Replace or insert one mark per key: new rows win, untouched keys keep their old row."""
    return old.join(new.select(key), key, "left_anti").unionByName(new.select(*old.columns))
