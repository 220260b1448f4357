"""Loading stored daily archives into a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.plans.spatial import port_load, port_zones
from wakeline.schemas import BATCH_BALANCE, PUBLISH_MARKS
from wakeline.session import fresh_dir, use_utc, written
from wakeline.sources import archives as AR
from wakeline.sources import files
from wakeline.sources.tables import read_table
from wakeline.streaming import pipeline as PL


def load_archives(spark: SparkSession, archives: DataFrame, zones: DataFrame, lake: PL.Lake, landing: str) -> DataFrame:
    """Extract, ingest, refine and publish archives, and account for the rows of each.

    Archives count in the order of their modification time, then path; a key that several deliver stays as the first valid copy
    had it. Bad archives are listed with their cause and stop nothing. Archives already in the ``landing`` folder aren't extracted again, so a second run changes no table.
    """
    order = F.row_number().over(Window.partitionBy("modification_time").orderBy("path")) - 1
    batches = written(
        archives.select("path", "modification_time")
        .select("path", F.timestamp_micros(F.unix_micros("modification_time") + order).alias("batch_at")), "batches",
    )
    causes = written(AR.rejected_archives(archives).select("path", "cause"), "rejected")
    new = archives.join(causes, "path", "left_anti")
    if files.exists(spark, landing):
        new = new.join(AR.read_landed(spark, landing).select(F.col("source_file").alias("path")).distinct(), "path", "left_anti")
    AR.land_members(new, landing)
    times = batches.select(F.col("path").alias("source_file"), F.col("batch_at").alias("ingested_at"))
    PL.ingest_stream(spark, AR.typed_reports(AR.stream_landed(spark, landing)).join(times, "source_file"), lake)
    PL.refine_raw(spark, lake)
    silver = PL.read_silver(spark, lake)
    last = silver.agg(F.max("event_date")).first()[0]
    if last:
        PL.publish_days(spark, silver, zones, lake, last, spark.createDataFrame([], PUBLISH_MARKS), only_here=True)
    balance = spark.createDataFrame([], BATCH_BALANCE)
    if files.exists(spark, lake.path("batch_balance")):
        balance = spark.read.schema(BATCH_BALANCE).parquet(lake.path("batch_balance"))
    days = silver.groupBy("batch_at").agg(F.count_distinct("event_date").alias("days"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return batches.join(causes, "path", "left").join(balance, "batch_at", "left").join(days, "batch_at", "left").select(
        "path", "cause", count(F.col("rows_in")).alias("n_rows"), count(F.col("rows_quarantined")).alias("n_quarantined"),
        count(F.col("rows_inserted")).alias("n_inserted"),
        count(F.col("rows_in") - F.col("rows_quarantined") - F.col("rows_inserted")).alias("n_repeated"), count(F.col("days")).alias("n_days"),
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored archives into a new lake: where every row of each archive went."""
    archives = read_table(use_utc(spark), data_dir, "ais_archives")
    port_load(spark, data_dir)
    lake = PL.Lake(fresh_dir(spark, "lake"))
    return load_archives(spark, archives, port_zones(spark, data_dir), lake, fresh_dir(spark, "landing"))
