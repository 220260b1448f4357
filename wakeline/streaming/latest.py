"""The latest position of every vessel, kept up to date as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import refine as R
from wakeline.schemas import RAW, struct
from wakeline.sources import files
from wakeline.streaming.pipeline import Lake

LATEST = struct("mmsi string, last_seen timestamp, lat double, lon double, sog double, cog double")
VALUES = ["lat", "lon", "sog", "cog"]


def latest_positions(reports: DataFrame) -> DataFrame:
    """One row per ``mmsi``: its newest ``last_seen``, and of differing reports then the one with the smallest values.

    Values count in the order lat, lon, sog, cog; a missing one comes last. The result doesn't depend on order or repeats, so
    it can be taken of parts and then of their results.
    """
    order = [F.struct(F.col(c).isNull(), F.col(c)) for c in VALUES]
    instants = reports.groupBy("mmsi", "last_seen").agg(F.min_by(F.struct(*VALUES), F.struct(*order)).alias("at"))
    return instants.groupBy("mmsi").agg(F.max_by("at", "last_seen").alias("at"), F.max("last_seen").alias("last_seen")).select(
        "mmsi", "last_seen", "at.*"
    )


def update_latest(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bring the table of latest positions up to date with the raw table, batch by batch, and return it.

    Each batch is combined with the table so far, which is then replaced in one step. A batch that is repeated after a stop
    changes nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        valid = R.valid_rows(R.with_reject_reasons(batch)).withColumnRenamed("base_date_time", "last_seen")
        known = files.read_current(batch.sparkSession, lake.path("latest_positions"), LATEST)
        new = latest_positions(valid.select(*LATEST.fieldNames()))
        both = new if known is None else latest_positions(new.unionByName(known))
        lake.wrote("latest_positions", files.replace_table(both, lake.path("latest_positions")))

    query = (
        spark.readStream.schema(RAW).parquet(lake.path("raw")).writeStream.foreachBatch(update)
        .option("checkpointLocation", lake.path("_checkpoints/latest_positions")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    table = files.read_current(spark, lake.path("latest_positions"), LATEST)
    return spark.createDataFrame([], LATEST) if table is None else table
