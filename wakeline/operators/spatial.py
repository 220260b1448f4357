"""Spatial products: grid cells, port zones, port presence, cell-hour traffic.

Proximity is an equi-join on H3 cell ids: each port is expanded once to its
resolution-7 cell and first ring (a small table), and each
position is indexed to its own cell; no distance is ever computed pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.h3grid import with_cell, with_ring_cells

TRAFFIC_RES = 8
PORT_RES = 7


def with_cell8(df: DataFrame, out: str = "cell") -> DataFrame:
    return with_cell(df, "lat", "lon", TRAFFIC_RES, out)


def with_cell7(df: DataFrame, out: str = "cell7") -> DataFrame:
    return with_cell(df, "lat", "lon", PORT_RES, out)


def load_ports(world_ports: DataFrame) -> DataFrame:
    """Typed port table: rows whose number and coordinates parse as decimal numbers."""
    def num(c: str):
        v = F.col(c).try_cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v)

    typed = world_ports.select(
        num("wpi_number").alias("_n"),
        F.col("main_port_name").alias("port"),
        F.col("country_code").alias("country"),
        num("latitude").alias("lat"),
        num("longitude").alias("lon"),
    )
    return typed.where(
        F.col("_n").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(F.col("_n").cast("int").alias("port_id"), "port", "country", "lat", "lon")


def port_zones(ports: DataFrame) -> DataFrame:
    """Each port's resolution-7 cell and first ring, distinct per (port, country, cell)."""
    ringed = with_ring_cells(ports.select("port", "country", "lat", "lon"), "lat", "lon", PORT_RES, "cell")
    return ringed.where(F.col("cell").isNotNull()).select("port", "country", "cell").distinct()


def port_presence(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (day, vessel, port, country): fixes inside the port's zone, first and last time.

    The zone table is small (ports x 7 cells), so Spark broadcasts it and
    the validated rows never shuffle for the join; the aggregation shuffles
    on its own key with map-side partial aggregation.
    """
    cells = with_cell7(silver.select("event_date", "mmsi", "base_date_time", "lat", "lon"), "cell")
    joined = cells.join(zones, "cell")
    return joined.groupBy("event_date", "mmsi", "port", "country").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.min("base_date_time").alias("first_ts"),
        F.max("base_date_time").alias("last_ts"),
    )


def cell_hour_traffic(silver: DataFrame) -> DataFrame:
    """Validated positions and distinct vessels per (day, UTC hour, cell)."""
    cells = with_cell8(silver.select("event_date", "mmsi", "base_date_time", "lat", "lon"))
    return (
        cells.withColumn("hour", F.hour("base_date_time"))
        .groupBy("event_date", "hour", "cell")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )


def top_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    counts = cells.where(F.col("cell").isNotNull()).groupBy("cell").agg(
        F.count(F.lit(1)).alias("positions")
    )
    return counts.orderBy(F.col("positions").desc(), F.col("cell").asc()).limit(k)


def hot_cells_with_ports(top: DataFrame, ports: DataFrame) -> DataFrame:
    """Busiest cells left-joined to ports in the same resolution-8 cell (ports: fixed size)."""
    port_cells = with_cell8(ports).select("cell", "port_id", "port", "country")
    return top.join(port_cells, "cell", "left").select(
        "cell", "positions", "port_id", "port", "country"
    )


def one_day_visitor_cells(cells: DataFrame, days: DataFrame, k: int = 10) -> DataFrame:
    one_day = days.where(F.col("n_days") == 1).select("mmsi")
    visits = cells.where(F.col("cell").isNotNull()).join(one_day, "mmsi", "left_semi")
    agg = visits.groupBy("cell").agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct("mmsi").alias("vessels")
    )
    return agg.orderBy(
        F.col("vessels").desc(), F.col("positions").desc(), F.col("cell").asc()
    ).limit(k).select("cell", "positions", "vessels")
