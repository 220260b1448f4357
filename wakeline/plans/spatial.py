"""Grid, port and dashboard jobs. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import profiling as P
from wakeline.operators import reports as RP
from wakeline.operators import spatial as S
from wakeline.operators import tracks as TR
from wakeline.plans.profiling import _raw
from wakeline.plans.refine import validated_positions
from wakeline.plans.scoring import score_day
from wakeline.schemas import PORTS
from wakeline.session import shared_root, use_utc, written
from wakeline.sources import files
from wakeline.sources.tables import read_table

# Default day of the dashboard jobs.
DASHBOARD_DAY = "2024-03-15"


def _positions_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_cell8(_raw(spark, data_dir))


def position_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions_with_cells(spark, data_dir).select("mmsi", "base_date_time", "lat", "lon", "cell")


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_cells(position_cells(spark, data_dir))


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.load_ports(read_table(use_utc(spark), data_dir, "world_ports"))


def port_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the port table in the session's shared folder by the current index, and return it."""
    path = shared_root(spark) + "/ports"
    files.replace_table(ports(spark, data_dir), path)
    return files.read_current(spark, path, PORTS)


def hot_cells_with_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hot_cells_with_ports(top_cells(spark, data_dir), ports(spark, data_dir))


def one_day_visitor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return S.one_day_visitor_cells(position_cells(spark, data_dir), P.days_active(raw))


def port_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.port_zones(ports(spark, data_dir))


def port_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.port_presence(validated_positions(spark, data_dir), port_zones(spark, data_dir))


def cell_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cell_hour_traffic(validated_positions(spark, data_dir))


def intensity_map(spark: SparkSession, data_dir: str, day: str | dt.date = DASHBOARD_DAY) -> DataFrame:
    return RP.intensity_map(validated_positions(spark, data_dir), day)


def _day_presence(spark: SparkSession, data_dir: str, day: str | dt.date) -> DataFrame:
    silver = validated_positions(spark, data_dir).where(F.col("event_date") == F.lit(day).cast("date"))
    return S.port_presence(silver, port_zones(spark, data_dir))


def port_ranking(spark: SparkSession, data_dir: str, day: str | dt.date = DASHBOARD_DAY) -> DataFrame:
    return RP.port_ranking(_day_presence(spark, data_dir, day), day)


def presence_listing(spark: SparkSession, data_dir: str, day: str | dt.date = DASHBOARD_DAY) -> DataFrame:
    return RP.presence_listing(_day_presence(spark, data_dir, day), day)


def day_kpis(spark: SparkSession, data_dir: str, day: str | dt.date = DASHBOARD_DAY) -> DataFrame:
    silver = written(validated_positions(spark, data_dir), "validated")
    day_silver = silver.where(F.col("event_date") == F.lit(day).cast("date"))
    tracks = TR.daily_tracks(day_silver)
    traffic = S.cell_hour_traffic(day_silver)
    features = TR.speed_features(TR.daily_tracks(silver))
    scores = score_day(features, day)
    return RP.day_kpis(spark, traffic, tracks, scores, day)


def day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = written(validated_positions(spark, data_dir), "validated")
    return RP.day_reconciliation(silver, TR.daily_tracks(silver), S.cell_hour_traffic(silver))


def gold_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = written(validated_positions(spark, data_dir), "validated")
    return RP.gold_contract_violations(
        TR.daily_tracks(silver),
        S.port_presence(silver, port_zones(spark, data_dir)),
        S.cell_hour_traffic(silver),
    )
