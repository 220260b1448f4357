"""Daily publication jobs over the validated table (batch form of the incremental run).

Each job builds its own lake under the session's shared folder, so reruns
never touch earlier outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import tracks as TR
from wakeline.plans.refine import validated_positions
from wakeline.plans.spatial import port_zones
from wakeline.plans.tracks import CUTOFF_DAY
from wakeline.session import fresh_dir, written
from wakeline.sources.tables import read_table
from wakeline.streaming import pipeline as PL


def _publish(spark: SparkSession, data_dir: str, cutoff) -> tuple[DataFrame, PL.Lake]:
    lake = PL.Lake(fresh_dir(spark, "lake"))
    marks = read_table(spark, data_dir, "publish_marks")
    summary = PL.publish_days(
        spark, written(validated_positions(spark, data_dir), "validated"), port_zones(spark, data_dir), lake, cutoff, marks
    )
    return summary, lake


def gold_publish(spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY) -> DataFrame:
    summary, _ = _publish(spark, data_dir, cutoff)
    return summary


def publish_marks_update(
    spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY
) -> DataFrame:
    _, lake = _publish(spark, data_dir, cutoff)
    marks = PL.current_marks(spark, lake, "publish_marks", None)
    return marks.select("event_date", "last_batch_at", "published_at")


def _rescore(spark: SparkSession, data_dir: str, cutoff) -> PL.Lake:
    lake = PL.Lake(fresh_dir(spark, "lake"))
    marks = read_table(spark, data_dir, "score_marks")
    silver = written(validated_positions(spark, data_dir), "validated")
    PL.rescore_days(spark, silver, TR.daily_tracks(silver), lake, cutoff, marks)
    return lake


def anomaly_rescore(spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY) -> DataFrame:
    """Per-vessel scores of every rescored day (the anomaly table after the run)."""
    lake = _rescore(spark, data_dir, cutoff)
    marks = PL.current_marks(spark, lake, "score_marks", None)
    return PL.read_product(spark, lake, "anomalies", marks).drop("run")


def score_marks_update(
    spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY
) -> DataFrame:
    lake = _rescore(spark, data_dir, cutoff)
    return PL.current_marks(spark, lake, "score_marks", None).select(
        "event_date", "revision", "published_at"
    )
