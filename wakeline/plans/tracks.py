"""Track and scoring-input jobs over validated positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import incremental as I
from wakeline.operators import tracks as TR
from wakeline.plans.refine import marked_positions, validated_positions
from wakeline.sources.tables import read_table

# Default parameters of the daily jobs.
CUTOFF_DAY = "2024-03-28"


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.track_legs(validated_positions(spark, data_dir))


def daily_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.daily_tracks(validated_positions(spark, data_dir))


def top_distance_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.top_distance_vessels(marked_positions(spark, data_dir))


def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.speed_features(daily_tracks(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.model_inputs(speed_features(spark, data_dir))


def stale_days(
    spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY
) -> DataFrame:
    marks = read_table(spark, data_dir, "publish_marks")
    return I.stale_days(validated_positions(spark, data_dir), marks, cutoff)


def window_revisions(
    spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY
) -> DataFrame:
    return I.window_revisions(validated_positions(spark, data_dir), cutoff)


def pending_score_days(
    spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF_DAY
) -> DataFrame:
    marks = read_table(spark, data_dir, "score_marks")
    return I.pending_score_days(window_revisions(spark, data_dir, cutoff), marks)
