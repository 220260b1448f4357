"""Speed-anomaly jobs: training sample, baseline, fingerprint, forest scores, evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import anomaly as A
from wakeline.plans.tracks import speed_features
from wakeline.session import ship_package, written

# Default scored day of the scoring jobs.
SCORED_DAY = "2024-03-20"


def training_sample(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    return A.training_sample(speed_features(spark, data_dir), day)


def speed_baseline(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    return A.speed_baseline(training_sample(spark, data_dir, day), day)


def sample_fingerprint(
    spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY
) -> DataFrame:
    ship_package(spark)
    return A.sample_fingerprint(training_sample(spark, data_dir, day), day)


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scoring_coverage(speed_features(spark, data_dir))


def day_model(features: DataFrame, day: str | dt.date) -> DataFrame:
    """The model for one scored day as a registry row; empty without enough history."""
    spark = features.sparkSession
    ship_package(spark)
    samples = written(A.training_samples(features, one_day(spark, day)), "samples")
    return written(A.fitted_models(samples, A.sample_fingerprints(samples)), "model")


def one_day(spark: SparkSession, day: str | dt.date) -> DataFrame:
    return spark.range(1).select(F.lit(day).cast("date").alias("scored_day"))


def score_day(features: DataFrame, day: str | dt.date) -> DataFrame:
    """Score one day's vessel-days with a forest grown on its own 14-day sample."""
    features = written(features, "features")
    model = day_model(features, day).withColumn("scored_day", F.lit(day).cast("date"))
    return A.score_vessel_days(features, one_day(features.sparkSession, day), model)


def anomaly_scores(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    return score_day(speed_features(spark, data_dir), day)


def detector_evaluation(
    spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY
) -> DataFrame:
    features = written(speed_features(spark, data_dir), "features")
    scores = score_day(features, day)
    base = A.speed_baseline(A.training_sample(features, day), day)
    return A.detector_evaluation(scores, base.select("p99").scalar(), day)


def alert_listing(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    """A day's alerted vessel-days, highest score first, display-rounded."""
    scores = anomaly_scores(spark, data_dir, day)
    return (
        scores.where(F.col("is_anomaly"))
        .select(
            "mmsi",
            F.round("mean_sog", 2).alias("mean_sog"),
            F.round("leg_speed", 2).alias("leg_speed"),
            F.round("speed_gap", 2).alias("speed_gap"),
            F.round("score", 5).alias("score"),
            "model_version",
        )
        .orderBy(F.col("score").desc(), F.col("mmsi").asc())
    )
