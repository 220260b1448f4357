"""Model jobs on the registry in the session's shared folder, the same kind that the daily job keeps in its lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators import anomaly as A
from wakeline.plans.scoring import SCORED_DAY, one_day
from wakeline.plans.tracks import speed_features
from wakeline.session import fresh_dir, shared_root, ship_package, written
from wakeline.streaming import pipeline as PL


def shared_registry(spark: SparkSession) -> PL.Lake:
    """A lake for models alone; jobs of later sessions with the same shared folder find them again."""
    return PL.Lake(shared_root(spark), registry=shared_root(spark) + "/model-registry")


def _models(spark: SparkSession, data_dir: str, days: DataFrame) -> DataFrame:
    ship_package(spark)
    features = written(speed_features(spark, data_dir), "features")
    run = fresh_dir(spark, "run").rsplit("-", 1)[-1]
    return PL.models_for(spark, features, days, shared_registry(spark), run)


def isolation_forest_fit(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    """The nodes of the forest for a day, from the registry; it is trained and stored there if its sample is new."""
    return A.forest_nodes(_models(spark, data_dir, one_day(spark, day)))


def model_version_choice(spark: SparkSession, data_dir: str, day: str | dt.date = SCORED_DAY) -> DataFrame:
    """Which model each day up to ``day`` uses, for fifteen days, and whether it was reused.

    A sample seen before, in this run or an earlier one, reuses the stored version. ``current_model`` is the one in use
    after the run; only a day that isn't before the one it was last chosen for can change it. Days without enough history have no model.
    """
    end = F.lit(day).cast("date")
    days = spark.range(15).select(F.date_sub(end, (14 - F.col("id")).cast("int")).alias("scored_day"))
    used = _models(spark, data_dir, days)
    first = F.row_number().over(Window.partitionBy("fingerprint").orderBy("scored_day")) == 1
    chosen = used.select("scored_day", "fingerprint", "model_version", (~(F.col("trained") & first)).alias("reused"))
    now = PL.current_model(spark, shared_registry(spark))
    current = F.lit(None).cast("string") if now is None else F.lit(now.first()["model_version"])
    return days.join(chosen, "scored_day", "left").withColumnRenamed("scored_day", "event_date").withColumn("current_model", current)
