"""Readers for the delivered tables (one Parquet dataset per table name)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a delivered table by name; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position reports in the declared column order."""
    return read_table(spark, data_dir, "ais_positions").select(*RAW_COLUMNS)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job-owned Parquet table with its declared schema; an absent table is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_day(df: DataFrame, day: str | dt.date | None, column: str = "event_date") -> DataFrame:
    """Restrict a day-partitioned table to one day (partition pruning)."""
    if day is None:
        return df
    return df.where(F.col(column) == F.lit(day).cast("date"))
