"""Folders of Parquet tables: what they hold, and small tables that are replaced in one step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it doesn't exist."""
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return []
    return sorted(x.getPath().getName() for x in files.listStatus(target) if x.isDirectory())


def footprint(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and data files under a folder, from the file listing alone.

    Files and folders below ``path`` whose names begin with a dot or an underscore hold no data; its own name doesn't matter.
    """
    root = _file_system(spark, path)[1].toUri().getPath().rstrip("/")
    below = F.substring_index("path", root + "/", -1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    return files.where(~F.concat(F.lit("/"), below).rlike("/[._]")).agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("total_files")
    )


def versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a replaced table, oldest first."""
    found = [name for name in folders(spark, path) if name.startswith("version=")]
    return [name for name in found if exists(spark, f"{path}/{name}/_SUCCESS")]


def replace_table(table: DataFrame, path: str) -> str:
    """Replace a small table as a whole and return the new version's folder.

    The rows go to a folder of their own, which counts once its job has succeeded. Readers see
    the old table or the new one, never parts of both.
    """
    folder = f"{path}/version={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    table.write.parquet(folder)
    return folder


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table as last replaced; None before the first time."""
    found = versions(spark, path)
    if not found:
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(f"{path}/{found[-1]}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder and all in it. Callers pass only folders that they have made in the same run."""
    files, target = _file_system(spark, folder)
    files.delete(target, True)
