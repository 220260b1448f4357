"""Profiling jobs over the raw feed. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import profiling as P
from wakeline.session import use_utc
from wakeline.sources.tables import read_positions, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_positions(use_utc(spark), data_dir)


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_totals(_raw(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_summary(_raw(spark, data_dir))


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.time_range(_raw(spark, data_dir))


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bounding_box(_raw(spark, data_dir))


def outside_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.outside_study_area(_raw(spark, data_dir))


def study_area_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clip_to_study_area(_raw(spark, data_dir))


def vessel_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vessel_type_profile(_raw(spark, data_dir))


def top_vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_vessel_types(_raw(spark, data_dir))


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.size_percentiles(_raw(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_audit(_raw(spark, data_dir))


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_duplicates(_raw(spark, data_dir)).select(
        "mmsi", "base_date_time", "lat", "lon", "source_file", "ingested_at", "is_duplicate"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_summary(_raw(spark, data_dir))


def position_conflict_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_position_conflicts(_raw(spark, data_dir)).select(
        "mmsi", "base_date_time", "lat", "lon", "source_file", "ingested_at", "has_conflict"
    )


def quality_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_diagnostics(_raw(spark, data_dir))


def anomaly_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.anomaly_census(_raw(spark, data_dir))


def static_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.static_attribute_counts(_raw(spark, data_dir))


def static_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.static_conflict_summary(P.static_attribute_counts(_raw(spark, data_dir)))


def top_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_type_conflicts(P.static_attribute_counts(_raw(spark, data_dir)))


def daily_vessels_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_vessels_exact(_raw(spark, data_dir))


def daily_vessels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_vessels_approx(_raw(spark, data_dir))


def days_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.days_active(_raw(spark, data_dir))


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    period = raw.where(F.col("base_date_time").isNotNull()).agg(
        F.count_distinct(F.to_date("base_date_time")).alias("period_days")
    )
    return P.activity_shares(P.days_active(raw), period.scalar())


def vessel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vessel_dimension(_raw(spark, data_dir))


def vessel_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "ship_type_codes")
    return P.label_vessel_types(_raw(spark, data_dir), catalog)


def sentinel_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.nullify_sentinels(_raw(spark, data_dir))


def v2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalize_v2_layout(read_table(use_utc(spark), data_dir, "ais_points_v2"))


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above on small data.
DATASET_TOTALS_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT mmsi)::BIGINT AS n_vessels
FROM ais_positions
"""

DAILY_VESSELS_EXACT_SQL = """
SELECT CAST(timezone('UTC', base_date_time) AS DATE) AS event_date,
       count(DISTINCT mmsi)::BIGINT AS vessels
FROM ais_positions
WHERE base_date_time IS NOT NULL
GROUP BY 1
"""

DAYS_ACTIVE_SQL = """
SELECT mmsi, count(DISTINCT CAST(timezone('UTC', base_date_time) AS DATE))::BIGINT AS n_days
FROM ais_positions
WHERE mmsi IS NOT NULL AND base_date_time IS NOT NULL
GROUP BY mmsi
"""

DUPLICATE_SUMMARY_SQL = """
WITH g AS (
  SELECT count(*) AS n FROM ais_positions GROUP BY mmsi, base_date_time, lat, lon HAVING count(*) > 1
)
SELECT coalesce(sum(n), 0)::BIGINT AS rows_in_groups, count(*)::BIGINT AS groups,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS surplus
FROM g
"""

STATIC_ATTRIBUTE_COUNTS_SQL = """
SELECT mmsi,
       count(DISTINCT vessel_type)::BIGINT AS n_types,
       count(DISTINCT length)::BIGINT AS n_lengths,
       count(DISTINCT width)::BIGINT AS n_widths,
       count(DISTINCT vessel_name)::BIGINT AS n_names
FROM ais_positions
GROUP BY mmsi
"""
