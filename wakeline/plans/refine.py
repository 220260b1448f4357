"""Validation and deduplication jobs over the raw feed (batch form).

The streaming pipeline applies the same operators per micro-batch; these
jobs evaluate them over all delivered rows at once, which gives the same
tables because "first valid delivery wins" does not depend on how batches
are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import refine as R
from wakeline.plans.profiling import _raw
from wakeline.schemas import RAW_COLUMNS


def marked_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.with_reject_reasons(_raw(spark, data_dir))


def validated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated table: one row per (mmsi, base_date_time), first valid delivery kept."""
    return R.dedup_positions(_raw(spark, data_dir))


def position_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return marked_positions(spark, data_dir).select(
        "mmsi", "base_date_time", "lat", "lon", "sog", "cog", "source_file", "ingested_at",
        "reasons",
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quarantine_rows(marked_positions(spark, data_dir))


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_positions(spark, data_dir)


def batch_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.batch_balance(marked_positions(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reject_reason_counts(R.quarantine_rows(marked_positions(spark, data_dir)))


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_run_log(_raw(spark, data_dir).select(*RAW_COLUMNS))


# Reference SQL (DuckDB dialect) for the tests.
_REASONS_SQL = """
concat_ws(',',
  CASE WHEN mmsi IS NULL OR NOT regexp_full_match(mmsi, '[0-9]{9}') OR mmsi = '000000000'
       THEN 'bad_mmsi' END,
  CASE WHEN base_date_time IS NULL THEN 'no_timestamp' END,
  CASE WHEN lat IS NULL OR isnan(lat) OR lat < -90 OR lat > 90 THEN 'bad_lat' END,
  CASE WHEN lon IS NULL OR isnan(lon) OR lon < -180 OR lon > 180 THEN 'bad_lon' END,
  CASE WHEN coalesce(lat = 0 AND lon = 0, false) THEN 'zero_position' END,
  CASE WHEN sog IS NULL OR isnan(sog) OR sog < 0 OR sog > 60 THEN 'bad_sog' END,
  CASE WHEN cog IS NULL OR isnan(cog) OR cog < 0 OR cog >= 360 THEN 'bad_cog' END)
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH m AS (SELECT {_REASONS_SQL} AS reasons FROM ais_positions)
SELECT reason, count(*)::BIGINT AS n_rows
FROM (SELECT unnest(string_split(reasons, ',')) AS reason FROM m WHERE reasons <> '')
GROUP BY reason
"""

BATCH_BALANCE_SQL = f"""
WITH m AS (SELECT *, {_REASONS_SQL} AS reasons FROM ais_positions),
kb AS (SELECT DISTINCT mmsi, base_date_time, ingested_at FROM m WHERE reasons = ''),
kf AS (SELECT *, min(ingested_at) OVER (PARTITION BY mmsi, base_date_time) AS first_at FROM kb),
ins AS (SELECT ingested_at, count(*) AS rows_valid,
               count(*) FILTER (WHERE ingested_at = first_at) AS rows_inserted
        FROM kf GROUP BY ingested_at),
b AS (SELECT ingested_at, count(*) AS rows_in,
             count(*) FILTER (WHERE reasons <> '') AS rows_quarantined
      FROM m GROUP BY ingested_at)
SELECT b.ingested_at AS batch_at, b.rows_in::BIGINT AS rows_in,
       coalesce(ins.rows_valid, 0)::BIGINT AS rows_valid,
       b.rows_quarantined::BIGINT AS rows_quarantined,
       coalesce(ins.rows_inserted, 0)::BIGINT AS rows_inserted
FROM b LEFT JOIN ins USING (ingested_at)
"""
