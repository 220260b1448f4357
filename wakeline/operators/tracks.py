"""Tracks: legs between consecutive fixes, daily summaries, speed features.

Skew: one busy vessel can hold a large share of all reports, so a window
partitioned by vessel (or vessel-day) alone would put that share into one
task. Legs are therefore computed in two levels:

1. inside (vessel, day, UTC hour) buckets, with an ordinary ordered window;
2. between consecutive non-empty buckets of the same vessel (or vessel-day),
   from each bucket's last fix to the next bucket's first fix. This level
   works on one row per bucket (at most 24 per vessel-day).

The sum over both levels equals the sum over one global ordered sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import KM_PER_NAUTICAL_MILE, haversine_km

BUCKET = "_bucket"


def _hour_bucket(ts: str = "base_date_time") -> Column:
    return F.date_trunc("hour", F.col(ts))


def _inner_legs(df: DataFrame, entity: list[str], order: list[str]) -> DataFrame:
    """Leg from the previous fix inside the same bucket; null on a bucket's first fix."""
    w = Window.partitionBy(*entity, BUCKET).orderBy(*order)
    leg = haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    return df.withColumn("_inner", leg).withColumn("_pos", F.row_number().over(w))


def _bucket_boundaries(buckets: DataFrame, entity: list[str]) -> DataFrame:
    """Leg entering each bucket from the previous bucket's last fix (0 for the first bucket)."""
    wb = Window.partitionBy(*entity).orderBy(BUCKET)
    entry = haversine_km(
        F.lag("_last.lat").over(wb), F.lag("_last.lon").over(wb),
        F.col("_first.lat"), F.col("_first.lon"),
    )
    return buckets.withColumn("_entry", F.coalesce(entry, F.lit(0.0)))


def track_legs(silver: DataFrame) -> DataFrame:
    """Per validated row: km from the same vessel's previous row that day (0 for the first)."""
    entity = ["mmsi", "event_date"]
    rows = silver.select("event_date", "mmsi", "base_date_time", "lat", "lon").withColumn(
        BUCKET, _hour_bucket()
    )
    legs = _inner_legs(rows, entity, ["base_date_time"])
    point = F.struct("base_date_time", "lat", "lon")
    buckets = legs.groupBy(*entity, BUCKET).agg(
        F.min(point).alias("_first"), F.max(point).alias("_last")
    )
    entries = _bucket_boundaries(buckets, entity).select(*entity, BUCKET, "_entry")
    joined = legs.join(entries, [*entity, BUCKET], "left")
    leg = F.when(F.col("_pos") == 1, F.col("_entry")).otherwise(F.col("_inner"))
    return joined.select(
        "event_date", "mmsi", "base_date_time", "lat", "lon",
        F.coalesce(leg, F.lit(0.0)).alias("leg_km"),
    )


def daily_tracks(silver: DataFrame) -> DataFrame:
    """One row per (event_date, mmsi): count, first/last fix, km sailed, mean SOG."""
    entity = ["event_date", "mmsi"]
    rows = silver.select("event_date", "mmsi", "base_date_time", "lat", "lon", "sog").withColumn(
        BUCKET, _hour_bucket()
    )
    legs = _inner_legs(rows, entity, ["base_date_time"])
    point = F.struct("base_date_time", "lat", "lon")
    buckets = legs.groupBy(*entity, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_inner"), F.lit(0.0)).alias("_km"),
        F.sum("sog").alias("_sog_sum"),
        F.count("sog").alias("_sog_n"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
    )
    bounded = _bucket_boundaries(buckets, entity)
    agg = bounded.groupBy(*entity).agg(
        F.sum("_n").alias("n_positions"),
        F.min("_first").alias("_f"),
        F.max("_last").alias("_l"),
        F.sum(F.col("_km") + F.col("_entry")).alias("distance_km"),
        F.try_divide(F.sum("_sog_sum"), F.sum("_sog_n").cast("double")).alias("mean_sog"),
    )
    return agg.select(
        "event_date", "mmsi",
        F.col("n_positions").cast("bigint").alias("n_positions"),
        F.col("_f.base_date_time").alias("first_ts"),
        F.col("_l.base_date_time").alias("last_ts"),
        F.col("_f.lat").alias("first_lat"),
        F.col("_f.lon").alias("first_lon"),
        F.col("_l.lat").alias("last_lat"),
        F.col("_l.lon").alias("last_lon"),
        "distance_km",
        "mean_sog",
    )


def vessel_distance_totals(rows: DataFrame) -> DataFrame:
    """Per mmsi: km summed over consecutive rows across days, ordered by (time, lat, lon)."""
    entity = ["mmsi"]
    order = ["base_date_time", "lat", "lon"]
    rows = rows.select("mmsi", *order).withColumn(BUCKET, _hour_bucket())
    legs = _inner_legs(rows, entity, order)
    point = F.struct(*order)
    buckets = legs.groupBy(*entity, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_inner"), F.lit(0.0)).alias("_km"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
    )
    return (
        _bucket_boundaries(buckets, entity)
        .groupBy("mmsi")
        .agg(
            F.sum("_n").cast("bigint").alias("n_positions"),
            F.sum(F.col("_km") + F.col("_entry")).alias("total_km"),
        )
    )


def top_distance_vessels(marked_raw: DataFrame, k: int = 10) -> DataFrame:
    """Farthest-sailing vessels on unvalidated rows; only unusable positions are dropped."""
    from wakeline.functions.validation import has_reason

    usable = marked_raw.where(
        F.col("mmsi").isNotNull()
        & F.col("base_date_time").isNotNull()
        & ~has_reason(F.col("reasons"), "bad_lat")
        & ~has_reason(F.col("reasons"), "bad_lon")
        & ~has_reason(F.col("reasons"), "zero_position")
    )
    totals = vessel_distance_totals(usable)
    return totals.orderBy(F.col("total_km").desc(), F.col("mmsi").asc()).limit(k).select(
        "mmsi", "n_positions", "total_km"
    )


MIN_SPAN_SECONDS = 600


def speed_features(tracks: DataFrame) -> DataFrame:
    """Leg-based speed (knots) and its gap to the reported mean, for judgeable tracks."""
    span = F.unix_seconds(F.col("last_ts")) - F.unix_seconds(F.col("first_ts"))
    eligible = (
        (F.col("n_positions") >= 2) & (span >= MIN_SPAN_SECONDS) & F.col("mean_sog").isNotNull()
    )
    hours = span / 3600.0
    leg_speed = F.round(F.col("distance_km") / (KM_PER_NAUTICAL_MILE * hours), 6)
    return (
        tracks.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
        .withColumn("leg_speed", F.when(F.col("eligible"), leg_speed))
        .withColumn(
            "speed_gap",
            F.when(
                F.col("eligible"),
                F.round(F.abs(F.col("leg_speed") - F.round(F.col("mean_sog"), 6)), 6),
            ),
        )
        .select(
            "event_date", "mmsi", "n_positions", "mean_sog", "leg_speed", "speed_gap", "eligible"
        )
    )


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Adds the detector inputs: mean SOG, ln(1 + leg speed), ln(1 + gap), and completeness."""
    return (
        features.withColumn("x_sog", F.col("mean_sog"))
        .withColumn("x_leg", F.log1p("leg_speed"))
        .withColumn("x_gap", F.log1p("speed_gap"))
        .withColumn(
            "complete",
            F.col("x_sog").isNotNull() & F.col("x_leg").isNotNull() & F.col("x_gap").isNotNull(),
        )
    )


def model_inputs(features: DataFrame) -> DataFrame:
    return with_model_inputs(features).select(
        "event_date", "mmsi", "x_sog", "x_leg", "x_gap", "complete"
    )
