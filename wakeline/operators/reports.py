"""Dashboard reports and consistency checks over the daily products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.h3grid import with_cell_center
from wakeline.operators.spatial import with_cell8


def _on_day(df: DataFrame, day: str | dt.date) -> DataFrame:
    return df.where(F.col("event_date") == F.lit(day).cast("date"))


def intensity_map(silver: DataFrame, day: str | dt.date, k: int = 3000) -> DataFrame:
    """Busiest resolution-8 cells of a day with their centres.

    Intensity (positions summed over hours) equals the day's validated rows
    per cell. Centres are computed after the top-k, on at most ``k`` rows,
    from one representative fix per cell.
    """
    cells = with_cell8(_on_day(silver, day).select("lat", "lon"))
    agg = cells.where(F.col("cell").isNotNull()).groupBy("cell").agg(
        F.count(F.lit(1)).alias("intensity"), F.min(F.struct("lat", "lon")).alias("_p")
    )
    top = agg.orderBy(F.col("intensity").desc(), F.col("cell").asc()).limit(k)
    top = top.select("cell", "intensity", F.col("_p.lat").alias("_lat"), F.col("_p.lon").alias("_lon"))
    return with_cell_center(top, "_lat", "_lon", 8, "center_lat", "center_lon").select(
        "cell", "intensity", "center_lat", "center_lon"
    )


def port_ranking(presence: DataFrame, day: str | dt.date, k: int = 12) -> DataFrame:
    ranked = (
        _on_day(presence, day)
        .groupBy("port", "country")
        .agg(F.count_distinct("mmsi").alias("vessels"))
        .orderBy(F.col("vessels").desc(), F.col("port").asc(), F.col("country").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("vessels").desc(), F.col("port").asc(), F.col("country").asc())
    with_rank = ranked.withColumn("rank_no", F.row_number().over(w))  # at most k rows
    return with_rank.select(
        "rank_no",
        "port",
        "country",
        "vessels",
        F.concat(
            F.lpad(F.col("rank_no").cast("string"), 2, "0"), F.lit(" · "), F.col("port"),
            F.lit(" · "), F.col("country"),
        ).alias("label"),
    )


def presence_listing(presence: DataFrame, day: str | dt.date) -> DataFrame:
    return (
        _on_day(presence, day)
        .select("mmsi", "port", "country", "n_positions", "first_ts", "last_ts")
        .orderBy(F.col("n_positions").desc(), F.col("port").asc(), F.col("mmsi").asc())
    )


def day_kpis(
    spark: SparkSession,
    traffic: DataFrame,
    tracks: DataFrame,
    anomalies: DataFrame,
    day: str | dt.date,
) -> DataFrame:
    """Four headline figures as uncorrelated scalar subqueries; zeros for an empty day."""
    t = _on_day(traffic, day).agg(F.coalesce(F.sum("n_positions"), F.lit(0)).cast("bigint"))
    v = _on_day(tracks, day).agg(F.count(F.lit(1)))
    a = _on_day(anomalies, day)
    e = a.agg(F.count_if(F.col("status") == "evaluated"))
    al = a.agg(F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))))
    return spark.range(1).select(
        t.scalar().alias("positions"),
        v.scalar().alias("vessels"),
        e.scalar().alias("evaluated"),
        al.scalar().alias("alerts"),
    )


def day_reconciliation(silver: DataFrame, tracks: DataFrame, traffic: DataFrame) -> DataFrame:
    s = silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    t = tracks.groupBy("event_date").agg(F.sum("n_positions").cast("bigint").alias("track_positions"))
    c = traffic.groupBy("event_date").agg(F.sum("n_positions").cast("bigint").alias("traffic_positions"))
    joined = s.join(t, "event_date", "full").join(c, "event_date", "full")
    cols = ["silver_rows", "track_positions", "traffic_positions"]
    filled = joined.select("event_date", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols])
    return filled.withColumn(
        "consistent",
        (F.col("silver_rows") == F.col("track_positions"))
        & (F.col("silver_rows") == F.col("traffic_positions")),
    )


def _violations(product: DataFrame, name: str, keys: list[str], **checks) -> DataFrame:
    """Rows per check of one product, and rows whose key repeats, in a single aggregation by key."""
    by_key = product.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(check) for check, c in checks.items()]
    )
    counts = {"duplicate_key": F.sum(F.when(F.col("n") > 1, F.col("n"))), **{c: F.sum(c) for c in checks}}
    return by_key.agg(*[F.coalesce(total, F.lit(0)).alias(check) for check, total in counts.items()]).select(F.inline(F.array(*[
        F.struct(F.lit(f"{name}_{check}").alias("check_name"), F.col(check).alias("n_violations")) for check in counts
    ])))


def gold_contract_violations(tracks: DataFrame, presence: DataFrame, traffic: DataFrame) -> DataFrame:
    """Offending rows per published invariant of the three daily products (0 when correct)."""
    def fails(rule):  # a missing value breaks the rule
        return ~F.coalesce(rule, F.lit(False))

    positions, vessels = F.col("n_positions"), F.col("n_vessels")
    spans = {"count_below_1": fails(positions >= 1), "end_before_start": F.col("last_ts") < F.col("first_ts")}
    return (
        _violations(tracks, "tracks", ["event_date", "mmsi"], **spans)
        .unionByName(_violations(presence, "presence", ["event_date", "mmsi", "port", "country"], **spans))
        .unionByName(_violations(
            traffic, "traffic", ["event_date", "hour", "cell"],
            hour_out_of_range=fails(F.col("hour").between(0, 23)),
            vessels_out_of_bounds=fails((vessels >= 1) & (vessels <= positions)),
        ))
    )
