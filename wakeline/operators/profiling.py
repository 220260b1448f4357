"""Profiling reports over the raw feed.

Every report is a single distributed aggregation (partial aggregation on the
map side, then one shuffle); wide "one row per rule" outputs come from one
`agg` of conditional counts followed by `stack`, never from one scan per rule.
Sentinel values are part of the raw feed and are counted as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schemas import RAW

STUDY_BOX = {"lat_min": 0.0, "lat_max": 72.0, "lon_min": -180.0, "lon_max": -60.0}


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(100.0 * n, total.cast("double"))


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    args = ", ".join(f"'{name}', `{name}`" for name, _ in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) as ({name_col}, {value_col})")


def with_day(df: DataFrame, ts: str = "base_date_time") -> DataFrame:
    """UTC day of the report time (session time zone is UTC)."""
    return df.withColumn("event_date", F.to_date(F.col(ts)))


def dataset_totals(pos: DataFrame) -> DataFrame:
    return pos.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("mmsi").alias("n_vessels"),
    )


def daily_summary(pos: DataFrame) -> DataFrame:
    return (
        with_day(pos)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("mmsi").alias("vessels"))
    )


def time_range(pos: DataFrame) -> DataFrame:
    return pos.agg(
        F.min("base_date_time").alias("first_ts"),
        F.max("base_date_time").alias("last_ts"),
        F.count_distinct(F.to_date("base_date_time")).alias("n_days"),
    )


def bounding_box(pos: DataFrame) -> DataFrame:
    """Extent of coordinates, ignoring rows where either axis is exactly 0."""
    kept = pos.where(~F.coalesce((F.col("lat") == 0) | (F.col("lon") == 0), F.lit(False)))

    def finite(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    return kept.agg(
        F.min(finite("lat")).alias("min_lat"),
        F.max(finite("lat")).alias("max_lat"),
        F.min(finite("lon")).alias("min_lon"),
        F.max(finite("lon")).alias("max_lon"),
    )


def outside_study_area(pos: DataFrame, box: dict = STUDY_BOX) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    lat_out = lat.isNotNull() & (F.isnan(lat) | (lat < box["lat_min"]) | (lat > box["lat_max"]))
    lon_out = lon.isNotNull() & (F.isnan(lon) | (lon < box["lon_min"]) | (lon > box["lon_max"]))
    return pos.agg(
        F.count_if(lat_out | lon_out).alias("n_outside"), F.count(F.lit(1)).alias("_n")
    ).select("n_outside", _pct(F.col("n_outside"), F.col("_n")).alias("pct"))


def clip_to_study_area(pos: DataFrame, box: dict = STUDY_BOX) -> DataFrame:
    """Rows inside the study box, bounds included; null or NaN coordinates drop."""
    lat, lon = F.col("lat"), F.col("lon")
    return pos.where(
        ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(box["lat_min"], box["lat_max"])
        & lon.between(box["lon_min"], box["lon_max"])
    )


def vessel_type_profile(pos: DataFrame) -> DataFrame:
    return pos.groupBy("vessel_type").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("mmsi").alias("vessels"),
        F.round(F.avg("sog"), 2).alias("mean_sog"),
    )


def top_vessel_types(pos: DataFrame, k: int = 10) -> DataFrame:
    agg = pos.groupBy("vessel_type").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("sog").alias("mean_sog")
    )
    return agg.orderBy(F.col("positions").desc(), F.col("vessel_type").asc_nulls_first()).limit(k)


def size_percentiles(pos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p25/p50/p75/p99 of length, width, draft per report (sketch; rank error <= n/accuracy)."""
    qs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.99)])
    aggs = []
    for c in ("length", "width", "draft"):
        v = F.when(~F.isnan(c), F.col(c))
        aggs.append(F.percentile_approx(v, qs, accuracy).alias(c))
    wide = pos.agg(*aggs)
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.col(c).alias("p"))
                    for c in ("length", "width", "draft")
                ]
            )
        ).alias("r")
    )
    return rows.select(
        F.col("r.attribute").alias("attribute"),
        *[F.col("r.p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Missing (null, or NaN for doubles) values per column, one row per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(c.isNull() | F.isnan(c)).alias(f"m_{f.name}"))
            aggs.append(F.count_if(F.isnan(c)).alias(f"n_{f.name}"))
        else:
            aggs.append(F.count_if(c.isNull()).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    entries = []
    for f in fields:
        nan = (
            F.col(f"n_{f.name}")
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.lit(None).cast("bigint")
        )
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"m_{f.name}").alias("missing"),
                nan.alias("nan_count"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("r"), "_n").select(
        "r.column_name",
        "r.missing",
        _pct(F.col("r.missing"), F.col("_n")).alias("pct"),
        "r.nan_count",
    )


# Keys of an exact repeat: vessel, instant and position.
REPEAT_KEYS = ["mmsi", "base_date_time", "lat", "lon"]


def flag_duplicates(pos: DataFrame) -> DataFrame:
    """is_duplicate for every copy of a repeated (mmsi, time, lat, lon).

    The window partitions by the full key, so even the busiest vessel is
    spread over many tasks (one partition per instant).
    """
    w = Window.partitionBy(*REPEAT_KEYS)
    return pos.withColumn("is_duplicate", F.count(F.lit(1)).over(w) > 1)


def duplicate_summary(pos: DataFrame) -> DataFrame:
    groups = pos.groupBy(*REPEAT_KEYS).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in_groups"),
        F.count(F.lit(1)).alias("groups"),
    ).select(
        "rows_in_groups", "groups", (F.col("rows_in_groups") - F.col("groups")).alias("surplus")
    )


INSTANT = ["mmsi", "base_date_time"]


def _positions_differ() -> Column:
    """Whether a group has several (lat, lon): a null part is a value, and NaN equals NaN."""
    pair = F.struct("lat", "lon")
    return ~F.min(pair).eqNullSafe(F.max(pair))


def flag_position_conflicts(pos: DataFrame) -> DataFrame:
    """has_conflict for every row of an (mmsi, time) with two or more distinct (lat, lon).

    Conflicting keys are found by aggregation and joined back, so that the many
    rows of a vessel without a time never meet in one task.
    """
    found = pos.groupBy(*[F.col(c).alias(f"_{c}") for c in INSTANT]).agg(_positions_differ().alias("has_conflict"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in INSTANT]
    joined = pos.join(found.where("has_conflict"), same, "left")
    return joined.withColumn("has_conflict", F.coalesce("has_conflict", F.lit(False))).drop(*[f"_{c}" for c in INSTANT])


def _counts_by(pos: DataFrame, keys: list[str], checks: dict[str, Column], **aggregates: Column) -> DataFrame:
    """Per key: its rows ``_n``, the rows that meet each check, and further aggregates."""
    counts = [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()]
    return pos.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *counts, *[c.alias(n) for n, c in aggregates.items()])


def _total(name: str, when: Column | None = None) -> Column:
    value = F.col(name) if when is None else F.when(when, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0))


def profiling_rule_flags(df: DataFrame) -> dict[str, Column]:
    """The overlapping profiling rules on one report; a null value breaks none of them."""
    lat, lon, sog = F.col("lat"), F.col("lon"), F.col("sog")
    heading, mmsi = F.col("heading"), F.col("mmsi")
    return {
        "lat_bad": F.isnan(lat) | (lat < -90) | (lat > 90) | (lat == 0),
        "lon_bad": F.isnan(lon) | (lon < -180) | (lon > 180) | (lon == 0),
        "sog_above_60": sog > 60,
        "sog_102_3": sog == 102.3,
        "sog_negative": sog < 0,
        "mmsi_bad": (F.length(mmsi) != 9) | (mmsi == "000000000"),
        "heading_511": heading == 511,
        "heading_bad": (F.isnan(heading) | (heading < 0) | (heading > 359)) & (heading != 511),
        "dimension_bad": (F.col("length") <= 0) | (F.col("width") <= 0),
    }


def quality_diagnostics(pos: DataFrame) -> DataFrame:
    """Reports that break each rule, and exact repeats, which the keys of one aggregation show."""
    rules = profiling_rule_flags(pos)
    wide = _counts_by(pos, REPEAT_KEYS, rules).agg(
        _total("_n").alias("_all"), *[_total(name).alias(name) for name in rules],
        _total("_n", F.col("_n") > 1).alias("duplicate_row"),
    ).withColumnRenamed("_all", "_n")
    pairs = [(name, None) for name in [*rules, "duplicate_row"]]
    return wide.select(_stack(pairs, "rule", "n_rows"), "_n").select(
        "rule", "n_rows", _pct(F.col("n_rows"), F.col("_n")).alias("pct")
    )


def anomaly_census(pos: DataFrame) -> DataFrame:
    vt = F.col("vessel_type")
    checks = {
        "type_null_or_out_of_range": vt.isNull() | (vt < 0) | (vt > 99),
        "mmsi_all_zeros": F.col("mmsi") == "000000000",
        "type_zero": vt == 0,
        "cog_360": F.col("cog") == 360,
        "status_15": F.col("status") == 15,
    }
    wide = _counts_by(pos, INSTANT, checks, _differ=_positions_differ()).agg(
        _total("_n").alias("_all"),
        F.count_distinct("mmsi").alias("_v"),
        F.count_distinct(F.when(F.col("type_zero") > 0, F.col("mmsi"))).alias("type_zero_vessels"),
        _total("_n", F.col("_differ")).alias("position_conflict"),
        *[_total(name).alias(name) for name in checks],
    ).withColumnRenamed("_all", "_n")
    row_checks = [(name, None) for name in ["position_conflict", *checks]]
    rows = wide.select(_stack(row_checks, "check_name", "n"), "_n").select(
        "check_name", "n", _pct(F.col("n"), F.col("_n")).alias("pct")
    )
    vessels = wide.select(
        F.lit("type_zero_vessels").alias("check_name"),
        F.col("type_zero_vessels").alias("n"),
        _pct(F.col("type_zero_vessels"), F.col("_v")).alias("pct"),
    )
    return rows.unionByName(vessels)


def static_attribute_counts(pos: DataFrame) -> DataFrame:
    return pos.groupBy("mmsi").agg(
        F.count_distinct("vessel_type").alias("n_types"),
        F.count_distinct("length").alias("n_lengths"),
        F.count_distinct("width").alias("n_widths"),
        F.count_distinct("vessel_name").alias("n_names"),
    )


def static_conflict_summary(counts: DataFrame) -> DataFrame:
    attrs = {"type": "n_types", "length": "n_lengths", "width": "n_widths", "name": "n_names"}
    wide = counts.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c) > 1).alias(a) for a, c in attrs.items()],
    )
    pairs = [(a, None) for a in attrs]
    return wide.select(_stack(pairs, "attribute", "n_vessels"), "_n").select(
        "attribute", "n_vessels", _pct(F.col("n_vessels"), F.col("_n")).alias("pct")
    )


def top_type_conflicts(counts: DataFrame, k: int = 10) -> DataFrame:
    return (
        counts.where((F.col("n_types") > 1) & F.col("mmsi").isNotNull())
        .select("mmsi", "n_types")
        .orderBy(F.col("n_types").desc(), F.col("mmsi").asc())
        .limit(k)
    )


def daily_vessels_exact(pos: DataFrame) -> DataFrame:
    return (
        with_day(pos.where(F.col("base_date_time").isNotNull()))
        .groupBy("event_date")
        .agg(F.count_distinct("mmsi").alias("vessels"))
    )


def daily_vessels_approx(pos: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ per day: fixed memory per group, order-independent merge."""
    return (
        with_day(pos.where(F.col("base_date_time").isNotNull()))
        .groupBy("event_date")
        .agg(F.approx_count_distinct("mmsi", rsd).alias("vessels_est"))
    )


def days_active(pos: DataFrame) -> DataFrame:
    return (
        pos.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull())
        .groupBy("mmsi")
        .agg(F.count_distinct(F.to_date("base_date_time")).alias("n_days"))
    )


def activity_shares(days: DataFrame, period_days: Column) -> DataFrame:
    """Vessels active on every day of the period and on exactly one day."""
    agg = days.agg(
        F.count(F.lit(1)).alias("n_vessels"),
        F.count_if(F.col("n_days") == period_days).alias("all_days"),
        F.count_if(F.col("n_days") == 1).alias("one_day"),
    )
    return agg.select(
        "n_vessels",
        "all_days",
        _pct(F.col("all_days"), F.col("n_vessels")).alias("all_days_pct"),
        "one_day",
        _pct(F.col("one_day"), F.col("n_vessels")).alias("one_day_pct"),
    )


# Static attributes summarised per vessel.
STATIC_ATTRIBUTES = [
    "vessel_name", "imo", "call_sign", "vessel_type", "length", "width", "draft", "cargo",
]


def vessel_dimension(pos: DataFrame) -> DataFrame:
    """Most reported non-null value of each static attribute per vessel; ties to the smallest."""
    return (
        pos.where(F.col("mmsi").isNotNull())
        .groupBy("mmsi")
        .agg(
            *[F.mode(c, True).alias(c) for c in STATIC_ATTRIBUTES],
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def label_vessel_types(pos: DataFrame, catalog: DataFrame) -> DataFrame:
    """Type names from the 0-99 catalogue (fixed 100 rows, broadcast); others are 'unknown'."""
    counts = pos.groupBy("vessel_type").agg(F.count(F.lit(1)).alias("positions"))
    names = catalog.where(F.col("type_code").between(1, 99)).select(
        F.col("type_code").alias("vessel_type"), "type_name"
    )
    return counts.join(names, "vessel_type", "left").select(
        "vessel_type",
        F.coalesce(F.col("type_name"), F.lit("unknown")).alias("type_name"),
        "positions",
    )


def nullify_sentinels(pos: DataFrame) -> DataFrame:
    """Keep every row; in-band 'not available' codes and impossible values become null; NaN stays."""
    def null_if(cond: Column, c: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(None).cast(RAW[c].dataType)).otherwise(
            F.col(c)
        ).alias(c)

    def above(c: str, limit: float) -> Column:
        return (F.col(c) > limit) & ~F.isnan(c)  # NaN compares as the largest number

    heading = F.col("heading")
    replaced = {
        "heading": null_if((heading == 511) | (heading < 0) | above("heading", 359), "heading"),
        "sog": null_if(above("sog", 60), "sog"),
        "cog": null_if(F.col("cog") == 360, "cog"),
        "length": null_if(F.col("length") <= 0, "length"),
        "width": null_if(F.col("width") <= 0, "width"),
        "draft": null_if(F.col("draft") <= 0, "draft"),
        "status": null_if(F.col("status") == 15, "status"),
    }
    return pos.select(*[replaced.get(c, F.col(c)) for c in pos.columns])


def normalize_v2_layout(df: DataFrame) -> DataFrame:
    """2025 layout (integer MMSI, longitude first, narrow types) to the standard columns."""
    return df.select(
        F.when(F.col("mmsi").isNotNull(), F.format_string("%09d", F.col("mmsi"))).alias("mmsi"),
        F.col("base_date_time").cast("timestamp").alias("base_date_time"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        F.col("sog").cast("double").alias("sog"),
        F.col("cog").cast("double").alias("cog"),
        F.col("heading").cast("double").alias("heading"),
        F.col("vessel_name").cast("string").alias("vessel_name"),
        F.col("imo").cast("string").alias("imo"),
        F.col("call_sign").cast("string").alias("call_sign"),
        F.col("vessel_type").cast("int").alias("vessel_type"),
        F.col("status").cast("int").alias("status"),
        F.col("length").cast("double").alias("length"),
        F.col("width").cast("double").alias("width"),
        F.col("draft").cast("double").alias("draft"),
        F.col("cargo").cast("string").alias("cargo"),
        F.col("transceiver").cast("string").alias("transceiver"),
    )
