"""Reports over raw positions and daily products, against values worked out by hand."""

import datetime as dt

import pytest

from wakeline.operators import profiling as P
from wakeline.operators import reports as RP
from wakeline.schemas import ANOMALIES, PRESENCE, RAW, TRACKS, TRAFFIC
from test_rules import T0, row

DAY, NEXT = T0.date(), T0.date() + dt.timedelta(days=1)
SECOND = T0 + dt.timedelta(days=1)
NAN = float("nan")


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def reports(spark):
    # made-up reports of two vessels, one of them on both days, and two without a vessel or a time
    rows = [
        row(lat=10.0, lon=-70.0, sog=4.0), row(lat=0.0, lon=-99.0, sog=None), row(ts=SECOND, lat=72.0, lon=-60.0, sog=7.0),
        row(mmsi="2", ts=SECOND, lat=72.5, lon=-70.0, sog=1.0), row(mmsi="2", ts=SECOND, lat=NAN, lon=-80.0, sog=1.0),
        row(mmsi="2", ts=SECOND, lat=None, lon=-181.0, sog=2.0), row(mmsi=None, lat=20.0, lon=-100.0, sog=3.0), row(ts=None, lat=30.0, lon=None, sog=6.0),
    ]
    return spark.createDataFrame(rows, RAW).cache()


def test_counts_by_day_and_vessel(reports):
    assert got(P.dataset_totals(reports)) == [(8, 2)]
    assert got(P.daily_summary(reports)) == [(None, 1, 1), (DAY, 3, 1), (NEXT, 4, 2)]
    assert got(P.time_range(reports)) == [(T0, SECOND, 2)]
    assert got(P.daily_vessels_exact(reports)) == got(P.daily_vessels_approx(reports)) == [(DAY, 1), (NEXT, 2)]
    assert got(P.days_active(reports)) == [("012345678", 2), ("2", 1)]
    assert got(P.activity_shares(P.days_active(reports), P.F.lit(2))) == [(2, 1, 50.0, 1, 50.0)]


def test_extent_and_study_area(reports):
    assert got(P.bounding_box(reports)) == [(10.0, 72.5, -181.0, -60.0)]
    assert got(P.outside_study_area(reports)) == [(3, 37.5)]
    assert got(P.clip_to_study_area(reports).select("lat", "lon")) == [(0.0, -99.0), (10.0, -70.0), (20.0, -100.0), (72.0, -60.0)]


def test_types_sizes_and_missing_values(reports):
    assert got(P.vessel_type_profile(reports)) == [(70, 8, 2, 3.43)]
    other = reports.limit(3).withColumn("vessel_type", P.F.lit(None).cast("int"))
    top = [r[:2] for r in P.top_vessel_types(reports.union(other)).collect()]
    assert top == [(70, 8), (None, 3)]
    assert got(P.size_percentiles(reports)) == [("draft", None, None, None, None), ("length", *[10.0] * 4), ("width", *[3.0] * 4)]
    missing = {r.column_name: (r.missing, r.pct, r.nan_count) for r in P.null_audit(reports).collect()}
    assert (missing["lat"], missing["mmsi"], missing["draft"]) == ((2, 25.0, 1), (1, 12.5, None), (8, 100.0, 0))


def test_static_conflicts(spark):
    counts = spark.createDataFrame([("1", 3, 1, 1, 2), ("2", 2, 1, 0, 1), ("3", 3, 2, 1, 1), (None, 9, 1, 1, 1)],
                                   "mmsi string, n_types long, n_lengths long, n_widths long, n_names long")
    assert got(P.static_conflict_summary(counts)) == [("length", 1, 25.0), ("name", 1, 25.0), ("type", 4, 100.0), ("width", 0, 0.0)]
    assert [tuple(r) for r in P.top_type_conflicts(counts, 2).collect()] == [("1", 3), ("3", 3)]


def test_reports_of_a_day(spark):
    # made-up products of two days
    fix = (T0, T0, 10.0, 20.0, 10.0, 20.0, 0.0, 5.0)
    tracks = spark.createDataFrame([(DAY, "1", 4, *fix), (DAY, "2", 3, *fix), (NEXT, "1", 9, *fix)], TRACKS)
    traffic = spark.createDataFrame([(DAY, 1, "c", 5, 2), (DAY, 2, "d", 2, 1), (NEXT, 1, "c", 8, 1)], TRAFFIC)
    scored = [(DAY, "1", 4, 1.0, 1.0, 0.0, 0.1, True, "evaluated", "m"), (DAY, "2", 3, 1.0, 1.0, 0.0, None, None, "too_short", None),
              (NEXT, "1", 9, 1.0, 1.0, 0.0, 0.1, True, "evaluated", "m")]
    anomalies = spark.createDataFrame(scored, ANOMALIES)
    assert got(RP.day_kpis(spark, traffic, tracks, anomalies, DAY)) == [(7, 2, 1, 1)]
    assert got(RP.day_kpis(spark, traffic, tracks, anomalies, "2024-01-01")) == [(0, 0, 0, 0)]
    silver = spark.createDataFrame([(DAY,)] * 7 + [(NEXT,)] * 9, "event_date date")
    assert got(RP.day_reconciliation(silver, tracks, traffic)) == [(DAY, 7, 7, 7, True), (NEXT, 9, 9, 8, False)]
    presence = spark.createDataFrame([
        (DAY, "1", "B", "X", 2, T0, T0), (DAY, "2", "B", "X", 5, T0, T0), (DAY, "1", "A", "Y", 2, T0, T0), (DAY, "3", "C", "X", 1, T0, T0),
        (NEXT, "1", "C", "X", 9, T0, T0),
    ], PRESENCE)
    assert [tuple(r) for r in RP.port_ranking(presence, DAY, 2).collect()] == [(1, "B", "X", 2, "01 · B · X"), (2, "A", "Y", 1, "02 · A · Y")]
    assert [r[:2] for r in RP.presence_listing(presence, DAY).collect()] == [("2", "B"), ("1", "A"), ("1", "B"), ("3", "C")]
