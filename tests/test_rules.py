import datetime as dt

from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators import profiling as P
from wakeline.operators import refine as R
from wakeline.operators import tracks as TR
from wakeline.schemas import RAW

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
B1 = dt.datetime(2024, 3, 2, 14, 0, 0)
B2 = dt.datetime(2024, 3, 3, 14, 0, 0)


def row(mmsi="012345678", ts=T0, lat=10.0, lon=20.0, sog=5.0, cog=90.0, batch=B1, heading=511.0):
    # made-up reports for the test
    return (mmsi, ts, lat, lon, sog, cog, heading, "V", None, None, 70, 0, 10.0, 3.0, None, "70", "A",
            "AIS_2024_03_01.csv", batch)


def test_reject_reasons(spark):
    rows = [
        row(), row(lat=90.0, lon=180.0), row(lat=0.0, lon=10.0), row(sog=60.0, cog=359.9),
        row(mmsi=None), row(mmsi="000000000"), row(mmsi="12345678"), row(mmsi="12345678A"),
        row(mmsi=" 12345678"), row(sog=60.1), row(sog=102.3), row(sog=-0.1), row(sog=float("nan")),
        row(sog=None), row(lat=0.0, lon=0.0, cog=360.0),
    ]
    got = [r.reasons for r in R.with_reject_reasons(spark.createDataFrame(rows, RAW)).collect()]
    assert got[:4] == ["", "", "", ""]
    assert got[4:9] == ["bad_mmsi"] * 5
    assert got[9:14] == ["bad_sog"] * 5
    assert got[14] == "zero_position,bad_cog"


def test_first_valid_delivery_wins(spark):
    rows = [
        row(lat=1.0, batch=B2), row(lat=2.0, batch=B1, sog=99.0),  # invalid copy in the earlier batch
        row(ts=T0 + dt.timedelta(seconds=1), lat=3.0, batch=B2),
        row(ts=T0 + dt.timedelta(seconds=1), lat=4.0, batch=B1),
    ]
    silver = R.dedup_positions(spark.createDataFrame(rows, RAW)).orderBy("base_date_time").collect()
    assert [(r.lat, r.batch_at) for r in silver] == [(1.0, B2), (4.0, B1)]
    marked = R.with_reject_reasons(spark.createDataFrame(rows, RAW))
    assert R.quarantine_rows(marked).count() == 1


def test_duplicates_and_conflicts(spark):
    rows = [row(), row(), row(), row(ts=T0 + dt.timedelta(seconds=5)), row(ts=T0 + dt.timedelta(seconds=5), lat=11.0)]
    df = spark.createDataFrame(rows, RAW)
    s = P.duplicate_summary(df).first()
    assert (s.rows_in_groups, s.groups, s.surplus) == (3, 1, 2)
    flags = [r.has_conflict for r in P.flag_position_conflicts(df).orderBy("base_date_time").collect()]
    assert flags == [False, False, False, True, True]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 10.0, 0.0, 11.0), (0.0, 179.9, 0.0, -179.9), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert round(got[0], 6) == 111.194927
    assert round(got[1], 6) == 22.238985
    assert round(got[2], 3) == 20015.087


def test_legs_match_a_single_ordered_window(spark):
    # made-up track crossing several hours, with a midnight
    pts = [(T0 + dt.timedelta(minutes=17 * n), 10.0 + 0.01 * n, 20.0 - 0.02 * n) for n in range(200)]
    rows = [row(ts=t, lat=a, lon=b) for t, a, b in pts]
    silver = R.dedup_positions(spark.createDataFrame(rows, RAW))
    tracks = TR.daily_tracks(silver).orderBy("event_date").collect()
    legs = TR.track_legs(silver).groupBy("event_date").agg(F.sum("leg_km").alias("km")).orderBy("event_date").collect()
    for t, l in zip(tracks, legs):
        assert abs(t.distance_km - l.km) < 1e-9
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, max(0, x))))

    by_day = {}
    for a, b in zip(pts, pts[1:]):
        if a[0].date() == b[0].date():
            by_day[b[0].date()] = by_day.get(b[0].date(), 0.0) + hav(a, b)
    for t in tracks:
        assert abs(t.distance_km - by_day.get(t.event_date, 0.0)) < 1e-6
    total = TR.vessel_distance_totals(silver).first().total_km
    assert abs(total - sum(hav(a, b) for a, b in zip(pts, pts[1:]))) < 1e-6


def test_speed_features_example(spark):
    tracks = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "1", 2, T0, T0 + dt.timedelta(hours=1), 111.194927, 60.0),
         (dt.date(2024, 3, 1), "2", 2, T0, T0 + dt.timedelta(seconds=599), 1.0, 1.0),
         (dt.date(2024, 3, 1), "3", 2, T0, T0 + dt.timedelta(seconds=600), 1.0, 1.0)],
        "event_date date, mmsi string, n_positions bigint, first_ts timestamp, last_ts timestamp, "
        "distance_km double, mean_sog double",
    )
    got = {r.mmsi: r for r in TR.speed_features(tracks).collect()}
    assert got["1"].leg_speed == 60.040457
    assert not got["2"].eligible and got["3"].eligible
