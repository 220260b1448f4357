"""The lake's tables through reruns, crashes and cleanups, and its products with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.operators import anomaly as A
from wakeline.operators import incremental as I
from wakeline.operators import refine as R
from wakeline.operators import spatial as S
from wakeline.schemas import PUBLISH_MARKS, RAW
from wakeline.session import fresh_dir
from wakeline.sources import files
from wakeline.streaming import latest
from wakeline.streaming import pipeline as PL
from test_calls import reports, zones
from test_rules import B1, B2, T0, row

HOUR = dt.timedelta(hours=1)


def rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=lambda r: [(x is None, str(x)) for x in r])


def test_replaced_table_is_read_whole_or_not_at_all(spark):
    path = fresh_dir(spark, "ports")
    assert files.read_current(spark, path) is None
    files.replace_table(spark.range(3), path)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path + "/version=9")  # a write that never ended
    assert files.read_current(spark, path).count() == 3
    files.replace_table(spark.range(5), path)
    assert files.read_current(spark, path).count() == 5


def test_footprint_below_a_hidden_root(spark):
    path = fresh_dir(spark, "_tmp")
    spark.range(10).repartition(2).write.parquet(path + "/day=1")
    spark.range(10).write.parquet(path + "/_checkpoints")
    found = files.footprint(spark, path).first()
    assert found.total_files == 2 and found.bytes > 0


def test_cleanup_keeps_what_marks_rely_on(spark):
    lake, none = PL.Lake(fresh_dir(spark, "lake")), spark.createDataFrame([], PUBLISH_MARKS)
    silver = R.dedup_positions(spark.createDataFrame([row(), row(ts=T0 - dt.timedelta(days=1))], RAW))
    for _ in range(3):  # each run rebuilds the last day
        PL.publish_days(spark, silver, zones(spark), lake, T0.date(), none)
    tracks = lambda: rows(PL.read_product(spark, lake, "tracks", PL.current_marks(spark, lake, "publish_marks", None)), "event_date", "mmsi")
    before, size = tracks(), files.footprint(spark, lake.path("tracks")).first()
    assert PL.superseded(spark, lake, dt.timedelta(days=1)) == []
    assert PL.remove_superseded(spark, PL.Lake(lake.root), dt.timedelta(0))  # another job's folders are only named
    assert files.footprint(spark, lake.path("tracks")).first() == size
    assert PL.remove_superseded(spark, lake, dt.timedelta(0)) == [] == PL.superseded(spark, lake, dt.timedelta(0))
    assert tracks() == before and len(before) == 2
    assert files.footprint(spark, lake.path("tracks")).first().total_files == 2 < size.total_files


def test_publication_resumes_after_a_crash(spark):
    def crash(name):
        if name == "presence":
            raise InterruptedError(name)

    root, none = fresh_dir(spark, "lake"), spark.createDataFrame([], PUBLISH_MARKS)
    silver = R.dedup_positions(spark.createDataFrame([row()], RAW))
    with pytest.raises(InterruptedError):
        PL.publish_days(spark, silver, zones(spark), PL.Lake(root, watch=crash), T0.date(), none)
    lake = PL.Lake(root)
    assert all(table.isEmpty() for table in PL.read_lake(spark, lake, T0.date()).values())
    PL.publish_days(spark, silver, zones(spark), lake, T0.date(), none)
    assert PL.table_sizes(spark, lake, T0.date())["tracks"] == 1


def test_raw_rows_are_counted_as_they_come(spark):
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "lake")
    land = lambda n: spark.createDataFrame([row()] * n, RAW).write.mode("append").parquet(landing)

    def crash(name):
        if name == "bronze":
            raise InterruptedError(name)

    land(2)
    assert PL.ingest_landing(spark, landing, PL.Lake(root)) == 2
    land(3)
    with pytest.raises(InterruptedError):
        PL.ingest_landing(spark, landing, PL.Lake(root, watch=crash))
    land(4)
    assert PL.ingest_landing(spark, landing, PL.Lake(root)) == 4 and PL.ingest_landing(spark, landing, PL.Lake(root)) == 0
    log = spark.read.parquet(root + "/raw_run_log")
    assert rows(log, "rows_before", "rows_after", "rows_added") == [(0, 2, 2), (5, 9, 4), (9, 9, 0)]


def test_known_keys_are_found_for_small_and_large_batches(spark, monkeypatch):
    key = lambda *ids: spark.createDataFrame([(i, T0) for i in ids], "mmsi string, base_date_time timestamp")
    for limit in (100, 0):
        monkeypatch.setattr(PL, "SMALL_BATCH", limit)
        assert rows(PL.new_keys(key("a", "b", "c"), key("b", "x", "y")), "mmsi") == [("a",), ("c",)]


def test_latest_positions(spark):
    lake, landing = PL.Lake(fresh_dir(spark, "lake")), fresh_dir(spark, "landing")
    assert latest.latest_positions(spark.createDataFrame([], latest.LATEST)).count() == 0
    new, late = row(ts=T0 + HOUR, lat=3.0, sog=None), row(ts=T0, lat=1.0, batch=B2)
    for batch in ([new, row(ts=T0 + HOUR, lat=3.0, sog=7.0), row("112345678", T0)], [late, new, row(ts=T0 + 2 * HOUR, lat=99.0)]):
        spark.createDataFrame(batch, RAW).write.mode("append").parquet(landing)
        PL.ingest_landing(spark, landing, lake)
        table = latest.update_latest(spark, lake)
    assert rows(table, "mmsi", "last_seen", "lat", "sog") == [("012345678", T0 + HOUR, 3.0, 7.0), ("112345678", T0, 10.0, 5.0)]


def test_presence_and_traffic(spark):
    path = [(0, "A"), (0.5, "A"), (3, "B"), (3.2, None), (13, "A")]  # T0 is noon, so the last one is on the next day
    silver = R.dedup_positions(reports(spark, path).unionByName(reports(spark, [(0.1, "A")], "112345678")))
    first, second = T0.date(), T0.date() + dt.timedelta(days=1)
    found = rows(S.port_presence(silver, zones(spark)), "event_date", "mmsi", "port", "n_positions", "first_ts", "last_ts")
    assert found == [
        (first, "012345678", "A", 2, T0, T0 + 0.5 * HOUR), (first, "012345678", "B", 1, T0 + 3 * HOUR, T0 + 3 * HOUR),
        (first, "112345678", "A", 1, T0 + 0.1 * HOUR, T0 + 0.1 * HOUR), (second, "012345678", "A", 1, T0 + 13 * HOUR, T0 + 13 * HOUR),
    ]
    traffic = rows(S.cell_hour_traffic(silver), "event_date", "hour", "n_positions", "n_vessels")
    assert traffic == [(first, 12, 3, 2), (first, 15, 1, 1), (first, 15, 1, 1), (second, 1, 1, 1)]


def test_late_rows_reopen_days_and_windows(spark):
    day = lambda n: T0.date() + dt.timedelta(days=n)
    silver = lambda late: spark.createDataFrame([(day(n), B2 if n == late else B1) for n in (0, 1, 14, 15, 20)], "event_date date, batch_at timestamp")
    marks = spark.createDataFrame([(day(n), B1, B1) for n in (0, 1, 14)], PUBLISH_MARKS)
    assert rows(I.stale_days(silver(1), marks, day(15)), "event_date") == [(day(1),), (day(15),)]
    before, after = (I.window_revisions(silver(late), day(15)) for late in (None, 1))
    assert rows(before, "event_date", "n_days") == [(day(0), 1), (day(1), 2), (day(14), 3), (day(15), 3)]
    assert rows(I.pending_score_days(after, before), "event_date") == [(day(1),), (day(14),), (day(15),)]


def test_status_and_evaluation(spark):
    table = spark.createDataFrame(
        [(9.0, 1.0, 0.2), (30.0, 1.0, 0.3), (40.0, 1.0, -0.1), (50.0, None, 0.9)], "mean_sog double, speed_gap double, score double"
    )
    labelled = A.label_status(table, F.lit(True))
    assert rows(labelled, "status", "is_anomaly") == [("evaluated", False), ("evaluated", True), ("evaluated", True), ("insufficient_track", None)]
    assert {r.status for r in A.label_status(table, F.lit(False)).collect()} == {"no_history", "insufficient_track"}
    assert tuple(A.detector_evaluation(labelled, F.lit(20.0), T0.date()).first()) == (T0.date(), 4, 3, 2, 2, 1, 0.75, 2 / 3)


def test_days_are_written_in_few_files(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 16).selectExpr("id", "date_add(date'2024-03-01', cast(id % 10 as int)) AS event_date")
    PL.write_days(rows, str(tmp_path / "days"))
    assert spark.read.parquet(str(tmp_path / "days")).count() == 5000
    assert len(list(tmp_path.glob("days/event_date=*/*.parquet"))) == 10
