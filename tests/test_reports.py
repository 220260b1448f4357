import datetime as dt

from wakeline.operators import profiling as P
from wakeline.operators import reports as RP
from wakeline.schemas import PRESENCE, RAW, TRACKS, TRAFFIC
from test_rules import T0, row

DAY, LATER = T0.date(), T0 + dt.timedelta(hours=1)


def test_rows_without_a_time_conflict_like_any_others(spark):
    # made-up reports; a vessel without clock sends most of them
    silent = [row(ts=None, lat=1.0)] * 50
    reports = spark.createDataFrame(silent + [row(), row(lat=None), row(mmsi=None), row(mmsi=None)], RAW)
    flagged = P.flag_position_conflicts(reports)
    assert flagged.columns == [*reports.columns, "has_conflict"]
    assert [r.mmsi for r in flagged.where("has_conflict").collect()] == ["012345678"] * 2
    one_moved = P.flag_position_conflicts(reports.unionByName(spark.createDataFrame([row(ts=None, lat=2.0)], RAW)))
    assert one_moved.where("has_conflict").count() == 53


def test_census_and_rule_counts(spark):
    nan = float("nan")
    rows = [row(), row(lat=11.0), row(ts=LATER, lat=nan, sog=nan, heading=nan), row(ts=LATER, lat=nan, sog=nan, heading=nan),
            row(mmsi="000000000", cog=360.0, sog=102.3), row(mmsi=None, sog=-1.0)]
    table = spark.createDataFrame(rows, RAW)
    census = {r.check_name: r.n for r in P.anomaly_census(table).collect()}
    assert census == {"position_conflict": 2, "type_null_or_out_of_range": 0, "mmsi_all_zeros": 1, "type_zero": 0,
                      "cog_360": 1, "status_15": 0, "type_zero_vessels": 0}
    found = {r.rule: r.n_rows for r in P.quality_diagnostics(table).collect()}
    assert found == {"lat_bad": 2, "lon_bad": 0, "sog_above_60": 3, "sog_102_3": 1, "sog_negative": 1, "mmsi_bad": 1,
                     "heading_511": 4, "heading_bad": 2, "dimension_bad": 0, "duplicate_row": 2}
    assert {r.n_rows for r in P.quality_diagnostics(table.limit(0)).collect()} == {0}


def test_contract_violations_are_counted_per_row(spark):
    # made-up products, broken on purpose
    fix = (10.0, 20.0, 10.0, 20.0, 0.0, 5.0)
    tracks = spark.createDataFrame([(DAY, "1", 2, T0, LATER, *fix)] * 3 + [(DAY, "2", 0, LATER, T0, *fix)], TRACKS)
    presence = spark.createDataFrame([(DAY, "1", "A", "X", None, T0, T0), (DAY, "1", "A", "Y", 1, T0, T0)], PRESENCE)
    traffic = spark.createDataFrame([(DAY, 24, "c", 1, 1), (DAY, 0, "c", 1, 2), (DAY, 1, "c", 3, 2)], TRAFFIC)
    found = {r.check_name: r.n_violations for r in RP.gold_contract_violations(tracks, presence, traffic).collect()}
    assert {name: n for name, n in found.items() if n} == {
        "tracks_duplicate_key": 3, "tracks_count_below_1": 1, "tracks_end_before_start": 1,
        "presence_count_below_1": 1, "traffic_hour_out_of_range": 1, "traffic_vessels_out_of_bounds": 1,
    }
    assert len(found) == 9
