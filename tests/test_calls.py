import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from wakeline.operators import calls as C
from wakeline.operators.spatial import port_zones
from wakeline.schemas import CSV_HEADER, RAW
from wakeline.session import fresh_dir
from wakeline.sources import archives as AR
from test_rules import T0, row

HARBOURS = {"A": (10.0, 20.0), "B": (30.0, 40.0), None: (0.5, 0.5)}  # made-up ports; None is open sea


def reports(spark, path, mmsi="012345678"):
    """Made-up reports of one vessel: (hours after T0, port) each, every one sent twice."""
    rows = [row(mmsi, T0 + dt.timedelta(hours=h), *HARBOURS[port]) for h, port in path]
    return spark.createDataFrame(rows * 2, RAW)


def zones(spark):
    ports = [(n, name, "X", *HARBOURS[name]) for n, name in enumerate("AB")]
    return port_zones(spark.createDataFrame(ports, "port_id int, port string, country string, lat double, lon double"))


PATH = [(0, "A"), (0.2, "A"), (13, "A"), (14, None), (14.5, "A"), (15, "B"), (15.1, None), (40, "B"), (41, "A")]


def test_stays_end_away_from_port_only(spark):
    stays = C.port_stays(reports(spark, PATH), zones(spark)).orderBy("arrived_at").collect()
    hours = [((s.arrived_at - T0).total_seconds() / 3600, s.port, s.n_instants, s.hours, s.departed) for s in stays]
    assert hours == [(0, "A", 3, 13.0, True), (14.5, "A", 1, 0.0, True), (15, "B", 1, 0.0, True),
                     (40, "B", 1, 0.0, True), (41, "A", 1, 0.0, False)]


def test_voyages_link_different_ports(spark):
    both = reports(spark, PATH).unionByName(reports(spark, [(0, "A"), (3, "B")], "112345678"))
    found = {(r.from_port, r.to_port): (r.n_voyages, r.n_vessels, round(r.mean_hours, 6)) for r in C.port_voyages(both, zones(spark)).collect()}
    assert found == {("A", "B"): (2, 2, 1.75), ("B", "A"): (1, 1, 1.0)}


def test_vessels_that_came_back(spark):
    first = reports(spark, [(0, "A")]).unionByName(reports(spark, [(0, "A")], "112345678"))
    found = C.port_year_change(first, reports(spark, [(0, "A"), (1, "B")]), zones(spark), (2024, 2025)).orderBy("port").collect()
    assert [tuple(r) for r in found] == [("A", "X", 2, 1, 1), ("B", "X", 0, 1, 0)]


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name + ".csv", text)
    return bytearray(out.getvalue())


def test_rejected_archives_and_lost_values(spark):
    # made-up archives, some of them broken on purpose
    line = '123456789,2024-03-01T00:00:00,1.5,2,fast,12.5f,,"A ""B"", C",,,7.5,1,,,,70,A'
    good = ",".join(CSV_HEADER) + "\n" + line + "\n" + line.replace("fast", "3").replace("2024-03-01", "2024-02-30") + "\n"
    files = {"good": zipped(a=good), "none": bytearray(b"no archive"), "two": zipped(a="x", b="y"), "empty": zipped(a=""), "bare": zipped()}
    archives = spark.createDataFrame(
        [(name, T0, len(content), content) for name, content in files.items()],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    causes = {r.path: r.cause for r in AR.rejected_archives(archives).collect()}
    assert causes == {"none": "not_zip", "two": "many_csv", "empty": "empty_csv", "bare": "no_csv"}

    landing = fresh_dir(spark, "landing")
    AR.land_members(archives, landing)
    fields = AR.read_landed(spark, landing)
    assert {r.vessel_name for r in fields.collect()} == {'A "B", C'}
    losses = {r.column_name: tuple(r)[1:] for r in AR.parse_losses(fields).collect()}
    assert losses["sog"] == (2, 1, 1, "fast") and losses["cog"] == (2, 2, 1, "12.5f")
    assert losses["base_date_time"] == (2, 1, 1, "2024-02-30T00:00:00") and losses["vessel_type"] == (2, 2, 1, "7.5")
    assert losses["lat"] == (2, 0, 0, None) and losses["heading"] == (0, 0, 0, None)
    typed = AR.unpack_archives(archives)
    for name, (filled, lost, _, _) in losses.items():
        assert typed.where(F.col(name).isNotNull()).count() == filled - lost
