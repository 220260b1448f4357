import numpy as np

from wakeline.functions import h3grid as H


def test_public_reference_cells():
    # published example points of the H3 documentation
    ids = H.latlng_to_cell(np.array([37.7752702151959, 37.3615593]), np.array([-122.418307270836, -122.0553238]), 9)
    assert format(ids[0], "x") == "8928308280fffff"
    ids7 = H.latlng_to_cell(np.array([37.3615593]), np.array([-122.0553238]), 7)
    assert format(ids7[0], "x") == "87283472bffffff"


def test_invalid_points_have_no_cell():
    ids = H.latlng_to_cell(np.array([91.0, np.nan, 10.0]), np.array([0.0, 0.0, -181.0]), 8)
    assert list(ids) == [-1, -1, -1]


def test_centre_maps_back_to_its_cell():
    rng = np.random.default_rng(7)
    lat = rng.uniform(-85, 85, 5000)
    lng = rng.uniform(-180, 180, 5000)
    for res in (7, 8):
        ids = H.latlng_to_cell(lat, lng, res)
        c_lat, c_lng, _ = H.cell_center_of_point(lat, lng, res)
        assert (H.latlng_to_cell(c_lat, c_lng, res) == ids).mean() > 0.999


def test_ring_has_seven_cells_and_six_at_a_pentagon():
    ring = H.ring_cells_of_point(np.array([37.7752702151959, 64.7]), np.array([-122.418307270836, 10.5362]), 7)
    assert len(set(ring[0])) == 7
    assert len(set(ring[1])) == 6


def test_spark_column_matches_numpy(spark):
    pts = [(37.7752702151959, -122.418307270836), (0.0, 0.0), (None, 1.0), (-53.1, 168.2)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.cell for r in H.with_cell(df, "lat", "lon", 8, "cell").collect()]
    exp = H.latlng_to_cell(np.array([37.7752702151959, 0.0, -53.1]), np.array([-122.418307270836, 0.0, 168.2]), 8)
    assert got[0] == format(exp[0], "x") and got[1] == format(exp[1], "x") and got[3] == format(exp[2], "x")
    assert got[2] is None
