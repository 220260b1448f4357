import datetime as dt

from pyspark.sql import functions as F

from wakeline.operators import anomaly as A
from wakeline.operators import profiling as P
from wakeline.operators import refine as R
from wakeline.schemas import PUBLISH_MARKS, RAW
from wakeline.session import fresh_dir
from wakeline.streaming import pipeline as PL
from test_rules import T0, B1, row

ZONES = "port_id int, port string, country string, cell string"


def test_first_batch_may_be_rejected_whole(spark):
    lake = PL.Lake(fresh_dir(spark, "lake"))
    refine = PL._refine_batch(lake)
    refine(spark.createDataFrame([row(mmsi="bad")], RAW), 0)
    assert PL.read_silver(spark, lake).count() == 0
    good = spark.createDataFrame([row(), row(ts=T0 + dt.timedelta(hours=1))], RAW)
    for batch in (1, 1, 2):  # a retry, and the same rows delivered again
        refine(good, batch)
    assert PL.read_silver(spark, lake).count() == 2


def test_publish_without_port_presence(spark):
    lake = PL.Lake(fresh_dir(spark, "lake"))
    silver = R.dedup_positions(spark.createDataFrame([row(), row(ts=T0 + dt.timedelta(hours=1), lat=10.1)], RAW))
    from wakeline.operators.spatial import port_zones

    ports = spark.createDataFrame([(1, "Far", "Away", -60.0, -170.0)], "port_id int, port string, country string, lat double, lon double")
    elsewhere = spark.createDataFrame([(T0.date(), B1, B1)], PUBLISH_MARKS)
    done = PL.publish_days(spark, silver, port_zones(ports), lake, T0.date(), elsewhere, only_here=True).collect()
    assert [(r.n_tracks, r.n_presence, r.n_traffic) for r in done] == [(1, 0, 2)]
    marks = PL.current_marks(spark, lake, "publish_marks", None)
    assert PL.read_product(spark, lake, "presence", marks).count() == 0
    assert PL.read_product(spark, lake, "tracks", marks).count() == 1


def test_nan_is_no_sentinel(spark):
    nan = float("nan")
    table = spark.createDataFrame([row(sog=nan, cog=nan, heading=nan), row(sog=61.0, cog=360.0, heading=511.0)], RAW)
    first, second = P.nullify_sentinels(table).select("sog", "cog", "heading").collect()
    assert all(x != x for x in first) and tuple(second) == (None, None, None)


def test_vessel_id_with_a_line_break_is_rejected(spark):
    marked = R.with_reject_reasons(spark.createDataFrame([row(mmsi="123456789\n")], RAW))
    assert marked.first().reasons == "bad_mmsi"


def test_every_tree_gets_its_whole_sample(spark):
    inputs = spark.range(2000).select(
        F.lit(T0.date()).alias("scored_day"), F.lit(T0.date()).alias("event_date"), F.lit(1.0).alias("mean_sog"), F.format_string("%09d", "id").alias("mmsi"), F.lit(True).alias("complete"),
        *((F.rand(i) * 10).alias(c) for i, c in enumerate(A.FEATURES)),
    )
    def roots(**options):
        model = A.fit_isolation_forests(inputs, n_trees=5, **options).withColumn("model_version", F.lit("m"))
        return A.forest_nodes(model).where("node = 0").collect()

    first = roots()
    assert [r["size"] for r in first] == [256] * 5
    assert {r.threshold for r in first}.isdisjoint(r.threshold for r in roots(seed=99))


def made_up_features(spark, vessels=60, days=4):
    """Vessel-days with ordinary speeds, made up for the test; vessel 0 races on the last day."""
    day = F.date_add(F.lit(T0.date()), (F.col("id") % days).cast("int"))
    fast = (F.col("id") == days - 1)
    return spark.range(vessels * days).select(
        day.alias("event_date"), F.format_string("%09d", F.floor(F.col("id") / days)).alias("mmsi"),
        F.lit(9).cast("bigint").alias("n_positions"),
        F.when(fast, 55.0).otherwise(8 + F.rand(1)).alias("mean_sog"),
        F.when(fast, 5.0).otherwise(8 + F.rand(2)).alias("leg_speed"),
        F.when(fast, 50.0).otherwise(F.rand(3)).alias("speed_gap"), F.lit(True).alias("eligible"),
    )


def test_samples_of_many_days_equal_those_of_each_day(spark):
    features = made_up_features(spark)
    days = [T0.date() + dt.timedelta(days=n) for n in (1, 3, 20)]
    together = A.training_samples(features, spark.createDataFrame([(d,) for d in days], "scored_day date"), cap=70)
    prints = {r.scored_day: (r.n_rows, r.fingerprint) for r in A.sample_fingerprints(together).collect()}
    for day in days[:2]:
        alone = A.sample_fingerprint(A.training_sample(features, day, cap=70), day).first()
        assert prints[day] == (alone.n_rows, alone.fingerprint)
    assert set(prints) == set(days[:2])


def test_stored_models_are_reused_and_find_the_racing_vessel(spark):
    lake = PL.Lake(fresh_dir(spark, "lake"))
    features = made_up_features(spark)
    last, before = T0.date() + dt.timedelta(days=3), T0.date() + dt.timedelta(days=2)
    days = [spark.createDataFrame([(d,)], "scored_day date") for d in (last, before)]
    models = PL.models_for(spark, features, days[0], lake, "a")
    scores = {r.mmsi: r for r in A.score_vessel_days(features, days[0], models).collect()}
    assert len(scores) == 60 and all(r.status == "evaluated" for r in scores.values())
    assert scores["000000000"].is_anomaly and max(scores.values(), key=lambda r: r.score).mmsi == "000000000"
    PL.models_for(spark, features, days[0], lake, "b")
    assert spark.read.parquet(lake.path("models")).count() == 1
    PL.models_for(spark, features, days[1], lake, "c")
    assert spark.read.parquet(lake.path("models")).count() == 2
    assert PL.current_model(spark, lake).first().scored_day == last  # the earlier day came later and changed nothing


def test_a_later_day_makes_a_stored_model_current(spark):
    lake = PL.Lake(fresh_dir(spark, "lake"))
    day = lambda n: T0.date() + dt.timedelta(days=n)
    used = lambda n, model: spark.createDataFrame([(day(n), model)], "scored_day date, model_version string")
    for n, model, now in ((5, "old", "old"), (7, "new", "new"), (6, "backfill", "new"), (8, "old", "old")):
        PL.advance_current_model(spark, used(n, model), lake)
        assert PL.current_model(spark, lake).first().model_version == now
