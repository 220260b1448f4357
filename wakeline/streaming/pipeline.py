"""Incremental daily pipeline: landing -> raw (bronze) -> validated (silver) -> daily products.

Safe retries on plain Parquet:

* raw: a file-source stream into the Parquet sink; the sink's commit log
  makes each landing file land exactly once across stops and restarts;
* validated: ``foreachBatch`` overwrites only the ``batch_id=N`` folders of
  its own batch, so a retried batch replaces its own output; keys already
  delivered by an earlier batch are removed with an anti-join restricted to
  the batch's days (partition pruning);
* daily products: each publication writes the rebuilt days under a new
  ``run=R`` folder; a day's mark (written last, as a new version of the small
  marks table) points at the run that holds its current rows. A rebuilt day
  therefore replaces earlier rows even when it becomes empty, and a crash
  before the mark leaves the previous publication visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.operators import anomaly as A
from wakeline.operators import incremental as I
from wakeline.operators import refine as R
from wakeline.operators import spatial as S
from wakeline.operators import tracks as TR
from wakeline.schemas import (
    ANOMALIES, BATCH_BALANCE, PRESENCE, PUBLISH_MARKS, QUARANTINE, RAW, RAW_COLUMNS, SCORE_MARKS, SILVER, SILVER_COLUMNS, TRACKS, TRAFFIC,
)
from wakeline.session import ship_package, written
from wakeline.sources import files

SILVER_TABLE = T.StructType([*SILVER.fields, T.StructField("batch_id", T.IntegerType())])


# Late batches of up to so many keys are sent to the tasks that read the keys already known (about 50 MB).
SMALL_BATCH = 1_000_000


@dataclass(frozen=True)
class Lake:
    """Folders of one deployment; every table and checkpoint lives under ``root``.

    ``registry`` holds the trained models and may be shared by several lakes. ``watch`` is called with a table's
    name after each write, say to report progress; if it raises, the job stops there. ``made`` lists the
    folders that this object's jobs have written, the only ones that ``remove_superseded`` may remove.
    """

    root: str
    registry: str | None = None
    watch: Callable[[str], None] | None = field(default=None, compare=False)
    made: set[str] = field(default_factory=set, compare=False)

    def path(self, name: str) -> str:
        if name == "models" and self.registry:
            return self.registry
        return f"{self.root}/{name}"

    def wrote(self, name: str, folder: str | None = None) -> None:
        if folder:
            self.made.add(folder)
        if self.watch:
            self.watch(name)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A lake table, or None before its first write. Tables that may hold no file yet need a schema."""
    if not files.exists(spark, path):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_days(rows: DataFrame, path: str) -> None:
    """Write a folder for each ``event_date``, with a few files of even size instead of one from every task."""
    rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


# --------------------------------------------------------------------------- raw


def ingest_landing(spark: SparkSession, landing: str, lake: Lake) -> int:
    """Append every new Parquet landing file to the raw table exactly once, then stop; returns the rows added.

    Files already listed in the checkpoint are skipped; a file whose content repeats under a new name is read again.
    """
    return ingest_stream(spark, spark.readStream.schema(RAW).parquet(landing), lake)


def ingest_stream(spark: SparkSession, reports: DataFrame, lake: Lake) -> int:
    """Append what a stream of reports holds by now to the raw table, and log the rows before and after.

    The stream counts its rows as it writes them. The raw table itself is counted only after a run that broke off
    without a log entry, or one with more batches than Spark remembers.
    """
    begun = files.read_current(spark, lake.path("raw_run_begun"))
    log = _read_or_none(spark, lake.path("raw_run_log"))
    last = None if log is None else log.orderBy(F.col("run_at").desc()).first()
    if begun is None:
        before = 0
    elif last and last["run"] == begun.first()["run"]:
        before = last["rows_after"]
    else:
        before = _raw_count(spark, lake)
    run = uuid.uuid4().hex[:12]
    lake.wrote("raw_run_begun", files.replace_table(spark.createDataFrame([(run,)], "run string"), lake.path("raw_run_begun")))
    query = (
        reports.select(*RAW_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", lake.path("_checkpoints/raw"))
        .trigger(availableNow=True)
        .start(lake.path("raw"))
    )
    query.awaitTermination()
    lake.wrote("bronze")
    batches = query.recentProgress
    forgotten = len(batches) >= int(spark.conf.get("spark.sql.streaming.numRecentProgressUpdates", "100"))
    added = _raw_count(spark, lake) - before if forgotten else sum(p["numInputRows"] for p in batches)
    log = spark.createDataFrame([(run, before, before + added, added)], "run string, rows_before bigint, rows_after bigint, rows_added bigint")
    log.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(lake.path("raw_run_log"))
    lake.wrote("raw_run_log")
    return added


def _raw_count(spark: SparkSession, lake: Lake) -> int:
    raw = _read_or_none(spark, lake.path("raw"), RAW)
    return 0 if raw is None else raw.count()


def read_raw(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(RAW).parquet(lake.path("raw")).select(*RAW_COLUMNS)


# --------------------------------------------------------------------------- validated


def new_keys(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Those of the (cached) candidates whose key isn't known yet.

    A small batch goes to where the known keys are read, and only the keys found there are shuffled. A large one
    meets them in an ordinary join.
    """
    if candidates.count() <= SMALL_BATCH:
        known = known.join(F.broadcast(candidates.select(*R.KEY)), R.KEY, "left_semi")
    return candidates.join(known, R.KEY, "left_anti")


def _refine_batch(lake: Lake):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = [R.with_reject_reasons(batch).persist()]
        marked = cached[0]
        try:
            R.quarantine_rows(marked).write.mode("overwrite").parquet(
                lake.path(f"quarantine/batch_id={batch_id}")
            )
            lake.wrote("quarantine")
            candidates = R.first_valid_copies(R.valid_rows(marked)).persist()
            cached.append(candidates)
            days = [r[0] for r in candidates.select("event_date").distinct().collect()]
            earlier = _read_or_none(spark, lake.path("silver"), SILVER_TABLE)
            fresh = candidates
            if earlier is not None and days:
                known = earlier.where((F.col("batch_id") < batch_id) & F.col("event_date").isin(days))
                fresh = new_keys(candidates, known.select(*R.KEY)).persist()
                cached.append(fresh)
            write_days(fresh, lake.path(f"silver/batch_id={batch_id}"))
            lake.wrote("silver")
            inserted = fresh.groupBy("batch_at").agg(F.count(F.lit(1)).alias("new_keys"))
            balance = R.batch_balance(marked).join(inserted, "batch_at", "left").select(
                "batch_at", "rows_in", "rows_valid", "rows_quarantined",
                F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("rows_inserted"),
            )
            balance.write.mode("overwrite").parquet(lake.path(f"batch_balance/batch_id={batch_id}"))
            lake.wrote("batch_balance")
        finally:
            for table in cached:
                table.unpersist()

    return run


def refine_raw(spark: SparkSession, lake: Lake) -> tuple[int, int]:
    """Validate new raw rows micro-batch by micro-batch; returns the rows quarantined and the keys inserted."""
    before = set(files.folders(spark, lake.path("batch_balance")))
    stream = spark.readStream.schema(RAW).parquet(lake.path("raw"))
    query = (
        stream.writeStream.foreachBatch(_refine_batch(lake))
        .option("checkpointLocation", lake.path("_checkpoints/silver"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    new = [lake.path(f"batch_balance/{x}") for x in files.folders(spark, lake.path("batch_balance")) if x not in before]
    if not new:
        return 0, 0
    found = spark.read.schema(BATCH_BALANCE).parquet(*new).agg(F.sum("rows_quarantined").alias("bad"), F.sum("rows_inserted").alias("new")).first()
    return found["bad"] or 0, found["new"] or 0


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    silver = _read_or_none(spark, lake.path("silver"), SILVER_TABLE)
    if silver is None:
        return spark.createDataFrame([], SILVER)
    return silver.select(*SILVER_COLUMNS)


# --------------------------------------------------------------------------- daily products

PRODUCTS = {"tracks": TRACKS, "presence": PRESENCE, "traffic": TRAFFIC}


def current_marks(spark: SparkSession, lake: Lake, name: str, initial: DataFrame | None) -> DataFrame | None:
    """A marks table as last written, or the given initial state when none was."""
    marks = files.read_current(spark, lake.path(name))
    return initial if marks is None else marks


def _write_marks(marks: DataFrame, lake: Lake, name: str) -> None:
    lake.wrote(name, files.replace_table(marks, lake.path(name)))


def read_product(spark: SparkSession, lake: Lake, product: str, marks: DataFrame) -> DataFrame | None:
    """Current rows of a product: for each day, the run its mark points at (marks are one row per day)."""
    schema = {**PRODUCTS, "anomalies": ANOMALIES}[product]
    data = _read_or_none(spark, lake.path(product), T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    if data is None or "run" not in marks.columns:
        return None
    return data.join(marks.select("event_date", "run"), ["event_date", "run"], "left_semi")


def _own(marks: DataFrame) -> DataFrame:
    """Marks of days whose products this lake holds."""
    return marks.where("run is not null") if "run" in marks.columns else marks.limit(0)


def publish_days(
    spark: SparkSession,
    silver: DataFrame,
    zones: DataFrame,
    lake: Lake,
    cutoff: str | dt.date,
    initial_marks: DataFrame,
    only_here: bool = False,
) -> DataFrame:
    """Rebuild tracks, presence and traffic for every stale day up to the cutoff.

    With ``only_here``, days that were published elsewhere but have no rows in
    this lake are rebuilt too, so that its products are complete.

    Returns one row per rebuilt day with the rows written per product. The
    marks move only after all three products are written; if the cutoff day
    has no validated rows the earlier days are published and the run fails.
    """
    marks = current_marks(spark, lake, "publish_marks", initial_marks)
    known = _own(marks) if only_here else marks
    stale = I.stale_days(silver, known, cutoff).collect()
    run = uuid.uuid4().hex[:12]
    days = [r["event_date"] for r in stale]
    summary = spark.createDataFrame(stale, "event_date date, batch_at timestamp") if stale else None
    if days:
        chosen = silver.where(F.col("event_date").isin(days))
        built = {
            "tracks": TR.daily_tracks(chosen),
            "presence": S.port_presence(chosen, zones),
            "traffic": S.cell_hour_traffic(chosen),
        }
        for name in PRODUCTS:
            write_days(built[name], lake.path(f"{name}/run={run}"))
            lake.wrote(name, lake.path(f"{name}/run={run}"))
            written = spark.read.schema(PRODUCTS[name]).parquet(lake.path(f"{name}/run={run}"))
            counts = written.groupBy("event_date").agg(F.count(F.lit(1)).alias(f"n_{name}"))
            summary = summary.join(counts, "event_date", "left")
        now = F.current_timestamp()
        new = spark.createDataFrame(stale, "event_date date, last_batch_at timestamp").select(
            "event_date", "last_batch_at", now.alias("published_at"), F.lit(run).alias("run")
        )
        base = marks if "run" in marks.columns else marks.withColumn("run", F.lit(None).cast("string"))
        _write_marks(I.upsert_marks(base.select(*new.columns), new), lake, "publish_marks")
    cut = dt.date.fromisoformat(str(cutoff))
    if cut not in days:
        raise RuntimeError(f"no validated rows for the cutoff day {cut}")
    return summary.select(
        "event_date", "batch_at",
        *[F.coalesce(F.col(f"n_{p}"), F.lit(0)).cast("bigint").alias(f"n_{p}") for p in PRODUCTS],
    )


def models_for(spark: SparkSession, features: DataFrame, days: DataFrame, lake: Lake, run: str) -> DataFrame:
    """The model of every scored day with enough history; only samples never seen before are trained on.

    The registry holds one row per sample fingerprint. Its ``cutoff`` is the first day scored with the
    model. ``trained`` tells whether this call added it. The current model moves on with the latest of the days.
    """
    samples = written(A.training_samples(features, days), "samples")
    prints = written(A.sample_fingerprints(samples).where(F.col("n_rows") >= A.MIN_TRAINING_ROWS), "fingerprints")
    stored = _read_or_none(spark, lake.path("models"))
    new = prints if stored is None else prints.join(stored.select("fingerprint"), "fingerprint", "left_anti")
    if stored is None or not new.isEmpty():
        A.fitted_models(samples, new).write.mode("overwrite").parquet(lake.path("models") + f"/run={run}")
        lake.wrote("models")
    models = spark.read.parquet(lake.path("models")).withColumn("trained", F.col("run") == run).drop("run", "n_rows")
    used = prints.select("scored_day", "fingerprint").join(models, "fingerprint")
    advance_current_model(spark, used, lake)
    return used


def advance_current_model(spark: SparkSession, used: DataFrame, lake: Lake) -> None:
    """Make the model of the latest scored day current, unless a later day's model already is."""
    latest = used.select("scored_day", "model_version").orderBy(F.col("scored_day").desc()).first()
    now = current_model(spark, lake)
    if latest and (now is None or latest["scored_day"] >= now.first()["scored_day"]):
        chosen = spark.createDataFrame([latest], "scored_day date, model_version string")
        files.replace_table(chosen, lake.path("models") + "-current")


def current_model(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """``scored_day`` and ``model_version`` of the model in use; scoring an older day never replaces it."""
    return files.read_current(spark, lake.path("models") + "-current")


def rescore_days(
    spark: SparkSession,
    silver: DataFrame,
    tracks: DataFrame,
    lake: Lake,
    cutoff: str | dt.date,
    initial_marks: DataFrame,
    only_here: bool = False,
) -> list[dt.date]:
    """Score every day whose 15-day window revision changed, all in one plan; then move the marks.

    A late row for day e changes the revisions of e .. e + 14, so exactly
    those days are reopened. Each day has its own model, trained on the tracks
    of its previous fourteen days. ``only_here`` is that of ``publish_days``.
    Fails if the cutoff day has no score mark after the run.
    """
    ship_package(spark)
    marks = current_marks(spark, lake, "score_marks", initial_marks)
    known = _own(marks) if only_here else marks
    pending = I.pending_score_days(I.window_revisions(silver, cutoff), known).orderBy("event_date").collect()
    if pending:
        run = uuid.uuid4().hex[:12]
        new = spark.createDataFrame(pending, "event_date date, revision string")
        days = new.select(F.col("event_date").alias("scored_day"))
        features = written(TR.speed_features(tracks), "features")
        scores = A.score_vessel_days(features, days, models_for(spark, features, days, lake, run))
        write_days(scores, lake.path(f"anomalies/run={run}"))
        lake.wrote("anomalies", lake.path(f"anomalies/run={run}"))
        new = new.select(
            "event_date", "revision", F.current_timestamp().alias("published_at"), F.lit(run).alias("run")
        )
        base = marks if "run" in marks.columns else marks.withColumn("run", F.lit(None).cast("string"))
        _write_marks(I.upsert_marks(base.select(*new.columns), new), lake, "score_marks")
    after = current_marks(spark, lake, "score_marks", initial_marks)
    cut = dt.date.fromisoformat(str(cutoff))
    if after.where(F.col("event_date") == F.lit(cut)).isEmpty():
        raise RuntimeError(f"the day {cut} has no score mark")
    return [r["event_date"] for r in pending]


def run_day(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    lake: Lake,
    day: str | dt.date,
    publish_marks: DataFrame | None = None,
    score_marks: DataFrame | None = None,
) -> dict[str, int]:
    """The daily job on a new or existing lake: ingest, refine, publish, rescore.

    Run it once at a time. A rerun for the same day resumes a run that
    stopped midway, as every step only takes up what has no record yet. The
    marks given are those of an earlier deployment; the lake's own replace
    them after its first run. Returns what the run changed.
    """
    added = ingest_landing(spark, landing, lake)
    quarantined, inserted = refine_raw(spark, lake)
    silver = read_silver(spark, lake)
    if publish_marks is None:
        publish_marks = spark.createDataFrame([], PUBLISH_MARKS)
    if score_marks is None:
        score_marks = spark.createDataFrame([], SCORE_MARKS)
    published = publish_days(spark, silver, zones, lake, day, publish_marks, only_here=True).count()
    tracks = read_product(spark, lake, "tracks", current_marks(spark, lake, "publish_marks", None))
    scored = rescore_days(spark, silver, tracks, lake, day, score_marks, only_here=True)
    return {
        "n_raw": added, "n_quarantined": quarantined, "n_silver": inserted,
        "days_published": published, "days_scored": len(scored),
    }


def read_lake(spark: SparkSession, lake: Lake, day: str | dt.date) -> dict[str, DataFrame]:
    """Every table of the lake as readers see it; the daily products up to ``day``."""
    tables = {}
    for name, (folder, schema) in {"bronze": ("raw", RAW), "quarantine": ("quarantine", QUARANTINE), "silver": ("silver", SILVER)}.items():
        found = _read_or_none(spark, lake.path(folder), schema)
        tables[name] = spark.createDataFrame([], schema) if found is None else found
    published = current_marks(spark, lake, "publish_marks", None)
    scored = current_marks(spark, lake, "score_marks", None)
    for name, marks in [*((p, published) for p in PRODUCTS), ("anomalies", scored)]:
        rows = None if marks is None else read_product(spark, lake, name, marks)
        if rows is None:
            rows = spark.createDataFrame([], {**PRODUCTS, "anomalies": ANOMALIES}[name])
        tables[name] = rows.drop("run").where(F.col("event_date") <= F.lit(day).cast("date"))
    return tables


def table_sizes(spark: SparkSession, lake: Lake, day: str | dt.date) -> dict[str, int]:
    """Rows of every table of the lake; of the daily products, those up to ``day``."""
    return {name: table.count() for name, table in read_lake(spark, lake, day).items()}


# --------------------------------------------------------------------------- superseded copies


def superseded(spark: SparkSession, lake: Lake, grace: dt.timedelta) -> list[str]:
    """Folders that no mark has relied on for the grace period: rebuilt days, runs that broke off, old marks.

    Readers that began before a day was rebuilt still read its old copy. So whatever was current
    within the grace period is kept. No job may be running on the lake meanwhile.
    """
    since = f"version={dt.datetime.now(dt.timezone.utc) - grace:%Y%m%d%H%M%S%f}"
    found = []
    for name, products in (("publish_marks", [*PRODUCTS]), ("score_marks", ["anomalies"])):
        marks = files.versions(spark, lake.path(name))
        # A version was current until the next one came.
        old = [v for v, after in zip(marks, marks[1:]) if after < since]
        found += [lake.path(f"{name}/{v}") for v in old]
        kept = [spark.read.parquet(lake.path(f"{name}/{v}")) for v in marks if v not in old]
        used = {(r["run"], f"event_date={r['event_date']}") for m in kept if "run" in m.columns for r in m.select("run", "event_date").where("run is not null").collect()}
        runs = {run for run, _ in used}
        for product in products:
            for folder in files.folders(spark, lake.path(product)):
                run, path = folder.removeprefix("run="), lake.path(f"{product}/{folder}")
                if run not in runs:
                    found.append(path)
                else:
                    found += [f"{path}/{day}" for day in files.folders(spark, path) if day.startswith("event_date=") and (run, day) not in used]
    return found


def remove_superseded(spark: SparkSession, lake: Lake, grace: dt.timedelta = dt.timedelta(days=1)) -> list[str]:
    """Remove superseded copies that this ``lake`` object's own jobs wrote; returns those that others left, for an operator to judge."""
    left = []
    for folder in superseded(spark, lake, grace):
        whole = folder.split("/event_date=")[0]
        if whole not in lake.made:
            left.append(folder)
        else:
            files.remove_folder(spark, folder)
    return left
