"""Speed-anomaly detection: training sample, baseline rule, fingerprint, isolation forest.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008):
120 trees, each grown on psi = min(256, n) training rows to depth
ceil(log2 psi); a row's score is 2 ** (-mean path length / c(psi)). The
published score is that value minus its 98.5th percentile on the training
sample (contamination 0.015), so ``score > 0`` marks about 1.5 % of the
training rows and higher means rarer.

All days to be scored go through one plan. Each tree is grown by a task's group of
its own, from the rows picked for it. Scoring pairs slices of a day's rows, of a fixed
size at most, with that day's model.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.operators.incremental import RECIPE
from wakeline.operators.tracks import with_model_inputs
from wakeline.schemas import ANOMALIES
from wakeline.session import written

TRAIN_DAYS = 14
SAMPLE_CAP = 30_000
MIN_TRAINING_ROWS = 100
N_TREES = 120
MAX_SUBSAMPLE = 256
CONTAMINATION = 0.015
SEED = 42
FEATURES = ["x_sog", "x_leg", "x_gap"]

STATUS_EVALUATED = "evaluated"
STATUS_SHORT = "insufficient_track"
STATUS_NO_HISTORY = "no_history"


def _day(day: str | dt.date):
    return F.lit(day).cast("date")


def training_candidates(features: DataFrame, day: str | dt.date) -> DataFrame:
    """Eligible vessel-days of the 14 days before the scored day (never the day itself)."""
    d = _day(day)
    return features.where(
        F.col("eligible")
        & (F.col("event_date") >= F.date_sub(d, TRAIN_DAYS))
        & (F.col("event_date") <= F.date_sub(d, 1))
    )


def sample_order_key():
    return F.sha2(
        F.concat(F.date_format("event_date", "yyyy-MM-dd"), F.lit("|"), F.col("mmsi")), 256
    )


def training_sample(features: DataFrame, day: str | dt.date, cap: int = SAMPLE_CAP) -> DataFrame:
    """At most ``cap`` candidates, the first by (sha256 of 'day|mmsi', day, mmsi).

    The ordered limit runs as a distributed top-k (each task keeps ``cap``
    rows), so the result does not depend on input order or partitioning.
    """
    cands = training_candidates(features, day)
    return (
        cands.orderBy(sample_order_key(), "event_date", "mmsi")
        .limit(cap)
        .select("event_date", "mmsi", "mean_sog", "leg_speed", "speed_gap")
    )


def training_samples(features: DataFrame, days: DataFrame, cap: int = SAMPLE_CAP) -> DataFrame:
    """The training sample of every day in ``days.scored_day``, as ``training_sample`` picks it.

    Order keys are hashes, so their first two digits cut a day's candidates
    into 256 even slices. Counting the slices tells how many rows each may
    still contribute, and no task has to order a whole day's candidates.
    """
    reach = F.sequence(F.date_add("event_date", 1), F.date_add("event_date", TRAIN_DAYS))
    candidates = (
        features.where("eligible")
        .select("event_date", "mmsi", "mean_sog", "leg_speed", "speed_gap",
                sample_order_key().alias("_key"), F.explode(reach).alias("scored_day"))
        .join(days.select("scored_day"), "scored_day")
        .withColumn("_slice", F.substring("_key", 1, 2))
    )
    so_far = F.sum("_n").over(Window.partitionBy("scored_day").orderBy("_slice"))
    room = (
        candidates.groupBy("scored_day", "_slice").agg(F.count(F.lit(1)).alias("_n"))
        .select("scored_day", "_slice", (F.lit(cap) - so_far + F.col("_n")).alias("_room"))
        .where("_room > 0")
    )
    order = Window.partitionBy("scored_day", "_slice").orderBy("_key", "event_date", "mmsi")
    return (
        candidates.join(room, ["scored_day", "_slice"])
        .withColumn("_at", F.row_number().over(order)).where("_at <= _room")
        .select("scored_day", "event_date", "mmsi", "mean_sog", "leg_speed", "speed_gap")
    )


def speed_baseline(sample: DataFrame, day: str | dt.date) -> DataFrame:
    """Exact p99 (linear interpolation) of mean SOG in the sample; null below 100 rows."""
    agg = sample.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile(F.col("mean_sog"), F.lit(0.99)).alias("_p"),
    )
    return agg.select(
        _day(day).alias("event_date"),
        "n_rows",
        F.when(F.col("n_rows") >= MIN_TRAINING_ROWS, F.col("_p")).alias("p99"),
    )


@F.pandas_udf(T.StringType())
def fixed6(v: pd.Series) -> pd.Series:
    """Fixed point with six decimals, correctly rounded from the binary value."""
    return v.map(lambda x: None if pd.isna(x) else "%.6f" % x)


def _fingerprinted(grouped, recipe: str) -> DataFrame:
    """Row count and SHA-256 of the recipe line and the key-sorted sample lines."""
    line = F.concat_ws(
        ",", F.date_format("event_date", "yyyy-MM-dd"), F.col("mmsi"),
        fixed6(F.col("mean_sog")), fixed6(F.col("leg_speed")), fixed6(F.col("speed_gap")),
    )
    lines = F.sort_array(F.collect_list(F.struct("event_date", "mmsi", "line")))
    text = F.concat(F.lit(recipe + "\n"), F.array_join(F.transform(lines, lambda r: r["line"]), "\n"))
    return grouped(line).agg(F.count(F.lit(1)).alias("n_rows"), F.sha2(text, 256).alias("fingerprint"))


def sample_fingerprint(sample: DataFrame, day: str | dt.date, recipe: str = RECIPE) -> DataFrame:
    """Content hash of one day's sample at six decimals; an empty sample has one too.

    The sample is bounded by the recipe's cap, so gathering its lines into
    one ordered list is bounded too.
    """
    found = _fingerprinted(lambda line: sample.withColumn("line", line).groupBy(), recipe)
    return found.select(_day(day).alias("event_date"), "n_rows", "fingerprint")


def sample_fingerprints(samples: DataFrame, recipe: str = RECIPE) -> DataFrame:
    """The same hash for every ``scored_day`` that has a sample."""
    return _fingerprinted(lambda line: samples.withColumn("line", line).groupBy("scored_day"), recipe)


# --------------------------------------------------------------------------- forest


def average_path(n: float) -> float:
    """c(n): average unsuccessful-search path length of a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649) - 2.0 * (n - 1.0) / n


NODE_FIELDS = {"tree": "int", "node": "int", "feature": "int", "threshold": "double", "left": "int", "right": "int", "size": "bigint"}
MODEL_COLUMNS = ["model_version", "fingerprint", "cutoff", "n_rows", "psi", "offset", "p99", *NODE_FIELDS]
TREE = "scored_day date, psi int, tree int, " + ", ".join(f"`{n}` array<{t}>" for n, t in NODE_FIELDS.items() if n != "tree")
# Rows of a day that are scored together, with one copy of the day's model (under 2 MB).
SLICE_ROWS = 20_000


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, feature, threshold, left, right, size) rows."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= max_depth or idx.size <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node_id
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        nodes[node_id][1] = f
        nodes[node_id][2] = thr
        nodes[node_id][3] = build(idx[go_left], depth + 1)
        nodes[node_id][4] = build(idx[~go_left], depth + 1)
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def isolation_scores(x: np.ndarray, nodes: pd.DataFrame, psi: int) -> np.ndarray:
    """Isolation score in (0, 1] of each row of ``x``; NaN where an input is missing."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    trees = 0
    for _, tree in nodes.groupby("tree"):
        feature, threshold, left, right = (tree[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
        rest = np.array([average_path(n) for n in tree["size"]])
        at = np.zeros(len(x), dtype=np.int64)
        inner = rows[feature[at] >= 0]
        while inner.size:
            here = at[inner]
            at[inner] = np.where(x[inner, feature[here]] < threshold[here], left[here], right[here])
            total[inner] += 1
            inner = inner[feature[at[inner]] >= 0]
        total += rest[at]
        trees += 1
    longest = average_path(psi)
    score = np.power(2.0, -(total / trees) / longest) if longest > 0 else np.full(len(x), 0.5)
    return np.where(np.isnan(x).any(axis=1), np.nan, score)


def picked_rows(complete: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """The rows that each tree is grown on: ``psi`` = min(256, n) different ones of its day, with their ``tree``.

    A day's sample is capped by the recipe, so numbering its rows takes one bounded window.
    """
    numbered = complete.withColumn("_at", F.row_number().over(Window.partitionBy("scored_day").orderBy("event_date", "mmsi")) - 1)

    @F.pandas_udf("array<int>")
    def pick(n: pd.Series, tree: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, t]).choice(k, min(MAX_SUBSAMPLE, k), replace=False) for k, t in zip(n, tree)])

    trees = numbered.groupBy("scored_day").agg(F.count(F.lit(1)).alias("_n")).select(
        "scored_day", "_n", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    )
    return trees.select("scored_day", "tree", F.explode(pick("_n", "tree")).alias("_at")).join(numbered, ["scored_day", "_at"])


def fit_isolation_forests(inputs: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """One forest per ``scored_day``, grown on that day's complete model inputs.

    Trees grow apart from each other, grouped by (day, tree); the same seed gives the same nodes however the
    work is divided. ``offset`` is the 98.5th percentile of the training scores and ``p99`` the plain speed rule.
    """

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["event_date", "mmsi"])
        tree, psi = int(rows["tree"].iloc[0]), len(rows)
        nodes = _grow_tree(rows[FEATURES].to_numpy(dtype=float), np.random.default_rng([seed, tree, 1]), math.ceil(math.log2(max(psi, 2))))
        columns = dict(zip(["node", "feature", "threshold", "left", "right", "size"], zip(*nodes)))
        return pd.DataFrame([{"scored_day": rows["scored_day"].iloc[0], "psi": psi, "tree": tree, **columns}])

    complete = written(inputs.where("complete").select("scored_day", "event_date", "mmsi", "mean_sog", *FEATURES), "training-inputs")
    # The rows are few but each tree takes a while, so they are dealt to all cores whatever their size.
    cores = inputs.sparkSession.sparkContext.defaultParallelism
    picked = picked_rows(complete, n_trees, seed).repartition(2 * cores, "scored_day", "tree")
    trees = picked.groupBy("scored_day", "tree").applyInPandas(grow, TREE)
    each = F.sort_array(F.collect_list(F.struct("tree", *[c for c in NODE_FIELDS if c != "tree"])))
    joined = lambda c: F.flatten(F.transform("trees", lambda t: F.array_repeat(t[c], F.size(t["node"])) if c == "tree" else t[c]))
    forests = trees.groupBy("scored_day").agg(F.first("psi").alias("psi"), each.alias("trees")).select(
        "scored_day", "psi", *[joined(c).alias(c) for c in NODE_FIELDS]
    )
    forests = written(forests, "forests")
    trained = isolation_scored(complete, "scored_day", forests.withColumn("model_version", F.lit("")))
    limits = trained.groupBy("scored_day").agg(
        F.percentile("score", F.lit(1 - CONTAMINATION)).alias("offset"), F.percentile("mean_sog", F.lit(0.99)).alias("p99")
    )
    return forests.join(limits, "scored_day")


def isolation_scored(rows: DataFrame, day: str, models: DataFrame) -> DataFrame:
    """``rows`` with the ``score`` that the model of their ``day`` gives them, and its ``model_version``; null without a model.

    A day is cut into as many slices as its rows need, so that no group outgrows a task's memory.
    """
    sizes = rows.groupBy(day).agg((F.floor(F.count(F.lit(1)) / SLICE_ROWS) + 1).alias("_slices"))
    sliced = rows.join(sizes, day).withColumn("_slice", F.pmod(F.xxhash64("event_date", "mmsi"), "_slices")).drop("_slices")
    copies = models.join(sizes.withColumnRenamed(day, "scored_day"), "scored_day").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slices") - 1))
    )
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("model_version", T.StringType())])
    names = schema.fieldNames()

    def score(part: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(score=np.nan, model_version=None)
        if len(model) and len(part):
            m = model.iloc[0]
            nodes = pd.DataFrame({c: m[c] for c in NODE_FIELDS})
            part["score"] = isolation_scores(part[FEATURES].to_numpy(dtype=float), nodes, m["psi"])
            part["model_version"] = m["model_version"]
        return part[names]

    return sliced.groupBy(day, "_slice").cogroup(copies.groupBy("scored_day", "_slice")).applyInPandas(score, schema)


def fitted_models(samples: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """A registry row per fingerprint with enough rows, trained on the first day that has it."""
    first = fingerprints.where(F.col("n_rows") >= MIN_TRAINING_ROWS).groupBy("fingerprint").agg(
        F.min("scored_day").alias("scored_day"), F.first("n_rows").alias("n_rows")
    )
    chosen = samples.join(first.select("scored_day"), "scored_day", "left_semi")
    return (
        fit_isolation_forests(with_model_inputs(chosen)).join(first, "scored_day")
        .withColumn("model_version", F.concat(F.lit("if-"), F.substring("fingerprint", 1, 16)))
        .withColumnRenamed("scored_day", "cutoff").select(*MODEL_COLUMNS)
    )


def forest_nodes(models: DataFrame) -> DataFrame:
    """One row per node of each model."""
    return models.select("model_version", F.inline(F.arrays_zip(*[F.col(c) for c in NODE_FIELDS])))


def score_vessel_days(features: DataFrame, days: DataFrame, models: DataFrame) -> DataFrame:
    """Scores, status and alerts for all vessel-days of ``days.scored_day``.

    ``models`` holds a ``scored_day`` with the model to use; days without one
    have no history. A score is the isolation score minus the model's offset.
    """
    today = with_model_inputs(
        features.join(days.select(F.col("scored_day").alias("event_date")), "event_date", "left_semi")
    ).select("event_date", "mmsi", "n_positions", "mean_sog", "leg_speed", "speed_gap", *FEATURES)
    offsets = models.select(F.col("scored_day").alias("event_date"), "offset")
    scored = isolation_scored(today, "event_date", models).join(offsets, "event_date", "left").withColumn("score", F.col("score") - F.col("offset"))
    return label_status(scored, F.col("model_version").isNotNull()).select(*ANOMALIES.fieldNames())


def label_status(scored: DataFrame, has_model) -> DataFrame:
    """Status and alert flag: alerts only for evaluated rows."""
    status = (
        F.when(F.col("speed_gap").isNull(), F.lit(STATUS_SHORT))
        .when(~has_model, F.lit(STATUS_NO_HISTORY))
        .otherwise(F.lit(STATUS_EVALUATED))
    )
    return scored.withColumn("status", status).withColumn(
        "score", F.when(F.col("status") == STATUS_EVALUATED, F.col("score"))
    ).withColumn(
        "is_anomaly",
        F.when(F.col("status") == STATUS_EVALUATED, F.col("score") > 0).otherwise(
            F.lit(None).cast("boolean")
        ),
    )


def history_counts(features: DataFrame) -> DataFrame:
    """Per day: eligible vessel-days in the 14 days before it (one row per day)."""
    per_day = features.groupBy("event_date").agg(
        F.count_if("eligible").alias("_elig")
    )
    w = Window.orderBy(F.unix_date("event_date")).rangeBetween(-TRAIN_DAYS, -1)
    return per_day.select(
        "event_date", F.coalesce(F.sum("_elig").over(w), F.lit(0)).alias("history")
    )


def scoring_coverage(features: DataFrame) -> DataFrame:
    """Vessel-days per day and status, each day judged against its own 14-day history."""
    hist = history_counts(features)
    status = (
        F.when(F.col("speed_gap").isNull(), F.lit(STATUS_SHORT))
        .when(F.col("history") < MIN_TRAINING_ROWS, F.lit(STATUS_NO_HISTORY))
        .otherwise(F.lit(STATUS_EVALUATED))
    )
    return (
        features.join(hist, "event_date")
        .groupBy("event_date", status.alias("status"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def detector_evaluation(scores: DataFrame, p99, day: str | dt.date) -> DataFrame:
    """Coverage, alert rate and overlap of the forest with the p99 speed rule."""
    evaluated = F.col("status") == STATUS_EVALUATED
    model_alert = F.coalesce(F.col("is_anomaly"), F.lit(False))
    base_alert = evaluated & F.coalesce(F.col("mean_sog") > p99, F.lit(False))
    agg = scores.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(evaluated).alias("evaluated"),
        F.count_if(model_alert).alias("model_alerts"),
        F.count_if(base_alert).alias("baseline_alerts"),
        F.count_if(model_alert & base_alert).alias("overlap"),
    )
    return agg.select(
        _day(day).alias("event_date"),
        "total",
        "evaluated",
        "model_alerts",
        "baseline_alerts",
        "overlap",
        F.try_divide(F.col("evaluated").cast("double"), F.col("total")).alias("coverage"),
        (F.col("model_alerts") / F.greatest(F.lit(1), F.col("evaluated"))).alias("alert_rate"),
    )
