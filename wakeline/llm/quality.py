"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.words import word_blocks, word_hashes
from wakeline.session import ship_package

BITS = 14  # a word's vector is shared by words whose hash begins with the same BITS bits
DIM = 24
PARTS = 4  # hash parts of a class, which give equally many rows to the sample at most


def index_vectors() -> np.ndarray:
    """The fixed sparse random vector of each word bucket."""
    rng = np.random.default_rng(11)
    values = rng.choice([-1, 0, 1], (1 << BITS, DIM), p=[0.15, 0.7, 0.15])
    return values.astype(np.float32)


def _buckets(block) -> np.ndarray:
    return ((word_hashes(block) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the index vectors of the words beside each bucket's words, over a task's rows."""
    own, total = index_vectors(), np.zeros((1 << BITS, DIM + 1))
    for batch in batches:
        for block in word_blocks(batch.column(0)):
            bucket = _buckets(block)
            near = np.zeros((len(bucket), DIM), np.float32)
            same = block.row[1:] == block.row[:-1]
            near[1:][same] += own[bucket[:-1][same]]
            near[:-1][same] += own[bucket[1:][same]]
            for k in range(DIM):
                total[:, k] += np.bincount(bucket, near[:, k], 1 << BITS)
            total[:, DIM] += np.bincount(bucket, minlength=1 << BITS)
    at = np.flatnonzero(total[:, DIM])
    yield pa.RecordBatch.from_arrays(
        [pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], names=["bucket", "total"]
    )


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and spread of the word vectors of every text, and its log word count."""
    n = np.zeros(len(texts))
    total, squares = np.zeros((len(texts), DIM)), np.zeros((len(texts), DIM))
    for block in word_blocks(texts):
        words = vectors[_buckets(block)]
        first = np.flatnonzero(np.diff(block.row, prepend=-1))
        rows = block.row[first]
        n[rows] += np.diff(np.append(first, len(block.row)))
        total[rows] += np.add.reduceat(words, first)
        squares[rows] += np.add.reduceat(words * words, first)
    mean = total / np.maximum(n, 1)[:, None]
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1)[:, None] - mean**2, 0))
    return np.hstack([mean, spread, np.log1p(n)[:, None]])


@dataclass
class QualityModel:
    """Word vectors, the scale of pooled features, two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((features - self.centre) / self.scale @ a + b) @ c + d

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(pooled(self.vectors, texts)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 24, steps: int = 1500) -> tuple:
    """Full-batch Adam on the weighted log loss of a network with one hidden layer."""
    rng = np.random.default_rng(5)
    values = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        h = np.tanh(x @ values[0] + values[1])
        error = weight * (_sigmoid(h @ values[2] + values[3]) - y)
        back = np.outer(error, values[2]) * (1 - h**2)
        slopes = [x.T @ back + 1e-4 * values[0], back.sum(0), h.T @ error + 1e-4 * values[2], np.array([error.sum()])]
        for v, g, m, s in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return values[0], values[1], values[2], float(values[3][0])


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000) -> QualityModel:
    """Learn ``quality`` (1 good, 0 bad) from at most ``rows_per_class`` labelled documents a class.

    Word vectors need no labels: they sum the index vectors of neighbouring words over
    the whole texts of all ``docs``. The labelled sample, picked by hash of ``doc_id``, is for the network. A fifth of it
    only sets the temperature. Rows without label or text teach nothing; if
    only one class is left, every score is that class's share, 1 or 0, and
    without any rows it is 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS))
    order = Window.partitionBy("quality", "part").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    picked = ids.withColumn("part", part).withColumn("place", F.row_number().over(order)).where(F.col("place") <= math.ceil(rows_per_class / PARTS))
    sample = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(picked.select("doc_id", "quality")), "doc_id")  # about rows_per_class of each class at most
        .where("text is not null")
    )
    sums = (
        docs.where("text is not null").select(F.col("text").cast("binary")).mapInArrow(_context, "bucket long, total array<double>")
        .groupBy("bucket").agg(*(F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(DIM + 1))).toPandas().to_numpy()
    )
    vectors = index_vectors()
    at = sums[:, 0].astype(np.int64)
    vectors[at] += (sums[:, 1:-1] / sums[:, -1:]).astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(pooled(vectors, batch.column(2))), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "x"],
            )

    got = sample.select(F.xxhash64("doc_id").alias("doc_id"), F.col("quality").cast("int"), "text").mapInArrow(
        features, "doc_id long, quality int, x array<double>"
    ).toPandas().sort_values("doc_id")
    width = 2 * DIM + 1
    y = got["quality"].to_numpy(np.float64)
    if len(set(y)) < 2:
        share = 40.0 * (2 * y[0] - 1) if len(y) else 0.0
        return QualityModel(vectors, np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), share))
    size = {int(k): n for k, n in ids.groupBy("quality").count().collect()}
    weight = np.where(y == 1, size[1] / (y == 1).sum(), size[0] / (y == 0).sum())
    x = np.stack(got["x"])
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-6, ())
    aside = np.arange(len(y)) % 5 == 0
    if len(set(y[~aside])) < 2 or not aside.any():
        aside[:] = False
    model.layers = _train((x[~aside] - model.centre) / model.scale, y[~aside], weight[~aside])
    if aside.any():
        logits = model.logits(x[aside])

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
            return float(-(weight[aside] * (y[aside] * np.log(p) + (1 - y[aside]) * np.log(1 - p))).sum())

        model.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    Null counts as empty, and empty texts are scored like others. Equal texts
    get equal scores; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))
