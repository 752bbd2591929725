"""Model training helpers on top of ``pyspark.ml``.

Vector conversion happens only here: array columns become ML vectors right
before a fit or a transform.  Sparse examples stay sparse.  The full-batch
gradient-descent trainer reproduces the classic update rule exactly; every
iteration is one distributed aggregate over a cached table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.operators.stats import collect_moments


def spread(df: DataFrame) -> DataFrame:
    """Repartition a training table with fewer partitions than the cluster has cores.

    For trainers that cache their input and make many passes over it (the
    SGD trainers, EM topic models): a table stored as one large file would
    otherwise train on a single core.  Not worth it for one-pass work, where
    the extra shuffle costs more than it saves.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def sparse_vectors(indices: str, values: str, size: int) -> Column:
    """A sparse ML vector from 0-based index and value arrays.

    A whole Arrow batch is relabelled as vectors at once; no row passes through Python.
    """

    @F.arrow_udf(VectorUDT())
    def build(idx: pa.Array, vals: pa.Array) -> pa.Array:
        kind, sizes = np.zeros(len(idx), np.int8), np.full(len(idx), size, np.int32)
        parts = [pa.array(kind), pa.array(sizes), idx.cast(pa.list_(pa.int32())), vals.cast(pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])

    return build(F.col(indices), F.col(values))


def dense_vectors(c: str) -> Column:
    return array_to_vector(F.col(c))


class LinearWeights:
    """A linear model y = w.x + intercept; gradient descent fits it without intercept."""

    def __init__(self, weights, iterations: int = 0, intercept: float = 0.0):
        self.intercept = float(intercept)
        self.weights = [float(x) for x in weights]
        self.iterations = iterations

    def predict(self, features: str) -> Column:
        product = V.dot_constant(features, self.weights)
        return product + self.intercept if self.intercept else product

    def transform(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.predict(features))

    def weights_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(k, w) for k, w in enumerate(self.weights)], "dim int, weight double")

    def save(self, spark: SparkSession, path: str) -> None:
        saved = self.weights_table(spark).withColumn("intercept", F.lit(self.intercept))
        saved.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearWeights":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["dim"])
        return cls([r["weight"] for r in rows], intercept=rows[0]["intercept"] if rows else 0.0)


def gradient_descent_least_squares(df: DataFrame, features: str, label: str, d: int,
                                   iterations: int = 100, step: float = 1.0,
                                   tolerance: float = 0.001) -> LinearWeights:
    """Least squares by full-batch gradient descent from w = 0.

    For t = 1..iterations: g = mean((w.x - y) x); w <- w - step * g / sqrt(t).
    Stops after the first step with |w_new - w| < tolerance * max(|w_new|, 1).

    The squared-loss gradient is (X'X w - X'y) / n, so one distributed pass
    computing X'X and X'y is enough; the iterations then run on d x d
    summaries instead of rescanning the table a hundred times.
    """
    n, _, z = collect_moments(df, features, d, extra_cols=[label])
    w = np.zeros(d)
    if n == 0:
        return LinearWeights(w, 0)
    xtx, xty = z[:d, :d], z[:d, d]
    t_done = 0
    for t in range(1, iterations + 1):
        g = (xtx @ w - xty) / n
        new = w - step * g / math.sqrt(t)
        t_done = t
        converged = np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0)
        w = new
        if converged:
            break
    return LinearWeights(w, t_done)


def one_task_per_core(df: DataFrame) -> DataFrame:
    """At most as many partitions as the cluster has cores, without a shuffle.

    For passes whose every task sends a summary to the driver: what arrives there then
    doesn't grow with the table.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


CHUNK_POINTS = 2048


def _square_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    total = np.zeros((len(points), len(centres)))
    for x, c in zip(points.T, centres.T):
        total += (x[:, None] - c) ** 2
    return total


def _summaries(data: DataFrame, summary: Callable[[Iterator[np.ndarray]], Iterable[tuple]]) -> list[tuple]:
    """What ``summary`` makes of each task's points, given in chunks: (fit, number, values) per item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[np.ndarray]:
            for batch in batches:
                column = batch.column(0)
                points = column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))
                for at in range(0, len(points), CHUNK_POINTS):
                    yield points[at : at + CHUNK_POINTS]

        found = list(summary(chunks()))
        if found:
            fits, numbers, values = zip(*found)
            kinds = pa.int32(), pa.float64(), pa.list_(pa.float64())
            yield pa.record_batch([pa.array(v, k) for v, k in zip((fits, numbers, values), kinds)], ["fit", "number", "vector"])

    return [tuple(r) for r in data.mapInArrow(run, "fit int, number double, vector array<double>").collect()]


def _first_centres(data: DataFrame, most: int, starts: int) -> list[np.ndarray]:
    """Per start up to ``most`` points: each drawn with its squared distance to those before as weight.

    A start has fewer points when there are no more different ones.
    """
    chosen: list[list] = [[] for _ in range(starts)]
    for step in range(most):

        def draw(chunks: Iterator[np.ndarray], chosen: list = chosen, step: int = step) -> Iterator[tuple]:
            random = np.random.default_rng([step, TaskContext.get().partitionId()])
            best = [(math.inf, None)] * starts
            for points in chunks:
                for start, centres in enumerate(chosen):
                    weight = _square_distances(points, np.array(centres)).min(axis=1) if centres else np.ones(len(points))
                    # The least of exponential draws at these rates falls on a point in proportion to its weight.
                    wait = np.full(len(points), math.inf)
                    np.divide(random.exponential(size=len(points)), weight, out=wait, where=weight > 0)
                    at = int(wait.argmin())
                    if wait[at] < best[start][0]:
                        best[start] = float(wait[at]), points[at].tolist()
            return ((start, wait, point) for start, (wait, point) in enumerate(best) if point is not None)

        drawn: dict[int, tuple] = {}
        for start, wait, point in _summaries(data, draw):
            drawn[start] = min(drawn.get(start, (math.inf, None)), (wait, point), key=lambda d: d[0])
        chosen = [centres + [drawn[s][1]] if s in drawn else centres for s, centres in enumerate(chosen)]
    return [np.array(centres) for centres in chosen]


def _moved_centres(data: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
    """One k-means step of every fit in a single pass: the cost of its centres, and where they move."""

    every = np.vstack(list(fits.values()))
    origin = every.mean(axis=0)
    ends = np.cumsum([len(c) for c in fits.values()])
    places = {f: slice(end - len(c), end) for (f, c), end in zip(fits.items(), ends.tolist())}

    def sums(chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
        cost = dict.fromkeys(fits, 0.0)
        total = {f: np.zeros((len(c), c.shape[1] + 1)) for f, c in fits.items()}
        shifted = every - origin
        lengths = (shifted**2).sum(axis=1)[:, None]
        for points in chunks:
            x, counted = points - origin, np.column_stack([points, np.ones(len(points))])
            # Square distances to all centres at once, each less the point's own square length.
            distances, length = lengths - 2 * shifted @ x.T, float((x**2).sum())
            for f, place in places.items():
                own = distances[place]
                cost[f] += length + float(own.min(axis=0).sum())
                total[f] += (own.argmin(axis=0) == np.arange(len(own))[:, None]).astype(float) @ counted
        return ((f, cost[f], total[f].ravel().tolist()) for f in fits)

    parts: dict[int, list] = {f: [] for f in fits}
    for f, cost, total in _summaries(data, sums):
        parts[f].append((cost, np.array(total)))
    moved = {}
    for f, centres in fits.items():
        total = sum(t for _, t in parts[f]).reshape(len(centres), -1)
        count = total[:, -1:]
        moved[f] = sum(c for c, _ in parts[f]), np.where(count > 0, total[:, :-1] / np.maximum(count, 1), centres)
    return moved


def kmeans_by_size(df: DataFrame, features: str, sizes: Iterable[int], starts: int,
                   iterations: int = 100, tolerance: float = 1e-4) -> dict[int, list[list[float]]]:
    """Per number of clusters the centres of the cheapest of ``starts`` k-means fits.

    A single fit can end in a poor local optimum.  All fits advance together: a pass over
    the cached table moves the centres of every fit in which one still moves by more than
    ``tolerance``, so the number of passes doesn't grow with the number of fits.
    """
    data, sizes = df.select(F.col(features).cast("array<double>")).persist(), list(sizes)
    try:
        data.count()
        points = one_task_per_core(data)
        first = _first_centres(points, max(sizes), starts)
        if not all(map(len, first)):
            return {}
        plans = [(k, start) for k in sizes for start in range(starts)]
        centres = {f: first[start][:k] for f, (k, start) in enumerate(plans)}
        costs, moving = {}, dict(centres)
        for _ in range(iterations):
            moved = _moved_centres(points, moving)
            for f, (cost, new) in moved.items():
                costs[f], centres[f] = cost, new
            moving = {f: new for f, (_, new) in moved.items()
                      if (((new - moving[f]) ** 2).sum(axis=1) > tolerance**2).any()}
            if not moving:
                break
        best = {k: min((f for f, plan in enumerate(plans) if plan[0] == k), key=costs.get) for k in sizes}
        return {k: centres[f].tolist() for k, f in best.items()}
    finally:
        data.unpersist()
