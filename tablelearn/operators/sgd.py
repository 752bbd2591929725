"""Mini-batch gradient descent for linear classifiers on sparse examples.

The update rule is the classic one: start from w = 0; at step t sample a
mini-batch (each row kept with probability ``fraction`` by a keyed draw, so
batches do not depend on partitioning); with step_t = step / sqrt(t),
w <- (1 - step_t * reg) w - step_t * mean batch gradient; stop after the first
step with |w_new - w| < tol * max(|w_new|, 1).

Each step is one distributed pass: every partition accumulates its sparse
gradient with NumPy and emits one dense ``width`` vector; the partials are
summed like a tree aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keyed_random import uniform
from tablelearn.operators.learning import one_task_per_core

LOGISTIC = "logistic"
HINGE = "hinge"


DIRECT_PARTIALS = 1024


def _gradient_pass(batch: DataFrame, indices: str, values: str, label: str, w: np.ndarray, loss: str):
    """Summed gradient and row count of one pass over ``batch``.

    Each task emits one partial gradient, and there is one task per core however
    many partitions the table has.  Up to 1,024 partials are summed on the driver
    (width + 1 numbers each, no shuffle stage); beyond that Spark sums them by
    coordinate first.
    """
    width = len(w)
    batch = one_task_per_core(batch)
    direct = batch.rdd.getNumPartitions() <= DIRECT_PARTIALS

    def partial(frames):
        g = np.zeros(width)
        n = 0
        for pdf in frames:
            if pdf.empty:
                continue
            lens = pdf[indices].map(len).to_numpy()
            n += len(pdf)
            if lens.sum() == 0:
                continue
            idx = np.concatenate(pdf[indices].to_numpy()).astype("int64")
            vals = np.concatenate(pdf[values].to_numpy()).astype("float64")
            row = np.repeat(np.arange(len(pdf)), lens)
            margin = np.bincount(row, weights=w[idx] * vals, minlength=len(pdf))
            y = pdf[label].to_numpy(dtype="float64")
            if loss == LOGISTIC:
                mult = 1.0 / (1.0 + np.exp(-margin)) - y
            else:
                signed = 2.0 * y - 1.0
                mult = np.where(signed * margin < 1.0, -signed, 0.0)
            g += np.bincount(idx, weights=mult[row] * vals, minlength=width)
        if direct:
            yield pd.DataFrame({"g": [g.tolist()], "n": [float(n)]})
        else:
            yield pd.DataFrame({"k": np.arange(width + 1, dtype="int32"), "v": np.concatenate([g, [float(n)]])})

    cols = batch.select(indices, values, label)
    if direct:
        parts = cols.mapInPandas(partial, "g array<double>, n double").toPandas()
        if parts.empty:
            return np.zeros(width), 0.0
        return np.sum(np.vstack(parts["g"].to_numpy()), axis=0), float(parts["n"].sum())
    sums = {r["k"]: r["v"] for r in
            cols.mapInPandas(partial, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()}
    return np.array([sums.get(k, 0.0) for k in range(width)]), sums.get(width, 0.0)


def sgd_fit(df: DataFrame, key: str, indices: str, values: str, label: str, width: int, loss: str,
            iterations: int = 100, step: float = 1.0, fraction: float = 1.0, reg: float = 0.0,
            seed: int = 42, tol: float = 0.001) -> tuple[np.ndarray, int]:
    """Fit w for ``loss`` ('logistic' or 'hinge'); returns (weights, steps taken)."""
    data = df.select(key, indices, values, label).persist()
    w = np.zeros(width)
    t_done = 0
    for t in range(1, iterations + 1):
        batch = data if fraction >= 1.0 else data.where(uniform(F.col(key), seed + t) < fraction)
        g, n = _gradient_pass(batch, indices, values, label, w, loss)
        t_done = t
        if n == 0:
            continue
        step_t = step / math.sqrt(t)
        new = w * (1.0 - step_t * reg) - step_t * g / n
        converged = np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if converged:
            break
    data.unpersist()
    return w, t_done


def sparse_margin(indices: str, values: str, weights: np.ndarray) -> Column:
    """w . x for a sparse example, as a JVM expression over the index and value arrays."""
    wl = F.array(*[F.lit(float(x)) for x in weights])
    pairs = F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v"))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.element_at(wl, p["i"] + 1) * p["v"])
