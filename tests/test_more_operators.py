"""Metrics, vector builders, text files and the SGD trainer."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.operators import metrics
from tablelearn.operators.sgd import HINGE, LOGISTIC, sgd_fit, sparse_margin
from tablelearn.sources.text_files import read_lines, write_lines


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (2.0, 2.0), (1.0, 0.0)], "prediction double, label double")
    assert metrics.accuracy(df) == 0.5
    assert metrics.error_rate(df) == 0.5
    assert metrics.micro_precision(df) == 0.5
    assert metrics.mse(df) == 0.5
    assert math.isclose(metrics.rmse(df), math.sqrt(0.5))


def test_flat_map_range_and_builders(spark):
    df = spark.createDataFrame([(18,), (20,), (22,)], "x int")
    out = df.select(F.explode(V.expand_to("x", 20)).alias("y")).collect()
    assert sorted(r["y"] for r in out) == [18, 19, 20, 20]
    r = df.limit(1).select(V.tabulate(4, lambda k: k * k).alias("t"), V.build_range(1, 4).alias("r"),
                           V.uniform_vector(3, F.col("x"), 5).alias("u")).collect()[0]
    assert r["t"] == [0.0, 1.0, 4.0, 9.0] and r["r"] == [1.0, 2.0, 3.0]
    assert all(0 < u < 1 for u in r["u"])


def test_text_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "t")
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(50)], "n int, line string")
    write_lines(lines.coalesce(1), out, "n")
    back = read_lines(spark, out).collect()
    assert sorted(r["line"] for r in back) == sorted(f"line {i}" for i in range(50))


def test_libsvm_file_reader(spark):
    from tablelearn.sources.text_files import read_libsvm_files

    folder = tempfile.mkdtemp(prefix="libsvm-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("1 1:0.5 3:2\n0 2:1\n")
    rows = sorted(read_libsvm_files(spark, folder, 4).collect(), key=lambda r: -r["label"])
    assert rows[0]["features"].toArray().tolist() == [0.5, 0.0, 2.0, 0.0]
    assert rows[1]["features"].size == 4


def _numpy_sgd(idx, vals, y, width, loss, iters, step, reg, mask_fn):
    w = np.zeros(width)
    for t in range(1, iters + 1):
        keep = mask_fn(t)
        g = np.zeros(width)
        for i in np.flatnonzero(keep):
            m = float(np.dot(w[idx[i]], vals[i]))
            if loss == LOGISTIC:
                mult = 1 / (1 + math.exp(-m)) - y[i]
            else:
                s = 2 * y[i] - 1
                mult = -s if s * m < 1 else 0.0
            np.add.at(g, idx[i], mult * vals[i])
        if keep.sum() == 0:
            continue
        st = step / math.sqrt(t)
        new = w * (1 - st * reg) - st * g / keep.sum()
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w


def test_sgd_matches_update_rule(spark):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(150):
        idx = np.sort(rng.choice(20, size=4, replace=False))
        vals = rng.uniform(0.1, 1, size=4)
        y = float((vals[idx < 10].sum() > vals[idx >= 10].sum()))
        rows.append((k, [int(i) for i in idx], [float(v) for v in vals], y))
    df = spark.createDataFrame(rows, "k long, idx array<int>, v array<double>, y double").repartition(3)
    idx = [np.array(r[1]) for r in rows]
    vals = [np.array(r[2]) for r in rows]
    y = np.array([r[3] for r in rows])
    for loss, reg in ((LOGISTIC, 0.0), (HINGE, 0.01)):
        w, _ = sgd_fit(df, "k", "idx", "v", "y", 20, loss, iterations=30, step=1.0, fraction=1.0, reg=reg)
        want = _numpy_sgd(idx, vals, y, 20, loss, 30, 1.0, reg, lambda t: np.ones(150, bool))
        assert np.allclose(w, want, atol=1e-9)
    m = {r["k"]: r["m"] for r in df.select("k", sparse_margin("idx", "v", w).alias("m")).collect()}
    assert np.allclose([m[k] for k in range(150)], [float(np.dot(want[i], v)) for i, v in zip(idx, vals)], atol=1e-9)


def test_sgd_mini_batches_do_not_depend_on_layout(spark):
    rows = [(k, [k % 5], [1.0], float(k % 2)) for k in range(200)]
    df = spark.createDataFrame(rows, "k long, idx array<int>, v array<double>, y double")
    a, _ = sgd_fit(df.repartition(1), "k", "idx", "v", "y", 5, LOGISTIC, iterations=10, fraction=0.5)
    b, _ = sgd_fit(df.repartition(7), "k", "idx", "v", "y", 5, LOGISTIC, iterations=10, fraction=0.5)
    assert np.allclose(a, b, atol=1e-12)


def test_sgd_shuffle_and_direct_sums_agree(spark, monkeypatch):
    from tablelearn.operators import sgd as sgd_module

    rows = [(k, [k % 7, 7 + k % 3], [1.0, 0.5], float(k % 2)) for k in range(120)]
    df = spark.createDataFrame(rows, "k long, idx array<int>, v array<double>, y double").repartition(4)
    direct, _ = sgd_fit(df, "k", "idx", "v", "y", 10, HINGE, iterations=15, reg=0.01)
    monkeypatch.setattr(sgd_module, "DIRECT_PARTIALS", 0)
    shuffled, _ = sgd_module.sgd_fit(df, "k", "idx", "v", "y", 10, HINGE, iterations=15, reg=0.01)
    assert np.allclose(direct, shuffled, atol=1e-12)


@pytest.mark.parametrize("loss", [LOGISTIC, HINGE])
def test_gradient_passes_have_one_task_per_core(spark, loss):
    sc = spark.sparkContext
    df = spark.range(400).selectExpr(
        "id as k", "array(cast(id % 5 as int)) as idx", "array(1.0D) as v", "cast(id % 2 as double) as y").repartition(50)
    sc.setJobGroup(f"passes-{loss}", "")
    try:
        sgd_fit(df, "k", "idx", "v", "y", 5, loss, iterations=8)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(f"passes-{loss}") for s in tracker.getJobInfo(j).stageIds]
    # The first pass also stores the table, with a task per partition.
    assert 0 < np.median([s.numTasks for s in stages if s]) <= sc.defaultParallelism


def test_integer_range_steps(spark):
    import pytest

    from tablelearn.sources.generate import integer_range

    assert [r.id for r in integer_range(spark, 10, -3, 4, 2).orderBy(F.desc("id")).collect()] == [10, 7, 4, 1]
    assert integer_range(spark, 5, 2, 0, 3).count() == 0
    assert integer_range(spark, 1, 1, 1000, 3).rdd.getNumPartitions() == 3
    with pytest.raises(ValueError):
        integer_range(spark, 0, 0, 5, 1)
