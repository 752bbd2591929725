"""Model properties on small tables built here."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablelearn.operators.learning import LinearWeights, gradient_descent_least_squares
from tablelearn.operators.topics import topic_mixtures
from tablelearn.plans.learning import assign_nearest, fit_isotonic, fit_kmeans, pooled


def _pav(x, y, w):
    """Brute-force weighted isotonic fit by pooling adjacent violators."""
    order = np.argsort(x)
    blocks = [[y[i] * w[i], w[i], 1] for i in order]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] / out[-2][1] > out[-1][0] / out[-1][1]:
            s, ww, n = out.pop()
            out[-1] = [out[-1][0] + s, out[-1][1] + ww, out[-1][2] + n]
    fitted = []
    for s, ww, n in out:
        fitted += [s / ww] * n
    return np.array(fitted)


def test_gradient_descent_matches_update_rule(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([0.5, -1.0, 2.0]) + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)], "f array<double>, y double")
    model = gradient_descent_least_squares(df, "f", "y", 3)
    w = np.zeros(3)
    for t in range(1, 101):
        new = w - (x.T @ (x @ w - y) / 300) / math.sqrt(t)
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    assert np.allclose(model.weights, w, atol=1e-9)
    assert model.iterations == t


def test_linear_weights_round_trip(spark, tmp_path):
    m = LinearWeights([1.5, -2.0])
    m.save(spark, str(tmp_path / "m"))
    assert LinearWeights.load(spark, str(tmp_path / "m")).weights == [1.5, -2.0]


def test_isotonic_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(size=120), 1)
    y = x + rng.normal(scale=0.2, size=120)
    w = rng.uniform(0.5, 3, size=120)
    pdf = pd.DataFrame({"feature": x, "label": y, "weight": w})
    df = spark.createDataFrame(pdf)
    model = fit_isotonic(df)
    got = model.transform(pooled(df)).select("feature", "prediction", "weight").toPandas().sort_values("feature")
    pool = pdf.groupby("feature").apply(lambda g: pd.Series({"y": (g.label * g.weight).sum() / g.weight.sum(),
                                                             "w": g.weight.sum()}), include_groups=False)
    want = _pav(pool.index.to_numpy(), pool.y.to_numpy(), pool.w.to_numpy())
    assert np.allclose(got.prediction.to_numpy(), want, atol=1e-9)
    assert math.isclose((got.prediction * got.weight).sum() / got.weight.sum(), (y * w).sum() / w.sum(), abs_tol=1e-9)


def test_kmeans_two_clusters(spark):
    pts = [[0.0, 0.0, 0.0], [0.1, 0.1, 0.1], [0.2, 0.2, 0.2], [9.0, 9.0, 9.0], [9.1, 9.1, 9.1], [9.2, 9.2, 9.2]]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "vec_id long, features array<double>")
    model = fit_kmeans(df, 2)
    centres = sorted([list(map(float, c)) for c in model.clusterCenters()])
    assert np.allclose(centres, [[0.1] * 3, [9.1] * 3])
    cost = assign_nearest(df, "features", centres).agg(F.sum("sq_distance")).collect()[0][0]
    assert math.isclose(cost, 0.12, abs_tol=1e-9)


def test_distributed_naive_bayes_matches_spark_ml(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    from tablelearn.operators import bayes

    # A made-up corpus: class 1 favours "good" words, class 0 "bad" words.
    rng = np.random.default_rng(6)
    words0 = ["bad", "poor", "awful", "the", "a", "of"]
    words1 = ["good", "great", "fine", "the", "a", "of"]
    rows = []
    for d in range(200):
        y = d % 2
        words = rng.choice(words1 if y else words0, size=rng.integers(1, 12)).tolist()
        rows.append((d, y, words + (["rare%d" % d] if d % 7 == 0 else [])))
    df = spark.createDataFrame(rows, "doc_id long, quality int, terms array<string>")
    train, test = df.where("doc_id % 3 <> 0"), df.where("doc_id % 3 = 0")
    counts = bayes.term_counts(df, "doc_id", "terms")
    vocab = counts.select("term").distinct().count()
    got = {r["doc_id"]: r["prediction"] for r in bayes.fit_and_score(
        counts.join(train, "doc_id", "left_semi"), train.select("doc_id", "quality"),
        counts.join(test, "doc_id", "left_semi"), "doc_id", "quality", vocab).collect()}
    vec = CountVectorizer(inputCol="terms", outputCol="features").fit(df).transform(df) \
        .withColumn("label", F.col("quality").cast("double"))
    model = NaiveBayes(smoothing=1.0).fit(vec.where("doc_id % 3 <> 0"))
    want = {r["doc_id"]: int(r["prediction"]) for r in model.transform(vec.where("doc_id % 3 = 0")).collect()}
    assert got == want


def test_topic_mixtures_tell_vocabularies_apart(spark):
    draw = np.random.default_rng(4)
    counts = draw.integers(0, 4, (40, 12)) * (np.arange(12) // 4 == np.arange(40)[:, None] % 3) + (draw.random((40, 12)) < 0.1)
    counts[:, 0] += counts.sum(axis=1) == 0
    rows = [(d, np.flatnonzero(c).tolist(), c[c > 0].astype(float).tolist()) for d, c in enumerate(counts)]
    docs = spark.createDataFrame(rows, "d long, t array<int>, n array<double>")
    spark.sparkContext.setJobGroup("topics", "")
    try:
        fits = [{r.d: r.mixture for r in topic_mixtures(docs.repartition(p), "d", "t", "n", 12, iterations=12, lean=1.5, smooth=1.5).collect()}
                for p in (3, 1)]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A pass per step, and a few more to store leanings.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("topics")) < 2 * 30
    got, again = (np.array([f[d] for d in range(40)]) for f in fits)
    assert np.allclose(got, again, atol=1e-9) and np.allclose(got.sum(axis=1), 1) and (got >= 0).all()
    kinds = got.argmax(axis=1)
    assert all(np.bincount(kinds[k::3]).max() >= 11 for k in range(3))
