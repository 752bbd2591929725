"""Recommendations, association rules, categorical trees and tests against plain versions."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablelearn.operators.learning import LinearWeights, kmeans_by_size
from tablelearn.operators.linalg import solve_moments
from tablelearn.operators.matrix import random_cells
from tablelearn.operators.mining import association_rules, frequent_itemsets, frequent_sequences
from tablelearn.operators.stats import independence_tests
from tablelearn.plans import itemsets, learning, statistics

WIDE = 2**60


def test_models_are_compared_in_one_pass_over_the_rows(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [0.0]), (3, None)], "point_id long, features array<double>")
    assert learning._rescored(LinearWeights([2.0]), LinearWeights([2.0]), rows) == (3, 0)
    assert learning._rescored(LinearWeights([2.0]), LinearWeights([3.0]), rows) == (3, 1)


def plain_rules(baskets, support, confidence):
    n, freq = len(baskets), Counter()
    for b in baskets:
        items = sorted(set(b))
        freq.update(x for size in range(1, len(items) + 1) for x in itertools.combinations(items, size))
    out = {}
    for xy, f in freq.items():
        for y in xy if f >= math.ceil(support * n) and len(xy) > 1 else ():
            x = tuple(i for i in xy if i != y)
            if f / freq[x] >= confidence:
                out[x, y] = (f"[{','.join(x)}] => {y}", f, f / freq[x], f / freq[x] / (freq[(y,)] / n))
    return out


def test_association_rules_equal_a_plain_count(spark):
    draw = np.random.default_rng(3)
    baskets = [[f"p{int(i)}" for i in draw.zipf(1.6, 6) if i < 9] for _ in range(200)] + [[]]
    table = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    rules = association_rules(frequent_itemsets(table, "items", 0.05), len(baskets), 0.5).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.rule, r.freq, r.confidence, r.lift) for r in rules}
    want = plain_rules(baskets, 0.05, 0.5)
    assert got.keys() == want.keys() and len(got) > 5
    assert all(got[r][:2] == want[r][:2] and np.allclose(got[r][2:], want[r][2:]) for r in want)


def test_basket_rules_ignore_case_and_padding(spark, sf0001):
    cleaned = [r["items"] for r in itemsets.cleaned_baskets(spark, sf0001).collect()]
    got = {r.rule: r.freq for r in itemsets.basket_association_rules(spark, sf0001).collect()}
    assert got == {rule: freq for rule, freq, *_ in plain_rules(cleaned, 0.02, 0.5).values()} and got


def test_liked_tree_treats_genre_as_a_category(spark, sf001, tmp_path):
    train, test = learning.liked_examples(spark, sf001)
    declared = train.schema["features"].metadata["ml_attr"]["attrs"]
    assert len(declared["nominal"][0]["vals"]) > 2 and declared["nominal"][0]["idx"] == 0
    scored = learning.liked_rating_tree(spark, sf001).agg(
        F.avg((F.col("label") != F.col("prediction")).cast("double")), F.count("*")).first()
    liked = train.agg(F.avg("label")).first()[0]
    usual = test.agg(F.avg((F.col("label") != float(liked >= 0.5)).cast("double"))).first()[0]
    assert scored[0] <= 0.9 * usual and scored[1] == test.count()
    report = learning.liked_tree_report(spark, sf001, str(tmp_path))
    assert report["reloaded_equal"] and report["error_rate"] == pytest.approx(scored[0])
    assert "in {" in "\n".join(r.value for r in spark.read.text(f"{tmp_path}/tree").collect())


def test_independence_of_terms(spark):
    rows = [(0.0, [1.0, 0.0, 2.0]), (0.0, [3.0, 0.0, 0.0]), (1.0, [0.0, 0.0, 5.0]), (1.0, [0.0, 0.0, 0.0]), (2.0, [1.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "c double, x array<double>")
    (_, first, dof, tail), never, third = independence_tests(table, "x", "c", 3)
    # Present 2, 0, 1 of 2, 2, 1 rows; 3/5 of each are expected.
    expected = [(2 - 1.2) ** 2 / 1.2 + 0.8**2 / 0.8, 1.2 + (2 - 0.8) ** 2 / 0.8, 0.4**2 / 0.6 + 0.4]
    assert (first, dof) == (pytest.approx(sum(expected)), 2) and tail == pytest.approx(math.exp(-first / 2))
    assert never == (1, 0.0, 0, 1.0) and third[2] == 2
    assert independence_tests(table.where("false"), "x", "c", 3) == []


def test_several_right_hand_sides_at_once(spark, sf0001):
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(40, 4)), draw.normal(size=(40, 3))
    a[:, 3] = a[:, 0] + a[:, 1]
    x, rank = solve_moments(a.T @ a, a.T @ b)
    assert rank == 3 and np.allclose(x, np.linalg.lstsq(a, b, rcond=1e-7)[0])
    assert solve_moments(np.zeros((2, 2)), np.zeros((2, 3)))[1] == 0
    rows = np.array([r["features"] for r in statistics.valid_vectors(spark, sf0001).collect()])
    want = np.linalg.lstsq(rows[:, :3], rows[:, 3:], rcond=None)[0]
    for r in statistics.least_squares_many(spark, sf0001).collect():
        assert r.coefficient == pytest.approx(want[r.dim, r.target - 3], abs=1e-8) and r["rank"] == 3


def test_random_matrix_depends_on_seed_and_place(spark):
    cells = {(r.i, r.j): r.v for r in random_cells(spark, 2000, 3, 1).collect()}
    assert cells == {(r.i, r.j): r.v for r in random_cells(spark, 2000, 3, 1).repartition(3).collect()}
    assert cells != {(r.i, r.j): r.v for r in random_cells(spark, 2000, 3, 2).collect()}
    drawn = np.array([cells[i, j] for i in range(2000) for j in range(3)])
    assert len(cells) == 6000 and abs(drawn.mean() - 0.5) < 0.015 and 0 <= drawn.min() and drawn.max() < 1


def test_best_of_many_starts_finds_the_clusters(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(0, 50, (6, 2))
    points = [((c + draw.normal(0, 0.1, 2)).tolist(),) for c in centres for _ in range(60)]
    found = kmeans_by_size(spark.createDataFrame(points, "v array<double>"), "v", [6, 7], 6)
    near = np.abs(np.array(found[6])[:, None] - centres).sum(axis=2).min(axis=0)
    assert list(found) == [6, 7] and near.max() < 0.2
    assert kmeans_by_size(spark.createDataFrame([], "v array<double>"), "v", [2], 2) == {}


def test_more_fits_take_no_more_passes(spark):
    sc = spark.sparkContext
    points = spark.createDataFrame([([float(i % 3 * 10), i / 90],) for i in range(90)], "v array<double>")

    def jobs(starts):
        sc.setJobGroup(f"fits-{starts}", "")
        try:
            kmeans_by_size(points, "v", [2, 3], starts, iterations=3, tolerance=-1.0)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"fits-{starts}"))

    assert 0 < jobs(8) <= jobs(1)


def test_cluster_cost_never_rises_with_the_number_of_clusters(spark, sf0001):
    costs = [r.cost for r in learning.kmeans_cost_by_k(spark, sf0001).orderBy("k").collect()]
    assert len(costs) == 7 and costs == sorted(costs, reverse=True)


def test_arrived_lines_are_scored_once_and_bad_ones_set_aside(spark, tmp_path):
    # Made-up lines: two good ones, one of them padded, and four malformed ones.
    texts = ["1.5,1 2 3 4 5 6 7 8", " 2,0 0 0 0 0 0 0  1\r", "2, 1 2 3 4 5 6 7 8", "x,1 2 3 4 5 6 7 8", "1,1 2 3", ""]
    lines = spark.createDataFrame([(i, "ml/points/a", i + 1, t) for i, t in enumerate(texts)],
                                  "line_id long, path string, line_no long, line string")
    model, out = str(tmp_path / "model"), str(tmp_path / "out")
    learning.LinearWeights([1, 0, 0, 0, 0, 0, 0, 2]).save(spark, model)
    assert learning.score_arrived_files(spark, lines.limit(3), model, out) == {"scored": 2, "quarantined": 1}
    assert learning.score_arrived_files(spark, lines, model, out) == {"scored": 0, "quarantined": 3}
    got = {r.line_id: (r.label, r.prediction) for r in spark.read.parquet(os.path.join(out, "scored")).collect()}
    assert got == {0: (1.5, 17.0), 1: (2.0, 2.0)}
    assert {r.line_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()} == {2, 3, 4, 5}


def test_cross_validation_equals_separate_fits(spark, sf0001, tmp_path):
    points = learning.regression_points(spark, sf0001).collect()
    x, y = np.array([p["features"] for p in points]), np.array([p["label"] for p in points])
    fold = np.array([p["point_id"] % 5 for p in points])
    got = {(r.intercept, r.penalty): r for r in learning.linear_model_selection(spark, sf0001).collect()}
    for (intercept, penalty), row in got.items():
        errors = []
        for k in range(5):
            a, b = x[fold != k], y[fold != k]
            middle, mean = (a.mean(axis=0), b.mean()) if intercept else (np.zeros(8), 0.0)
            a, b = a - middle, b - mean
            w = np.linalg.pinv(a.T @ a / len(a) + penalty * np.eye(8), rcond=1e-14) @ (a.T @ b / len(a))
            errors.append((x[fold == k] - middle) @ w + mean - y[fold == k])
        assert row.rmse == pytest.approx(math.sqrt(np.mean(np.concatenate(errors) ** 2)), rel=1e-6)
    assert len(got) == 10 and [r.rmse for r in got.values() if r.chosen] == [min(r.rmse for r in got.values())]
    report = learning.linear_model_selection_write(spark, sf0001, str(tmp_path))
    assert report["reloaded_equal"]


def test_ranking_measures_equal_a_plain_version(spark, sf0001):
    factorised, popular, relevant = learning.ranking_lists(spark, sf0001)
    liked = defaultdict(set)
    for r in relevant.collect():
        liked[r.user_id].add(r.item_id)
    got = {r.recommender: r for r in learning.recommender_ranking_evaluation(spark, sf0001).collect()}
    for name, lists in (("factorisation", factorised), ("popularity", popular)):
        places = defaultdict(dict)
        for r in lists.collect():
            places[r.user_id][r.item_id] = r.position
        rows = []
        for user, items in liked.items():
            hits = [places[user][i] for i in items if i in places[user]]
            best = sum(1 / math.log2(p + 1) for p in range(1, min(10, len(items)) + 1))
            rows.append((len(hits) / 10, len(hits) / len(items), sum(1 / math.log2(p + 1) for p in hits) / best))
        assert got[name].users == len(liked) > 0
        assert tuple(got[name])[2:] == pytest.approx(tuple(np.mean(rows, axis=0)))


def test_purchase_sequences_equal_a_plain_count(spark):
    draw = np.random.default_rng(7)
    steps = [(c, d, sorted({"abcd"[i] for i in draw.integers(0, 4, 2)})) for c in range(12) for d in range(3)]
    table = spark.createDataFrame(steps, "who int, day int, items array<string>")
    got = {r.sequence: (r.length, r.freq) for r in frequent_sequences(table.repartition(3), "who", "day", "items", 0.4).collect()}
    sets = [s for n in (1, 2) for s in itertools.combinations("abcd", n)]
    histories = [[set(i) for c, _, i in steps if c == who] for who in range(12)]

    def follows(history, sequence):
        left = iter(history)
        return all(any(set(s) <= step for step in left) for s in sequence)

    want = {}
    for length in (1, 2, 3):
        for sequence in itertools.product(sets, repeat=length):
            freq = sum(follows(h, sequence) for h in histories)
            if freq >= 12 * 0.4:
                want[" > ".join(f"[{','.join(s)}]" for s in sequence)] = (length, freq)
    assert got == want and len(got) > 10
