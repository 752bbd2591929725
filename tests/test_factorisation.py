"""The trainer behind the factorisation of pairs."""

import numpy as np
import pytest
from tablelearn.plans import learning


def test_pairs_made_of_factors_are_found_again(spark):
    draw = np.random.default_rng(5)
    users, items = draw.uniform(0.5, 2, (150, 2)), draw.uniform(0.5, 2, (80, 2))
    rows = [(u, i, float(users[u] @ items[i])) for u in range(150) for i in range(80) if draw.random() < 0.4]
    pairs = spark.createDataFrame(rows, "u long, i long, r double")
    scored = learning.als_predictions(pairs, pairs, "u", "i", "r").toPandas()
    assert len(scored) == len(rows) and ((scored.prediction - scored.r) ** 2).mean() < 0.01


def test_no_pairs_give_no_scores(spark):
    pairs = spark.createDataFrame([], "u long, i long, r double")
    assert learning.als_predictions(pairs, pairs, "u", "i", "r").count() == 0


def test_training_pairs_are_scored_without_joining_them_to_factors(spark):
    pairs = spark.range(90).selectExpr("id % 10 as u", "id div 10 as i", "cast(id % 5 as double) as r")
    scored = learning.als_predictions(pairs, pairs, "u", "i", "r")
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString() and scored.count() == 90
