"""Running sums over split groups, and the jobs built from histories, months and order lines."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelearn.functions.special import kolmogorov_survival
from tablelearn.operators.rows import known_before, place_in_time, running_sums
from tablelearn.plans import learning, points, ratings
from tablelearn.sources.text_lines import parse_libsvm
from tests.compare import data_root

SMALL = os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("rows_per_bucket", [7, 60, 10_000])
def test_running_sums_carry_over_ranges(spark, rows_per_bucket):
    draw = random.Random(4)
    rows = [(draw.choice([1, 2, 2, 2, 2, 3, 2**60]), t, draw.randint(1, 9)) for t in range(300)]
    df = spark.createDataFrame(rows, "g long, t long, x long")
    n, place = place_in_time(df, "g", "t")
    got = running_sums(df, "g", ["t"], {"total": F.col("x")}, place, n, rows_per_bucket)
    want = {(g, t): sum(x for h, u, x in rows if h == g and u <= t) for g, t, _ in rows}
    assert {(r.g, r.t): r.total for r in got.collect()} == want


@pytest.mark.parametrize("rows_per_bucket", [7, 60, 10_000])
def test_known_before_counts_split_groups_in_full(spark, rows_per_bucket):
    draw = random.Random(5)
    rows = [(draw.choice([-3, 1, 2, 2, 2, 2, 3]), t := draw.randint(0, 90), draw.choice([None, t - 2, t, t + 1, t + 40]),
             float(draw.randint(1, 5))) for _ in range(300)]
    df = spark.createDataFrame(rows + rows[:50], "g long, asked long, arrived long, x double")
    got = known_before(df, df, "g", "asked", "arrived", "x", "known", copies=True, rows_per_bucket=rows_per_bucket)
    once = set(rows)
    for r in (found := got.collect()):
        told = [o[3] for o in once if o[0] == r.g and o[2] is not None and o[2] < r.asked and o != tuple(r)[:4]]
        assert (r.known_n, r.known_mean) == (len(told), pytest.approx(sum(told) / len(told)) if told else None)
    assert sorted(map(repr, (tuple(r)[:4] for r in found))) == sorted(map(repr, once))


def test_rating_histories_move_each_rating_once_for_users_and_once_for_items(spark):
    plan = ratings.rating_history_features(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_kolmogorov_tail(spark):
    values = spark.createDataFrame([(0.0,), (0.19,), (0.2,), (1.0,), (1.36,), (30.0,)], "z double")
    got = [r[0] for r in values.select(kolmogorov_survival(F.col("z"))).collect()]
    assert got[:2] == [1.0, 1.0] and got[2] == pytest.approx(1.0, abs=1e-9) and got[5] == 0.0
    # Published critical values: 27.0% lies above 1, 4.9% above 1.36.
    assert got[3] == pytest.approx(0.27, abs=1e-4) and got[4] == pytest.approx(0.0491, abs=1e-3)


def test_order_line_files_read_back(spark):
    out = tempfile.mkdtemp(prefix="order-lines-test-")
    points.order_line_training_set_write(spark, SMALL, out)
    examples = points.order_line_training_set(spark, SMALL)
    lines = spark.read.text(f"{out}/examples").select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("x").alias("path"), F.lit(1).cast("long").alias("line_no"),
        F.col("value").alias("line"))
    parsed = parse_libsvm(lines)
    assert parsed.quarantine.count() == 0
    back = parsed.good.select("label", F.transform("indices", lambda i: i + 1).alias("indices"), "values")
    assert back.exceptAll(examples.select("label", "indices", "values")).isEmpty()
    assert back.count() == examples.count()
    positions = [r[0] for r in spark.read.parquet(f"{out}/dictionary").select("position").orderBy("position").collect()]
    assert positions == list(range(3, 3 + len(positions)))


def test_calibrated_probabilities_keep_their_laws(spark):
    rows = learning.svm_calibrated_probabilities(spark, os.path.join(data_root(), "sf0.01")).orderBy("margin").collect()
    chances = [r.probability for r in rows]
    assert all(0 <= p <= 1 for p in chances) and chances == sorted(chances)
    known = [r for r in rows if r.part == "calibration"]
    assert sum(r.probability for r in known) == pytest.approx(sum(r.label for r in known))
    report = learning.svm_calibration_write(spark, SMALL, tempfile.mkdtemp(prefix="calibration-test-"))
    assert report["reloaded_equal"]
