"""Inputs at the edge of what the jobs accept, on small tables made up for each test."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.functions.checks import matches
from tablelearn.operators import stats
from tablelearn.plans import learning, streams
from tablelearn.plans.ratings import merge_current, ratings
from tablelearn.plans.statistics import corr_pearson, corr_spearman
from tablelearn.sources.generate import integer_range
from tests.compare import data_root


@pytest.fixture(scope="module")
def folder_tables(spark):
    """Ratings stored as a folder of files, the newest rows in the file that is read first."""
    folder = tempfile.mkdtemp(prefix="folder-tables-")
    r = ratings(spark, os.path.join(data_root(), "sf0.001"))
    cuts = r.approxQuantile("user_id", [0.3, 0.7], 0.01)
    for part in (r.where(F.col("user_id") > cuts[1]), r.where(F.col("user_id") <= cuts[1])):
        part.orderBy(F.desc("loaded_at")).coalesce(2).write.mode("append").parquet(f"{folder}/ratings.parquet")
    return folder, r


def test_streams_read_a_folder_table_completely(spark, folder_tables):
    folder, r = folder_tables
    got = streams.streaming_current_ratings(spark, folder)
    assert sorted(got.collect()) == sorted(merge_current(r).drop("n_events").collect())
    on_time = r.where("rating between 1 and 5").where(
        F.col("loaded_at") - F.col("rated_at") <= F.lit(dt.timedelta(days=7)))
    days = streams.streaming_item_daily_stats(spark, folder)
    assert days.agg(F.sum("n")).first()[0] == on_time.count()


def test_naive_bayes_keeps_labels_with_a_missing_class(spark):
    folder = tempfile.mkdtemp(prefix="two-classes-")
    rows = [(i, float(i % 2 * 2), [float(9 * (i % 2 == k % 2)) for k in range(24)]) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, category double, counts array<double>").write.parquet(
        f"{folder}/term_counts.parquet")
    found = learning.naive_bayes_job(spark, folder).collect()
    assert found and all(r.prediction == r.category for r in found)


def test_factorisation_takes_ids_above_32_bits(spark):
    rows = [(2**40 + u, 2**41 + i, float(1 + (u + i) % 5)) for u in range(12) for i in range(9)]
    pairs = spark.createDataFrame(rows, "u long, i long, rating double")
    scored = learning.als_predictions(pairs, pairs, "u", "i", "rating")
    assert [t for _, t in scored.dtypes[:2]] == ["bigint", "bigint"]
    assert {(r.u, r.i) for r in scored.collect()} == {r[:2] for r in rows}


def test_patterns_match_to_the_very_end(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("12\u0085",)], "t string")
    assert [r[0] for r in df.select(matches("t", "[0-9]+")).collect()] == [True, False, False, False]


def test_constant_dimensions_have_no_correlation(spark):
    folder = tempfile.mkdtemp(prefix="constant-")
    draw = np.random.default_rng(1).normal(size=(50, 6))
    draw[:, 2], draw[:, 3] = 0.1, abs(draw[:, 3])
    rows = [(i, 0, dt.datetime(2026, 1, 1), row.tolist()) for i, row in enumerate(draw)]
    spark.createDataFrame(rows, "vec_id long, batch int, observed_at timestamp, features array<double>").write.parquet(
        f"{folder}/dense_vectors.parquet")
    for job in (corr_pearson, corr_spearman):
        for r in job(spark, folder).collect():
            assert (r["corr"] is None) == (2 in (r.i, r.j))


def test_infinite_values_count(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("nan"),), (None,)], "x double")
    row = stats.column_summary(df, {"x": F.col("x")}, "name").first()
    assert (row["n"], row["max"]) == (2, float("inf"))


def test_range_reaches_the_last_64_bit_value(spark):
    got = [r.id for r in integer_range(spark, 2**63 - 5, 2, 3, 2).collect()]
    assert got == [2**63 - 5, 2**63 - 3, 2**63 - 1]
