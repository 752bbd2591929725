"""Plan shape: relational jobs stay in the JVM and push work into the scan."""

import os

import pytest

from tablelearn.plans import matrices, ratings, vectors
from tests.compare import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ratings.rating_totals_by_user, ratings.monthly_max_sum_by_item, ratings.cogroup_items,
    ratings.consecutive_rating_pairs, vectors.vec_round, vectors.batch_vector_deltas, matrices.mat_sum,
])
def test_no_python_in_relational_jobs(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = ratings.rating_totals_by_user(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan
