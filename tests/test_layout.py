"""Partition layout never changes a result."""

import os
import tempfile

import pytest

from tablelearn.plans import matrices, points, ratings, vectors
from tests.compare import _key, _norm, data_root

JOBS = [
    ratings.sample_ratings, ratings.take_sample, ratings.ratings_sorted, ratings.consecutive_rating_pairs,
    ratings.udaf_rating_spread, ratings.items_by_user, points.index_rows, points.random_split_points,
    vectors.batch_vector_deltas, matrices.mat_from_rows,
]
TABLES = ["ratings", "weighted_points", "regression_points", "dense_vectors"]


@pytest.fixture(scope="module")
def split_copy(spark):
    """The sf0.01 tables rewritten as several files each."""
    folder = tempfile.mkdtemp(prefix="layout-")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root(), "sf0.01", f"{t}.parquet")).repartition(6) \
            .write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def _rows(df):
    return sorted((tuple(_norm(x, 9) for x in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_layouts(spark, split_copy, job):
    base = _rows(job(spark, split_copy))
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        other = _rows(job(spark, split_copy))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert base == other
