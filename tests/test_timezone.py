"""Calendar buckets are UTC whatever the session time zone."""

import os

import pytest

from tablelearn.plans import ratings, streams
from tests.compare import assert_same, data_root

JOBS = [
    (ratings.monthly_max_sum_by_item, ratings.MONTHLY_MAX_SUM_BY_ITEM_SQL),
    (ratings.global_rating_summary, ratings.GLOBAL_RATING_SUMMARY_SQL),
    (ratings.users_active_both_halves, ratings.USERS_ACTIVE_BOTH_HALVES_SQL),
    (streams.streaming_item_daily_stats, streams.STREAMING_ITEM_DAILY_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_utc_buckets_under_another_zone(spark, job, sql):
    data = os.path.join(data_root(), "sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = job(spark, data)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same(spark.createDataFrame(rows, df.schema), sql, data)
