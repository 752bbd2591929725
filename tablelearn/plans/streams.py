"""Run the streaming jobs to completion over a ratings table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.session import new_work_dir, remove_own_folder
from tablelearn.sources.tables import table_path
from tablelearn.streaming import ratings_stream as rs


def streaming_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table after consuming the whole ratings stream."""
    work = new_work_dir(spark, "current-ratings")
    q = rs.start_current_ratings(spark, table_path(data_dir, "ratings"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    result = rs.read_current_ratings(spark, f"{work}/table").checkpoint()
    remove_own_folder(spark, work)
    return result


STREAMING_CURRENT_RATINGS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS r
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT user_id, item_id, rating, rated_at, loaded_at FROM v WHERE r = 1
"""


def streaming_item_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item daily counts and means after consuming the whole ratings stream."""
    work = new_work_dir(spark, "item-daily")
    for q in rs.start_item_daily_stats(spark, table_path(data_dir, "ratings"), f"{work}/table", f"{work}/late",
                                       f"{work}/checkpoint"):
        q.awaitTermination()
    result = rs.read_item_daily_stats(spark, f"{work}/table").checkpoint()
    remove_own_folder(spark, work)
    return result


STREAMING_ITEM_DAILY_STATS_SQL = """
SELECT item_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(rating) AS total, avg(rating) AS mean
FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 AND loaded_at - rated_at <= INTERVAL 7 DAY
GROUP BY item_id, day
"""
