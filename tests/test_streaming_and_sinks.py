"""Restarts of the streaming jobs and reruns of the idempotent writers."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelearn.plans.ingest import ingest_rating_files_job
from tablelearn.plans.ratings import merge_current, ratings, upsert_current_ratings
from tablelearn.streaming import ratings_stream as rs
from tests.compare import data_root


def _split_by_arrival(spark, parts, folder):
    r = ratings(spark, os.path.join(data_root(), "sf0.001"))
    # A small test table: one ordered window is fine here.
    ordered = r.withColumn("_b", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for b in range(1, parts + 1):
        p = os.path.join(folder, f"part-{b:03d}")
        ordered.where(F.col("_b") == b).drop("_b").write.parquet(p)
        paths.append(p)
    return r, paths


def test_current_ratings_stream_restarts_without_loss(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    r, paths = _split_by_arrival(spark, 3, os.path.join(work, "staging"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    for p in paths[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
    table, cp = os.path.join(work, "table"), os.path.join(work, "cp")
    rs.start_current_ratings(spark, source, table, cp).awaitTermination()
    for f in os.listdir(paths[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(paths[2], f), os.path.join(source, f"{os.path.basename(paths[2])}-{f}"))
    rs.start_current_ratings(spark, source, table, cp).awaitTermination()
    got = sorted(rs.read_current_ratings(spark, table).collect())
    want = sorted(merge_current(r).drop("n_events").collect())
    assert got == want


def test_upsert_is_order_independent(spark):
    work = tempfile.mkdtemp(prefix="upsert-test-")
    r = ratings(spark, os.path.join(data_root(), "sf0.001"))
    first, second = r.randomSplit([0.5, 0.5], 1)
    upsert_current_ratings(spark, second, os.path.join(work, "a"))
    upsert_current_ratings(spark, first, os.path.join(work, "a"))
    a = spark.read.parquet(os.path.join(work, "a", "v1"))
    assert sorted(a.collect()) == sorted(merge_current(r).collect())


def test_ingest_rerun_loads_each_line_once(spark):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    data = os.path.join(data_root(), "sf0.001")
    first = ingest_rating_files_job(spark, data, out)
    second = ingest_rating_files_job(spark, data, out)
    assert first["loaded"] > 0 and second == {"loaded": 0, "quarantined": 0}
    loaded = spark.read.parquet(os.path.join(out, "ratings"))
    assert loaded.count() == loaded.select("line_id").distinct().count() == first["loaded"]


def test_item_daily_stream_sets_late_rows_aside(spark):
    work = tempfile.mkdtemp(prefix="daily-test-")
    r, paths = _split_by_arrival(spark, 2, os.path.join(work, "staging"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, late, cp = (os.path.join(work, x) for x in ("table", "late", "cp"))
    for step, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{step}-{f}"))
        for q in rs.start_item_daily_stats(spark, source, table, late, cp):
            q.awaitTermination()
    got = sorted((row["item_id"], row["day"], row["n"], round(row["total"], 6))
                 for row in rs.read_item_daily_stats(spark, table).collect())
    valid = r.where("rating between 1 and 5")
    lag = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    on_time = valid.where(lag <= 7 * 86_400_000_000)
    want = sorted((row["item_id"], row["day"], row["n"], round(row["t"], 6)) for row in on_time.groupBy(
        "item_id", F.to_date(F.from_utc_timestamp("rated_at", "UTC")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("t")).collect())
    assert got == want
    assert spark.read.parquet(late).count() == valid.where(lag > 7 * 86_400_000_000).count()
