"""Idempotent writers: a rerun or restart loads each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def append_unseen(spark: SparkSession, df: DataFrame, table_dir: str, key: str) -> int:
    """Append the rows whose ``key`` is not in the table yet; returns rows added.

    Spark commits a write job as a whole, so a stopped append leaves no
    visible rows and the next run adds them.
    """
    if path_exists(spark, table_dir):
        seen = spark.read.parquet(table_dir).select(key)
        df = df.join(seen, key, "left_anti")
    df = df.persist()
    added = df.count()
    df.write.mode("append").parquet(table_dir)
    df.unpersist()
    return added
