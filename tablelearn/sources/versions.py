"""Numbered table versions with commit markers on any Hadoop file system.

A writer stores version ``n`` under ``<table>/v<n>`` and then creates the
empty marker ``<table>/_commits/<n>``.  Readers take the highest committed
version, so a writer stopped mid-way never exposes a partial version.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The highest committed version number, or None for a new table."""
    fs, _, jvm = _fs(spark, table_dir)
    commits = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/_commits")
    if not fs.exists(commits):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    numbers = [int(n) for n in names if n.isdigit()]
    return max(numbers) if numbers else None


def commit_version(spark: SparkSession, table_dir: str, version: int) -> None:
    """Mark ``version`` as complete."""
    fs, _, jvm = _fs(spark, table_dir)
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/_commits/{version}")
    fs.create(marker, True).close()
