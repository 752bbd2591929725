"""Distributed generators of stand-in tables and integer ranges.

Every random value is a keyed draw (see ``functions.keyed_random``), so the
same parameters and seed give the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed_random import key_string, normal, uniform



def _partitions(spark: SparkSession, n: int, rows_per_partition: int = 1_000_000) -> int:
    return max(spark.sparkContext.defaultParallelism, n // rows_per_partition + 1)


def integer_range(spark: SparkSession, start: int, step: int, count: int, slices: int) -> DataFrame:
    """``count`` values start, start + step, ... over ``slices`` partitions as column ``id``."""
    if step == 0:
        raise ValueError("step must not be zero")
    # Decimals, since the steps may reach the last 64-bit value and beyond the range's end.
    value = F.col("id").cast("decimal(20,0)") * F.lit(step).cast("decimal(19,0)") + F.lit(start)
    return spark.range(0, max(0, count), 1, slices).select(value.cast("bigint").alias("id"))


def clusters(spark: SparkSession, n: int, k: int, d: int, r: float, seed: int) -> DataFrame:
    """n points: point i belongs to cluster i mod k, centre plus standard normal noise."""
    centres = F.array(*[
        F.array(*[normal(key_string("centre", c, j), seed) * r for j in range(d)]) for c in range(k)
    ])
    base = spark.range(0, n, 1, _partitions(spark, n)).withColumn("cluster", (F.col("id") % k).cast("int"))
    feats = F.transform(
        F.sequence(F.lit(0), F.lit(d - 1)),
        lambda j: F.element_at(F.element_at(centres, F.col("cluster") + 1), j + 1)
        + normal(F.concat_ws(":", F.lit("point"), F.col("id").cast("string"), j.cast("string")), seed),
    )
    return base.select("id", "cluster", feats.alias("features"))


def linear(spark: SparkSession, n: int, d: int, eps: float, intercept: float, seed: int) -> DataFrame:
    """n rows with uniform [-1, 1] features and label w.x + intercept + eps * noise."""
    w = [uniform(key_string("weight", j), seed) - 0.5 for j in range(d)]
    base = spark.range(0, n, 1, _partitions(spark, n))
    feats = F.array(*[
        uniform(F.concat_ws(":", F.lit("x"), F.col("id").cast("string"), F.lit(str(j))), seed) * 2.0 - 1.0
        for j in range(d)
    ])
    with_x = base.select("id", feats.alias("features"))
    dot = sum((F.col("features")[j] * w[j] for j in range(d)), F.lit(0.0))
    noise = normal(F.concat_ws(":", F.lit("noise"), F.col("id").cast("string")), seed)
    return with_x.select("id", (dot + intercept + eps * noise).alias("label"), "features")


def logistic(spark: SparkSession, n: int, d: int, eps: float, prob_one: float, seed: int) -> DataFrame:
    """n rows: label 1 with probability prob_one; features normal noise plus label * eps."""
    base = spark.range(0, n, 1, _partitions(spark, n))
    label = F.when(uniform(F.concat_ws(":", F.lit("label"), F.col("id").cast("string")), seed) < prob_one, 1.0).otherwise(0.0)
    with_label = base.select("id", label.alias("label"))
    feats = F.array(*[
        normal(F.concat_ws(":", F.lit("x"), F.col("id").cast("string"), F.lit(str(j))), seed) + F.col("label") * eps
        for j in range(d)
    ])
    return with_label.select("id", "label", feats.alias("features"))
