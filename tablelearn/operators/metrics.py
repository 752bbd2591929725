"""Evaluation metrics over any scored table, each one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one(df: DataFrame, expr) -> float | None:
    return df.agg(expr.alias("m")).collect()[0]["m"]


def mse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float | None:
    """Mean squared error; None for an empty table."""
    return _one(df, F.avg((F.col(prediction) - F.col(label)) ** 2))


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float | None:
    return _one(df, F.sqrt(F.avg((F.col(prediction) - F.col(label)) ** 2)))


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float | None:
    """Share of rows whose prediction equals the label."""
    return _one(df, F.avg((F.col(prediction) == F.col(label)).cast("double")))


def error_rate(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float | None:
    return _one(df, F.avg((F.col(prediction) != F.col(label)).cast("double")))


def micro_precision(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float | None:
    """Micro-averaged precision from the confusion counts; equals accuracy."""
    confusion = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    r = confusion.agg(F.sum(F.when(F.col(label) == F.col(prediction), F.col("n"))).alias("hit"),
                      F.sum("n").alias("all")).collect()[0]
    return None if not r["all"] else (r["hit"] or 0) / r["all"]
