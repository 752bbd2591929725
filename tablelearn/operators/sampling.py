"""Seeded sampling whose result does not depend on partitioning.

Every row gets a keyed uniform draw.  Tables without a unique key number the
copies of identical rows first, so each copy is still drawn independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.keyed_random import uniform


def row_key(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``_row_key``: the row's values plus its copy number among identical rows."""
    cols = list(cols or df.columns)
    rendered = []
    for f in df.select(*cols).schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.unix_micros(c)
        rendered.append(F.coalesce(c.cast("string"), F.lit("null")))
    w = Window.partitionBy(*cols).orderBy(*cols)
    copy = F.row_number().over(w)
    return df.withColumn("_row_key", F.concat_ws(":", *rendered, copy.cast("string")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``key`` names a column (or a stored-row identity) that is unique per row;
    without one, copies of identical rows are numbered first.
    """
    if key is not None:
        return df.where(uniform(F.col(key), seed) < fraction)
    keyed = row_key(df)
    return keyed.where(uniform(F.col("_row_key"), seed) < fraction).drop("_row_key")


def stored_row_key(file_col: str = "_file", row_col: str = "_row") -> "F.Column":
    """'<file name>:<row index>': the identity of a stored row."""
    return F.concat_ws(":", F.col(file_col), F.col(row_col).cast("string"))


def draw_positions(total: int, n: int, seed: int) -> list[int]:
    """Row numbers floor(u(d) * total) of draws d = 0..n-1 (keyed, as ``uniform``)."""
    import hashlib

    out = []
    for d in range(n):
        digest = hashlib.md5(f"{seed}:{d}".encode()).hexdigest()
        out.append(int((int(digest[:8], 16) + 0.5) / 4294967296.0 * total))
    return out


def take_from_files(df: DataFrame, n: int, seed: int, draw_col: str = "draw",
                    file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Exactly ``n`` uniform draws with replacement from a table read with row positions.

    Stored rows are numbered by file (in name order) and row index, using one
    small per-file count; each draw's number maps to a (file, row) pair on the
    driver, and one join with the n draws fetches the rows.
    """
    import bisect

    spark = df.sparkSession
    counts = sorted((r[0], r[1]) for r in df.groupBy(file_col).count().collect())
    total = sum(c for _, c in counts)
    if total == 0 or n <= 0:
        return df.limit(0).withColumn(draw_col, F.lit(None).cast("int"))
    starts, acc = [], 0
    for _, c in counts:
        starts.append(acc)
        acc += c
    picks = []
    for d, g in enumerate(draw_positions(total, n, seed)):
        f = bisect.bisect_right(starts, g) - 1
        picks.append((d, counts[f][0], g - starts[f]))
    draws = spark.createDataFrame(picks, f"{draw_col} int, {file_col} string, {row_col} long")
    return df.join(draws, [file_col, row_col])


def split_column(key, weights: Sequence[float], seed: int) -> "F.Column":
    """The 0-based part index of a weighted seeded split, from a keyed draw."""
    total = float(sum(weights))
    u = uniform(key if not isinstance(key, str) else F.col(key), seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < bounds[i], F.lit(i)).otherwise(expr)
    return expr.cast("int")


def random_split(df: DataFrame, key: str, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint parts covering ``df``; each row lands in part i with weight i."""
    tagged = df.withColumn("_part", split_column(key, weights, seed))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(len(weights))]
