"""Distributed matrices in cell form: one row ``(i, j, v)`` per cell.

Rows of a matrix come from a table of vectors numbered 0..m-1 by a unique
key, without a single-task global window.  Every operation returns a new
table; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keyed_random import key_string, uniform
from tablelearn.operators.rows import index_by_key


def rows_to_cells(df: DataFrame, key: str, values: str, keep_key: bool = False, n: int | None = None) -> DataFrame:
    """Number rows by ``key`` and emit one cell per element (zeros included)."""
    numbered = index_by_key(df.select(key, values), key, "i", n=n)
    return numbered.select("i", key, F.posexplode(values).alias("pos", "col")).select(
        "i", F.col("pos").cast("bigint").alias("j"), F.col("col").alias("v"), *([key] if keep_key else [])
    )


def generate(spark, m: int, n: int, kinds=("zeros", "identity", "index")) -> DataFrame:
    """Zero, identity and index-function (v = i*n + j) matrices of shape m x n."""
    cells = m * n
    parts = max(spark.sparkContext.defaultParallelism, cells * len(kinds) // 4_000_000 + 1)
    base = spark.range(0, cells, 1, parts).select(
        (F.col("id") / n).cast("bigint").alias("i"), (F.col("id") % n).alias("j")
    )
    kind = F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")
    v = (
        F.when(F.col("kind") == "zeros", F.lit(0.0))
        .when(F.col("kind") == "identity", F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
        .otherwise((F.col("i") * n + F.col("j")).cast("double"))
    )
    return base.select(kind, "i", "j").select("kind", "i", "j", v.alias("v"))


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def reshape(cells: DataFrame, m: int, new_rows: int) -> DataFrame:
    """Column-major reshape of an m-row matrix to ``new_rows`` rows."""
    p = F.col("j") * m + F.col("i")
    return cells.select((p % new_rows).alias("i"), (p / new_rows).cast("bigint").alias("j"), "v")


def triangles(cells: DataFrame) -> DataFrame:
    """Cells of the lower and the upper triangle, named by ``part``; the diagonal is in both."""
    parts = F.array(F.when(F.col("i") >= F.col("j"), F.lit("lower")), F.when(F.col("i") <= F.col("j"), F.lit("upper")))
    return cells.select(F.explode(F.array_compact(parts)).alias("part"), "i", "j", "v")


def diagonal(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("i") == F.col("j")).select(F.col("i").alias("k"), "v")


def diagonal_matrix(diag: DataFrame, d: int) -> DataFrame:
    """The d x d matrix with ``diag`` (k, v) on its diagonal and zeros elsewhere."""
    return diag.select("k", "v", F.explode(F.sequence(F.lit(0), F.lit(d - 1))).alias("j")).select(
        F.col("k").alias("i"), F.col("j").cast("bigint").alias("j"),
        F.when(F.col("k") == F.col("j"), F.col("v")).otherwise(0.0).alias("v"),
    )


def assign_block(cells: DataFrame, rows: tuple | None, cols: tuple | None, value: float) -> DataFrame:
    """Set the cells in the inclusive row and column ranges (None = all) to ``value``."""
    inside = F.lit(True)
    if rows is not None:
        inside = inside & F.col("i").between(*rows)
    if cols is not None:
        inside = inside & F.col("j").between(*cols)
    return cells.select("i", "j", F.when(inside, F.lit(float(value))).otherwise(F.col("v")).alias("v"))


def stack_with(cells: DataFrame, other: Column, m: int, n: int) -> DataFrame:
    """An m x n matrix beside and above one of the same shape whose cells are ``other``."""
    i, j, v = F.col("i"), F.col("j"), F.col("v")
    places = [("horizontal", i, j, v), ("horizontal", i, j + n, other), ("vertical", i, j, v), ("vertical", i + m, j, other)]
    stacked = F.array(
        *[F.struct(F.lit(k).alias("kind"), r.alias("i"), c.alias("j"), x.alias("v")) for k, r, c, x in places]
    )
    return cells.select(F.inline(stacked))


def argmax(cells: DataFrame) -> DataFrame:
    """The largest cell; ties go to the smallest column, then the smallest row."""
    return cells.orderBy(F.col("v").desc(), F.col("j").asc(), F.col("i").asc()).limit(1).select("v", "i", "j")


def trace(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("i") == F.col("j")).agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("trace"))


def random_cells(spark, m: int, n: int, seed: int) -> DataFrame:
    """An m x n matrix of uniform draws that depend on the seed and the cell's place alone."""
    parts = max(spark.sparkContext.defaultParallelism, m * n // 4_000_000 + 1)
    cells = spark.range(0, m * n, 1, parts).select((F.col("id") / n).cast("bigint").alias("i"), (F.col("id") % n).alias("j"))
    return cells.withColumn("v", uniform(key_string(F.col("i"), F.col("j")), seed))


def side_by_side(a: DataFrame, b: DataFrame, keys: list[str], missing: float = 0.0) -> DataFrame:
    """The cells of two sparse matrices as ``a`` and ``b``, one row per cell that either has."""
    cells = a.withColumnRenamed("v", "a").join(b.withColumnRenamed("v", "b"), keys, "full_outer")
    return cells.select(*keys, *(F.coalesce(side, F.lit(missing)).alias(side) for side in ("a", "b")))


def cells_to_rows(cells: DataFrame, width: int, missing: float = 0.0) -> DataFrame:
    """One array ``features`` of ``width`` values per row that has a cell, in column order."""
    held = cells.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("_cells"))
    columns = F.sequence(F.lit(0), F.lit(width - 1))
    values = F.transform(columns, lambda j: F.coalesce(F.try_element_at("_cells", j.cast("bigint")), F.lit(missing)))
    return held.select("i", values.alias("features"))
