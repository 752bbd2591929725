"""Column statistics, cross-product matrices, correlation and similarity.

Moment matrices are summed in one distributed pass: each partition forms its
partial X'X with NumPy inside ``mapInPandas`` and emits d*d cells, which Spark
sums by cell.  Only d x d summaries ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keyed_random import uniform
from tablelearn.functions.special import chi2_survival, chi2_survival_udf
from tablelearn.operators.rows import running_sums

SUMMARY_SCHEMA = ["max", "min", "mean", "variance", "l1", "l2", "nonzeros", "n"]


def column_summary(df: DataFrame, columns: dict[str, object], name_col: str, name_type: str = "string") -> DataFrame:
    """Per named column expression: max, min, mean, sample variance, L1, L2, non-zeros, count.

    Null and NaN values are left out; infinite ones count.  One aggregate pass computes every
    column; the result is unpivoted to one row per column.
    """
    aggs = []
    for idx, (name, expr) in enumerate(columns.items()):
        x = F.when(~F.isnan(expr), expr)
        aggs += [
            F.max(x).alias(f"c{idx}_max"), F.min(x).alias(f"c{idx}_min"), F.avg(x).alias(f"c{idx}_mean"),
            F.var_samp(x).alias(f"c{idx}_variance"), F.sum(F.abs(x)).alias(f"c{idx}_l1"),
            F.sqrt(F.sum(x * x)).alias(f"c{idx}_l2"), F.count(F.when(x != 0, 1)).alias(f"c{idx}_nonzeros"),
            F.count(x).alias(f"c{idx}_n"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for idx, name in enumerate(columns):
        rows.append(F.struct(
            F.lit(name).cast(name_type).alias(name_col),
            *[F.col(f"c{idx}_{s}").cast("double" if s not in ("nonzeros", "n") else "bigint").alias(s)
              for s in SUMMARY_SCHEMA],
        ))
    return wide.select(F.inline(F.array(*rows)))


def _cross_partials(extra: int, center: np.ndarray | None):
    def run(batches):
        total = None
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_v"].to_numpy()).astype("float64")
            if center is not None:
                x = x - center
            part = x.T @ x
            sums = x.sum(axis=0)
            n += x.shape[0]
            total = (part, sums) if total is None else (total[0] + part, total[1] + sums)
        if total is None:
            return
        g, s = total
        d = g.shape[0]
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame({
            "i": np.concatenate([ii.ravel(), np.arange(d), [-1]]).astype("int32"),
            "j": np.concatenate([jj.ravel(), np.full(d, -1), [-1]]).astype("int32"),
            "v": np.concatenate([g.ravel(), s, [float(n)]]),
        })
    return run


def cross_products(df: DataFrame, vector: str, extra_cols: Sequence[str] = (),
                   center: Sequence[float] | None = None) -> DataFrame:
    """Sums over rows of z z' for z = [vector, extra_cols] (minus ``center``).

    Returns long rows (i, j, v): cells of Z'Z for i, j >= 0, the column sums at
    j = -1, and the row count at i = j = -1.
    """
    z = F.col(vector) if not extra_cols else F.concat(F.col(vector), F.array(*[F.col(c).cast("double") for c in extra_cols]))
    c = None if center is None else np.asarray(center, dtype="float64")
    parts = df.select(z.alias("_v")).mapInPandas(_cross_partials(len(extra_cols), c), "i int, j int, v double")
    return parts.groupBy("i", "j").agg(F.sum("v").alias("v"))


def collect_moments(df: DataFrame, vector: str, d: int, extra_cols: Sequence[str] = (),
                    center: Sequence[float] | None = None):
    """(n, sums, Z'Z) as NumPy values from one distributed pass."""
    size = d + len(extra_cols)
    g = np.zeros((size, size))
    s = np.zeros(size)
    n = 0.0
    for r in cross_products(df, vector, extra_cols, center).collect():
        if r["i"] == -1 and r["j"] == -1:
            n = r["v"]
        elif r["j"] == -1:
            s[r["i"]] = r["v"]
        else:
            g[r["i"], r["j"]] = r["v"]
    return n, s, g


def gramian(df: DataFrame, vector: str) -> DataFrame:
    """A'A (not centred) in cell form (i, j, g)."""
    cp = cross_products(df, vector)
    return cp.where((F.col("i") >= 0) & (F.col("j") >= 0)).select("i", "j", F.col("v").alias("g"))


def covariance_matrix(df: DataFrame, vector: str, d: int) -> np.ndarray | None:
    """Sample covariance (divisor n - 1) from a mean pass and a centred pass."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(vector)[k]).alias(f"m{k}") for k in range(d)]).collect()[0]
    n = stats["n"]
    if n < 2:
        return None
    mean = np.array([stats[f"m{k}"] for k in range(d)])
    _, _, g = collect_moments(df, vector, d, center=mean)
    return g / (n - 1)


def matrix_cells(spark, m: np.ndarray | None, d: int, value: str, null_nan: bool = True) -> DataFrame:
    """A small d x d NumPy matrix as (i, j, value) rows; None gives nulls."""
    rows = []
    for i in range(d):
        for j in range(d):
            v = None if m is None else float(m[i, j])
            if v is not None and null_nan and math.isnan(v):
                v = None
            rows.append((i, j, v))
    return spark.createDataFrame(rows, f"i int, j int, {value} double")


def correlation_from_covariance(cov: np.ndarray | None) -> np.ndarray | None:
    if cov is None:
        return None
    sd = np.sqrt(np.diag(cov))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(sd, sd)
    corr[~np.isfinite(corr)] = np.nan
    np.fill_diagonal(corr, np.where(sd > 0, 1.0, np.nan))
    return corr


def average_ranks(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``ranks``: each element's 1-based rank in its dimension, ties averaged.

    Distinct values are ranked with their counts and joined back, so rows that share a
    value are never gathered.  ``key`` must be unique.
    """
    cells = df.select(key, F.posexplode(vector).alias("dim", "x"))
    counted = cells.groupBy("dim", "x").agg(F.count("*").alias("n"))
    place = F.col("dim") + 0.5 + F.atan("x") / math.pi
    ranked = running_sums(counted, "dim", ["x"], {"upto": F.col("n")}, place).select(
        "dim", "x", (F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))
    in_order = F.array_sort(F.collect_list(F.struct("dim", "rank")))
    return cells.join(ranked, ["dim", "x"]).groupBy(key).agg(in_order["rank"].alias("ranks"))


def spearman_matrix(df: DataFrame, key: str, vector: str, d: int) -> np.ndarray | None:
    """Spearman correlation: the Pearson correlation of average ranks, whose mean is known."""
    mean = np.full(d, (df.count() + 1) / 2)
    _, _, products = collect_moments(average_ranks(df, key, vector), "ranks", d, center=mean)
    return correlation_from_covariance(products)


def without_constants(df: DataFrame, vector: str, corr: np.ndarray | None, d: int) -> np.ndarray | None:
    """The correlation matrix with NaN for every pair that holds a constant dimension."""
    if corr is None:
        return None
    ends = [f(F.col(vector)[i]).alias(f"{f.__name__}{i}") for i in range(d) for f in (F.min, F.max)]
    row = df.agg(*ends).first()
    constant = np.array([row[2 * i] == row[2 * i + 1] for i in range(d)])
    return np.where(constant[:, None] | constant, np.nan, corr)


def cosine_from_gram(g: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.diag(g))
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = g / np.outer(norms, norms)
    cos[~np.isfinite(cos)] = np.nan
    return cos


Z_99 = 2.5758293035489


def dimsum_similarities(df: DataFrame, key: str, vector: str, d: int, threshold: float, seed: int = 7,
                        tolerance: float = 0.2, z: float = Z_99) -> DataFrame:
    """Sampled column cosine similarities (DIMSUM, Zadeh and Carlsson).

    Columns are first scaled by their largest magnitude, which leaves every
    cosine unchanged and puts entries in [-1, 1] as the method assumes.  With
    gamma = max(10 ln(d) / threshold, (z / tolerance)^2), a cell of column k is
    kept with probability min(1, sqrt(gamma) / |c_k|) and scaled by
    1 / min(sqrt(gamma), |c_k|); pair products of kept cells are summed.  The
    variance of each estimate is then at most 1 / gamma, so estimates lie
    within ``tolerance`` with the confidence of ``z`` (99% by default).  Draws
    are keyed by (key, column), so the estimate does not depend on
    partitioning.  Threshold 0 gives the exact values.
    """
    col = F.col(vector)
    row = df.agg(*[F.max(F.abs(col[k])).alias(f"m{k}") for k in range(d)],
                 *[F.sqrt(F.sum(col[k] * col[k])).alias(f"n{k}") for k in range(d)]).collect()[0]
    scale = np.array([row[f"m{k}"] or 0.0 for k in range(d)])
    scale = np.where(scale > 0, scale, 1.0)
    norms = np.array([row[f"n{k}"] or 0.0 for k in range(d)]) / scale
    if threshold <= 0:
        p = np.ones(d)
        q = norms.copy()
    else:
        gamma = max(10.0 * math.log(d) / threshold, (z / tolerance) ** 2)
        sg = math.sqrt(gamma)
        with np.errstate(divide="ignore"):
            p = np.minimum(1.0, np.where(norms > 0, sg / norms, 1.0))
        q = np.minimum(sg, norms)
    q_safe = np.where(q > 0, q, 1.0)

    def run(batches):
        total = np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_v"].to_numpy()).astype("float64") / scale
            u = np.vstack(pdf["_u"].to_numpy()).astype("float64")
            y = np.where(u < p, x / q_safe, 0.0)
            total += y.T @ y
        iu, ju = np.triu_indices(d, 1)
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "v": total[iu, ju]})

    draws = F.transform(F.sequence(F.lit(0), F.lit(d - 1)),
                        lambda k: uniform(F.concat_ws(":", F.col(key).cast("string"), k.cast("string")), seed))
    parts = df.select(F.col(vector).alias("_v"), draws.alias("_u")).mapInPandas(run, "i int, j int, v double")
    zero_cols = [k for k in range(d) if norms[k] == 0]
    est = parts.groupBy("i", "j").agg(F.sum("v").alias("cosine"))
    if zero_cols:
        est = est.withColumn("cosine", F.when(F.col("i").isin(zero_cols) | F.col("j").isin(zero_cols), None)
                             .otherwise(F.col("cosine")))
    return est


def goodness_of_fit(counts: DataFrame, observed: str = "observed") -> DataFrame:
    """Chi-squared goodness of fit of category counts against equal shares.

    ``counts`` has one row per category.  With k categories and total n the
    statistic is sum (o - n/k)^2 / (n/k) = (k * sum o^2 - n^2) / n, computed
    in exact decimal arithmetic; the p-value is the chi-squared upper tail.
    """
    o = F.col(observed).cast("decimal(38,0)")
    t = counts.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(o).alias("n"),
        F.sum(o * o).alias("s2"),
    )
    stat = F.when(F.col("n") > 0, (F.col("k") * F.col("s2") - F.col("n") * F.col("n")).cast("double") / F.col("n").cast("double"))
    dof = (F.col("k") - 1).cast("int")
    return t.select(stat.alias("statistic"), dof.alias("dof"), F.col("n").cast("bigint").alias("n")).select(
        "statistic", "dof",
        F.when(F.col("dof") > 0, chi2_survival_udf("statistic", F.col("dof").cast("double"))).alias("p_value"),
        "n",
    )


def independence_tests(df: DataFrame, vector: str, category: str, d: int) -> list[tuple[int, float, int, float]]:
    """Chi-squared tests of whether a position is above 0 independently of the category.

    One pass counts the rows and the positive values of all ``d`` positions per category;
    only these counts reach the driver.  Returns (position, statistic, degrees of freedom,
    upper tail); with a single category or presence value nothing can depend: 0, 0 and 1.
    """
    above = F.array(*(F.count_if(F.col(vector)[k] > 0) for k in range(d)))
    counted = df.groupBy(category).agg(F.count("*").alias("n"), above.alias("above")).collect()
    if not counted:
        return []
    rows = np.array([r["n"] for r in counted], float)
    present = np.array([r["above"] for r in counted], float)
    cells = np.stack([present, rows[:, None] - present])
    expected = cells.sum(axis=1, keepdims=True) * (rows / rows.sum())[:, None]
    parts = np.divide((cells - expected) ** 2, expected, out=np.zeros_like(cells), where=expected > 0)
    tests = []
    for k, statistic in enumerate(parts.sum(axis=(0, 1)).tolist()):
        dof = (int((cells[:, :, k].sum(axis=1) > 0).sum()) - 1) * (len(rows) - 1)
        tail = chi2_survival(statistic, dof) if dof else 1.0
        tests.append((k, statistic if dof else 0.0, dof, tail if tail >= 1e-300 else 0.0))
    return tests
