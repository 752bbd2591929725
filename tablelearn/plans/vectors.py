"""Per-vector jobs over the measurement vectors (``dense_vectors``).

A measurement vector is valid when it has exactly 6 finite numbers.  Rows
with one vec_id are copies, so dropping repeats by vec_id keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.functions.checks import finite_vector
from tablelearn.operators.rows import pair_with_previous
from tablelearn.sources.tables import read_table

WIDTH = 6
DOT_WEIGHTS = [1, 2, 3, 4, 5, 6]


def measurement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measurement rows with copies removed."""
    return read_table(spark, data_dir, "dense_vectors").dropDuplicates(["vec_id"])


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct measurement vectors with exactly 6 finite numbers."""
    return (
        read_table(spark, data_dir, "dense_vectors")
        .where(finite_vector("features", WIDTH))
        .dropDuplicates(["vec_id"])
    )


VALID_VECTORS_CTE = """dv AS (
  SELECT DISTINCT ON (vec_id) vec_id, batch, observed_at, features FROM dense_vectors
  WHERE len(features) = 6 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))))"""


def vec_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ragged vectors repaired to width 6 by truncating or zero-filling."""
    rows = measurement_rows(spark, data_dir).where(F.col("features").isNotNull())
    return rows.select("vec_id", V.fit_width("features", WIDTH).alias("features"),
                       F.size("features").alias("original_width"))


VEC_BUILD_SQL = """
WITH d AS (SELECT DISTINCT ON (vec_id) vec_id, features FROM dense_vectors WHERE features IS NOT NULL)
SELECT vec_id,
       CASE WHEN len(features) >= 6 THEN features[1:6]
            ELSE list_concat(features, list_transform(range(6 - len(features)), lambda x: 0.0::DOUBLE)) END AS features,
       CAST(len(features) AS INTEGER) AS original_width
FROM d
"""


def vec_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """First element and last element (index -1) of every non-empty vector."""
    rows = measurement_rows(spark, data_dir).where(F.size("features") > 0)
    return rows.select("vec_id", V.get("features", 0).alias("first"), V.get("features", -1).alias("last"))


VEC_GET_SQL = """
WITH d AS (SELECT DISTINCT ON (vec_id) vec_id, features FROM dense_vectors WHERE len(features) > 0)
SELECT vec_id, features[1] AS first, features[-1] AS last FROM d
"""


def vec_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive, reversed, strided and open-ended slices."""
    v = valid_vectors(spark, data_dir)
    return v.select(
        "vec_id",
        V.slice_inclusive("features", 1, 4).alias("middle"),
        V.slice_inclusive("features", 5, 0, -1).alias("reversed"),
        V.slice_inclusive("features", 0, 4, 2).alias("even"),
        V.slice_inclusive("features", 1, -1).alias("tail"),
    )


VEC_SLICE_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, features[2:5] AS middle, list_reverse(features) AS reversed,
       [features[1], features[3], features[5]] AS even, features[2:] AS tail FROM dv
"""


def vec_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements 1..2 set to 5.0 and elements 3..5 set to 1, 2, 3."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.assign(V.assign("features", 1, 2, 5.0), 3, 5, [1.0, 2.0, 3.0]).alias("features"))


VEC_ASSIGN_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, [features[1], 5.0, 5.0, 1.0, 2.0, 3.0] AS features FROM dv
"""


def vec_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6 features followed by the batch number."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.concat("features", F.array(F.col("batch").cast("double"))).alias("combined"))


VEC_CONCAT_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_concat(features, [CAST(batch AS DOUBLE)]) AS combined FROM dv
"""


def vec_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product with the weights 1..6 and with itself."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.dot_constant("features", DOT_WEIGHTS).alias("weighted"),
                    V.squared_norm("features").alias("squared_norm"))


VEC_DOT_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_dot_product(features, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) AS weighted,
       list_dot_product(features, features) AS squared_norm FROM dv
"""


def vec_cumsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive running sums along each vector."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.cumulative_sum("features").alias("cumulative"))


VEC_CUMSUM_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_transform(range(1, 7), lambda k: list_sum(features[1:k])) AS cumulative FROM dv
"""


def vec_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """And, or and not of the masks x > 0 and x > 1."""
    v = valid_vectors(spark, data_dir)
    a = F.transform("features", lambda x: x > 0)
    b = F.transform("features", lambda x: x > 1)
    return v.select("vec_id", V.logical_and(a, b).alias("both"), V.logical_or(a, b).alias("either"),
                    V.logical_not(a).alias("negated"))


VEC_LOGIC_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_transform(features, lambda x: x > 0 AND x > 1) AS both,
       list_transform(features, lambda x: x > 0 OR x > 1) AS either,
       list_transform(features, lambda x: NOT (x > 0)) AS negated FROM dv
"""


def vec_any_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any, and whether all, elements are non-zero."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.any_nonzero("features").alias("any_nonzero"),
                    V.all_nonzero("features").alias("all_nonzero"))


VEC_ANY_ALL_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_bool_or(list_transform(features, lambda x: x <> 0)) AS any_nonzero,
       list_bool_and(list_transform(features, lambda x: x <> 0)) AS all_nonzero FROM dv
"""


def vec_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-up rounding, ceiling and floor, kept as doubles."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.round_half_up("features").alias("rounded"),
                    V.ceiling("features").alias("ceiling"), V.floor("features").alias("floor"))


VEC_ROUND_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_transform(features, lambda x: floor(x + 0.5)) AS rounded,
       list_transform(features, lambda x: ceil(x)) AS ceiling, list_transform(features, lambda x: floor(x)) AS floor FROM dv
"""


def vec_sign_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sign (-1, 0, 1) and absolute value."""
    v = valid_vectors(spark, data_dir)
    return v.select("vec_id", V.sign("features").alias("sign"), V.magnitude("features").alias("magnitude"))


VEC_SIGN_ABS_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vec_id, list_transform(features, lambda x: CAST(sign(x) AS DOUBLE)) AS sign,
       list_transform(features, lambda x: abs(x)) AS magnitude FROM dv
"""


def batch_vector_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each load batch, each vector minus the previous one in time.

    Batches are few and large, so each is split into ranges of time.
    """
    v = valid_vectors(spark, data_dir)
    paired = pair_with_previous(v, "batch", "observed_at", ["observed_at", "vec_id"], ["vec_id", "features"])
    return paired.where(F.col("seq") > 1).select(
        "batch", "vec_id", "prev_vec_id",
        F.zip_with("features", "prev_features", lambda x, y: x - y).alias("delta"),
    )


BATCH_VECTOR_DELTAS_SQL = f"""
WITH {VALID_VECTORS_CTE},
p AS (SELECT batch, vec_id, features, lag(vec_id) OVER w AS prev_vec_id, lag(features) OVER w AS prev
      FROM dv WINDOW w AS (PARTITION BY batch ORDER BY observed_at, vec_id))
SELECT batch, vec_id, prev_vec_id, list_transform(range(1, 7), lambda k: features[k] - prev[k]) AS delta
FROM p WHERE prev_vec_id IS NOT NULL
"""


INLINE_CENTROIDS = 1_000


def vector_batch_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every valid vector to every non-empty batch's centroid.

    Centroids are one mean vector per batch.  Up to 1,000 of them are inlined
    into the scan as a literal array, so the pairing is a map-side expansion
    with no join; with more, Spark chooses how to pair them.  The output is
    every pair by definition, so it grows as vectors times batches.
    """
    v = valid_vectors(spark, data_dir)
    sums = v.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("features")[k]).alias(f"s{k}") for k in range(WIDTH)],
    )
    centroid_cols = [(F.col(f"s{k}") / F.col("n")).alias(f"c{k}") for k in range(WIDTH)]
    if sums.count() > INLINE_CENTROIDS:
        centres = sums.select("batch", F.array(*centroid_cols).alias("c"))
        pairs = v.select("vec_id", "features").crossJoin(centres)
        return pairs.select("vec_id", "batch", F.sqrt(V.squared_distance("features", "c")).alias("distance"))
    rows = sums.collect()
    centroids = F.array(*[
        F.struct(F.lit(r["batch"]).alias("batch"),
                 F.array(*[F.lit(r[f"s{k}"] / r["n"]) for k in range(WIDTH)]).alias("c"))
        for r in rows
    ]) if rows else F.array().cast("array<struct<batch:int,c:array<double>>>")
    pairs = v.select("vec_id", "features", F.explode(centroids).alias("_c"))
    return pairs.select(
        "vec_id", F.col("_c.batch").cast("int").alias("batch"),
        F.sqrt(V.squared_distance("features", "_c.c")).alias("distance"),
    )


VECTOR_BATCH_CENTROID_DISTANCES_SQL = f"""
WITH {VALID_VECTORS_CTE},
c AS (SELECT batch, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
                     avg(features[6])] AS centre FROM dv GROUP BY batch)
SELECT dv.vec_id, c.batch, sqrt(list_sum(list_transform(range(1, 7), lambda k: (dv.features[k] - c.centre[k]) ^ 2)))
       AS distance
FROM dv CROSS JOIN c
"""
