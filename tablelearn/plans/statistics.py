"""Statistics and linear algebra over the measurement matrix and other tables.

Valid measurement vectors have exactly 6 finite numbers (copies once).  Every
matrix result is returned in cell form ``(i, j, value)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.checks import finite_vector, is_finite
from tablelearn.functions.special import kolmogorov_survival
from tablelearn.functions.timeparts import utc_month
from tablelearn.operators import linalg, stats
from tablelearn.operators.rows import running_sums
from tablelearn.plans.vectors import VALID_VECTORS_CTE, WIDTH, valid_vectors
from tablelearn.sources.tables import read_table

SIMILARITY_THRESHOLD = 0.5
_LONG_CTE = VALID_VECTORS_CTE + """,
l AS (SELECT vec_id, k - 1 AS d, features[k] AS x FROM dv CROSS JOIN range(1, 7) t(k))"""


def vector_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: extremes, mean, sample variance, L1/L2 norms, non-zeros and count."""
    v = valid_vectors(spark, data_dir)
    summary = stats.column_summary(v, {k: F.col("features")[k] for k in range(WIDTH)}, "dim", "int")
    return summary.where(F.col("n") > 0)


VECTOR_STATISTICS_JOB_SQL = f"""WITH {_LONG_CTE}
SELECT CAST(d AS INTEGER) AS dim, max(x) AS max, min(x) AS min, avg(x) AS mean, var_samp(x) AS variance,
       sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2, count(*) FILTER (WHERE x <> 0) AS nonzeros, count(x) AS n
FROM l GROUP BY d"""


def vector_statistics_write(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the summary and both correlation matrices of the measurement vectors."""
    vector_statistics_job(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/summary")
    corr_pearson(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/pearson")
    corr_spearman(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/spearman")


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the four numeric order-line measures (null and NaN left out)."""
    li = read_table(spark, data_dir, "lineitem")
    return stats.column_summary(li, {c: F.col(c) for c in LINEITEM_MEASURES}, "column")


LINEITEM_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", max(x) AS max, min(x) AS min, avg(x) AS mean, var_samp(x) AS variance,
       sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2, count(*) FILTER (WHERE x <> 0) AS nonzeros, count(x) AS n
FROM (SELECT CASE WHEN isfinite({c}) THEN {c} END AS x FROM lineitem)"""
    for c in LINEITEM_MEASURES
)


def covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix of the six dimensions."""
    cov = stats.covariance_matrix(valid_vectors(spark, data_dir), "features", WIDTH)
    return stats.matrix_cells(spark, cov, WIDTH, "cov")


_PAIR_CTE = _LONG_CTE + """,
p AS (SELECT a.d AS i, b.d AS j, a.x AS xi, b.x AS xj FROM l a JOIN l b ON a.vec_id = b.vec_id)"""

COVARIANCE_SQL = f"WITH {_PAIR_CTE} SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, covar_samp(xi, xj) AS cov FROM p GROUP BY i, j"


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix; null for pairs with a constant dimension."""
    v = valid_vectors(spark, data_dir)
    corr = stats.correlation_from_covariance(stats.covariance_matrix(v, "features", WIDTH))
    return stats.matrix_cells(spark, stats.without_constants(v, "features", corr, WIDTH), WIDTH, "corr")


CORR_PEARSON_SQL = f"""WITH {_PAIR_CTE}
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN var_samp(xi) > 0 AND var_samp(xj) > 0 THEN corr(xi, xj) END AS corr FROM p GROUP BY i, j"""


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation matrix (tied values share their average rank); null for constants."""
    v = valid_vectors(spark, data_dir)
    if v.limit(2).count() < 2:
        return stats.matrix_cells(spark, None, WIDTH, "corr")
    m = stats.without_constants(v, "features", stats.spearman_matrix(v, "vec_id", "features", WIDTH), WIDTH)
    return stats.matrix_cells(spark, m, WIDTH, "corr")


CORR_SPEARMAN_SQL = f"""WITH {_LONG_CTE},
r AS (SELECT vec_id, d, rank() OVER (PARTITION BY d ORDER BY x) + (count(*) OVER (PARTITION BY d, x) - 1) / 2.0 AS x
      FROM l),
p AS (SELECT a.d AS i, b.d AS j, a.x AS xi, b.x AS xj FROM r a JOIN r b ON a.vec_id = b.vec_id)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN var_samp(xi) > 0 AND var_samp(xj) > 0 THEN corr(xi, xj) END AS corr FROM p GROUP BY i, j"""


def gramian(spark: SparkSession, data_dir: str) -> DataFrame:
    """A'A of the measurement matrix (not centred); zeros when there are no rows."""
    g = stats.gramian(valid_vectors(spark, data_dir), "features")
    grid = spark.range(WIDTH * WIDTH).select((F.col("id") / WIDTH).cast("int").alias("i"),
                                             (F.col("id") % WIDTH).cast("int").alias("j"))
    return grid.join(g, ["i", "j"], "left").select("i", "j", F.coalesce("g", F.lit(0.0)).alias("g"))


GRAMIAN_SQL = f"WITH {_PAIR_CTE} SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, sum(xi * xj) AS g FROM p GROUP BY i, j"


def column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine similarity of every pair of dimensions, i < j."""
    _, _, g = stats.collect_moments(valid_vectors(spark, data_dir), "features", WIDTH)
    cos = stats.cosine_from_gram(g)
    rows = [(i, j, None if np.isnan(cos[i, j]) else float(cos[i, j]))
            for i in range(WIDTH) for j in range(i + 1, WIDTH)]
    return spark.createDataFrame(rows, "i int, j int, cosine double")


COLUMN_SIMILARITIES_SQL = f"""WITH {_PAIR_CTE}
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN sum(xi * xi) > 0 AND sum(xj * xj) > 0 THEN sum(xi * xj) / sqrt(sum(xi * xi) * sum(xj * xj)) END
       AS cosine FROM p WHERE i < j GROUP BY i, j"""


def column_similarities_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMSUM estimate of the column cosines at threshold 0.5."""
    v = valid_vectors(spark, data_dir)
    return stats.dimsum_similarities(v, "vec_id", "features", WIDTH, SIMILARITY_THRESHOLD)


def _dimsum_sql(threshold: float, seed: int = 7) -> str:
    """The same keyed sampling in SQL: scaled columns, gamma, keep probabilities and scales."""
    u = f"((('0x' || substr(md5('{seed}:' || ls.vec_id::VARCHAR || ':' || ls.d::VARCHAR), 1, 8))::UBIGINT + 0.5)" \
        " / 4294967296.0)"
    gamma = f"greatest(10.0 * ln(6) / {threshold}, pow({stats.Z_99} / 0.2, 2))"
    return f"""WITH {_LONG_CTE},
c AS (SELECT d, max(abs(x)) AS mx FROM l GROUP BY d),
ls AS (SELECT l.vec_id, l.d, l.x / (CASE WHEN c.mx > 0 THEN c.mx ELSE 1.0 END) AS x FROM l JOIN c USING (d)),
nrm AS (SELECT d, sqrt(sum(x * x)) AS norm FROM ls GROUP BY d),
pq AS (SELECT d, norm, CASE WHEN norm > 0 THEN least(1.0, sqrt({gamma}) / norm) ELSE 1.0 END AS p,
              least(sqrt({gamma}), norm) AS q FROM nrm),
kept AS (SELECT ls.vec_id, ls.d, CASE WHEN {u} < pq.p THEN ls.x / (CASE WHEN pq.q > 0 THEN pq.q ELSE 1.0 END)
                                      ELSE 0.0 END AS y
         FROM ls JOIN pq USING (d))
SELECT CAST(a.d AS INTEGER) AS i, CAST(b.d AS INTEGER) AS j,
       CASE WHEN min(pa.norm) > 0 AND min(pb.norm) > 0 THEN sum(a.y * b.y) END AS cosine
FROM kept a JOIN kept b ON a.vec_id = b.vec_id AND a.d < b.d
JOIN pq pa ON pa.d = a.d JOIN pq pb ON pb.d = b.d
GROUP BY a.d, b.d"""


COLUMN_SIMILARITIES_SAMPLED_SQL = _dimsum_sql(SIMILARITY_THRESHOLD)


def corr_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the regression label with each of its 8 features."""
    rp = read_table(spark, data_dir, "regression_points").where(
        is_finite("label") & finite_vector("features", 8)
    ).dropDuplicates(["point_id"])
    aggs = []
    for k in range(8):
        x = F.col("features")[k]
        aggs.append(F.try_divide(F.covar_samp("label", x), F.stddev_samp("label") * F.stddev_samp(x)).alias(f"c{k}"))
    wide = rp.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("dim"), F.col(f"c{k}").alias("corr")) for k in range(8)
    ])))


CORR_LABEL_FEATURES_SQL = """
WITH rp AS (SELECT DISTINCT ON (point_id) * FROM regression_points
            WHERE isfinite(label) AND len(features) = 8
              AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))),
l AS (SELECT label, k - 1 AS d, features[k] AS x FROM rp CROSS JOIN range(1, 9) t(k))
SELECT CAST(d AS INTEGER) AS dim,
       CASE WHEN stddev_samp(label) > 0 AND stddev_samp(x) > 0 THEN covar_samp(label, x) / (stddev_samp(label) * stddev_samp(x)) END
       AS corr FROM l GROUP BY d"""


def chi_square_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit of the counts of star values 1..5 against equal shares."""
    r = read_table(spark, data_dir, "ratings").select("rating")
    wide = r.agg(*[F.count(F.when(F.col("rating") == float(s), 1)).alias(f"s{s}") for s in range(1, 6)])
    counts = wide.select(F.explode(F.array(*[F.col(f"s{s}") for s in range(1, 6)])).alias("observed"))
    return stats.goodness_of_fit(counts)


CHI_SQUARE_FIT_SQL = """
WITH c AS (SELECT s, (SELECT count(*) FROM ratings WHERE rating = s) AS o FROM range(1, 6) t(s)),
t AS (SELECT sum(o) AS n, sum((o - e) * (o - e) / e) AS statistic FROM (SELECT o, (SELECT sum(o) FROM c) / 5.0 AS e FROM c))
SELECT statistic, 4 AS dof, exp(-statistic / 2) * (1 + statistic / 2) AS p_value, CAST(n AS BIGINT) AS n FROM t"""


def event_type_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit of event-type counts (as stored) against equal shares."""
    ev = read_table(spark, data_dir, "events").where(F.col("event_type").isNotNull())
    counts = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("observed"))
    return stats.goodness_of_fit(counts)


# The p-value is 1 - P(dof/2, statistic/2), the lower regularised gamma by its
# power series summed in log space (2,000 terms cover statistics up to ~1,500;
# beyond that the tail is 0 to double precision).
EVENT_TYPE_CHI_SQUARE_SQL = """
WITH c AS (SELECT event_type, count(*) AS o FROM events WHERE event_type IS NOT NULL GROUP BY event_type),
t AS (SELECT count(*) AS k, sum(o) AS n, sum(o * o) AS s2 FROM c),
s AS (SELECT k, n, CASE WHEN n > 0 THEN (k * s2 - n * n) / n END AS statistic FROM t)
SELECT statistic, CAST(k - 1 AS INTEGER) AS dof,
       CASE WHEN k - 1 <= 0 OR statistic IS NULL THEN NULL
            WHEN statistic <= 0 THEN 1.0
            ELSE greatest(0.0, 1.0 - list_sum(list_transform(range(0, 2000), lambda i:
                 exp(-statistic / 2 + ((k - 1) / 2.0 + i) * ln(statistic / 2) - lgamma((k - 1) / 2.0 + i + 1)))))
       END AS p_value,
       CAST(n AS BIGINT) AS n
FROM s
"""


def _pca_rows(spark, vals, vecs, d):
    rows = [(dim, c, float(vecs[dim, c]), float(vals[c])) for dim in range(d) for c in range(len(vals))]
    return spark.createDataFrame(rows, "dim int, component int, loading double, variance double")


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 principal components of the measurement vectors as a 6 x 3 loading matrix."""
    vals, vecs = linalg.principal_components(valid_vectors(spark, data_dir), "features", WIDTH, 3)
    return _pca_rows(spark, vals, vecs, WIDTH)


def valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of the most common width, all finite, as double arrays."""
    e = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("features")
    ).where(finite_vector("features"))
    width = embedding_width(e)
    return e.where(F.size("features") == width)


def embedding_width(e: DataFrame) -> int:
    top = e.groupBy(F.size("features").alias("w")).count().orderBy(F.desc("count"), "w").limit(1).collect()
    return int(top[0]["w"]) if top else 0


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 principal components of the embedding vectors."""
    e = valid_embeddings(spark, data_dir)
    d = embedding_width(e)
    vals, vecs = linalg.principal_components(e, "features", d, 3)
    return _pca_rows(spark, vals, vecs, d)


def _svd(spark, data_dir):
    v = valid_vectors(spark, data_dir)
    s, vecs = linalg.truncated_svd(v, "features", WIDTH, 4)
    return v, s, vecs


def row_matrix_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated SVD of the measurement matrix: singular values and right vectors."""
    _, s, vecs = _svd(spark, data_dir)
    rows = [(k, float(s[k]), [float(x) for x in vecs[:, k]]) for k in range(len(s))]
    return spark.createDataFrame(rows, "component int, singular_value double, v array<double>")


def row_matrix_analysis_write(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the SVD with its side analyses, one folder each."""
    outputs = {
        "svd": row_matrix_analysis_job, "u": svd_factors, "similarities": column_similarities,
        "similarities_sampled": column_similarities_sampled, "summary": vector_statistics_job,
        "covariance": covariance, "gramian": gramian, "pca": pca,
    }
    for name, job in outputs.items():
        job(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/{name}")


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left singular rows u = (x . v_k) / s_k of every valid vector."""
    v, s, vecs = _svd(spark, data_dir)
    return linalg.left_singular_rows(v, "vec_id", "features", s, vecs)


def least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm solution of features . x = label with the numerical rank."""
    rp = read_table(spark, data_dir, "regression_points").where(
        is_finite("label") & finite_vector("features", 8)
    ).dropDuplicates(["point_id"])
    x, rank = linalg.least_squares(rp, "features", "label", 8)
    rows = [(k, float(x[k]), int(rank)) for k in range(8)]
    return spark.createDataFrame(rows, "dim int, coefficient double, rank int")


def least_squares_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement dimensions 3 to 5 explained by dimensions 0 to 2, without intercept."""
    n, _, z = stats.collect_moments(valid_vectors(spark, data_dir), "features", WIDTH)
    half = WIDTH // 2
    x, rank = linalg.solve_moments(z[:half, :half], z[:half, half:])
    rows = [(i, half + j, float(x[i, j]), rank) for i in range(half) for j in range(half) if n]
    return spark.createDataFrame(rows, "dim int, target int, coefficient double, rank int")


def vector_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and dimension, how far the month's values stray from those of all earlier months.

    The two-sample Kolmogorov-Smirnov test.  Equal values are counted first; running
    counts per month along the sorted values then serve the tests of all months at once.
    """
    v = valid_vectors(spark, data_dir).select(utc_month("observed_at").alias("month"), "features")
    sizes = v.groupBy("month").count().orderBy("month").collect()
    schema = "month date, dim int, n_month bigint, n_earlier bigint, statistic double, p_value double"
    if len(sizes) < 2:
        return spark.createDataFrame([], schema)
    months = [f"m{i}" for i in range(len(sizes))]
    counted = v.select("month", F.posexplode("features").alias("dim", "x")).groupBy("dim", "x").agg(
        *[F.count_if(F.col("month") == r["month"]).alias(m) for m, r in zip(months, sizes)]
    )
    # Rises with x within a dimension, whatever the scale of its values.
    place = F.col("dim") + 0.5 + F.atan("x") / np.pi
    so_far = running_sums(counted, "dim", ["x"], {m: F.col(m) for m in months}, place)
    tests, earlier, n_earlier = [], F.col(months[0]), sizes[0]["count"]
    for m, r in zip(months[1:], sizes[1:]):
        gap = F.max(F.abs(F.col(m) / r["count"] - earlier / n_earlier))
        tests.append(F.struct(F.lit(r["month"]).alias("month"), F.lit(r["count"]).cast("bigint").alias("n_month"),
                              F.lit(n_earlier).cast("bigint").alias("n_earlier"), gap.alias("statistic")))
        earlier, n_earlier = earlier + F.col(m), n_earlier + r["count"]
    found = so_far.groupBy("dim").agg(F.array(*tests).alias("tests")).select("dim", F.inline("tests"))
    scaled = F.col("statistic") * F.sqrt(F.col("n_month") / (F.col("n_month") + F.col("n_earlier")) * F.col("n_earlier"))
    return found.select("month", "dim", "n_month", "n_earlier", "statistic", kolmogorov_survival(scaled).alias("p_value"))


VECTOR_DRIFT_REPORT_SQL = f"""WITH {VALID_VECTORS_CTE},
l AS (SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, k - 1 AS dim, features[k] AS x
      FROM dv CROSS JOIN range(1, 7) t(k)),
g AS (SELECT m.month, dim, x, count(*) FILTER (l.month = m.month) AS a, count(*) FILTER (l.month < m.month) AS b
      FROM l JOIN (SELECT DISTINCT month FROM l) m ON l.month <= m.month GROUP BY m.month, dim, x),
c AS (SELECT month, dim, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER p AS n, sum(b) OVER p AS e
      FROM g WINDOW w AS (PARTITION BY month, dim ORDER BY x), p AS (PARTITION BY month, dim)),
s AS (SELECT month, dim, n, e, max(abs(a / n - b / e)) AS d FROM c WHERE e > 0 GROUP BY month, dim, n, e),
t AS (SELECT *, d * sqrt(n * e / (n + e)) AS z FROM s)
SELECT month, CAST(dim AS INTEGER) AS dim, CAST(n AS BIGINT) AS n_month, CAST(e AS BIGINT) AS n_earlier, d AS statistic,
       CASE WHEN z < 0.2 THEN 1.0
            ELSE 2 * list_sum(list_transform(range(1, 40), lambda k: (-1) ** (k - 1) * exp(-2 * k * k * z * z))) END AS p_value
FROM t"""
