"""Matrix jobs over the measurement matrix A.

A has one row per valid measurement vector, ordered by vec_id (row i is
0-based) and 6 columns (the feature positions).  B is A with its columns
reversed, B[i, j] = A[i, 5 - j]; it is computed from the same row, so the
element-wise jobs need no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.functions.checks import is_finite
from tablelearn.operators import matrix as M
from tablelearn.operators.rows import index_by_key, positions_by_sort, top_k
from tablelearn.plans.ratings import GENRE_SQL, catalogue, normalised_genre, valid_ratings
from tablelearn.plans.vectors import VALID_VECTORS_CTE, WIDTH, valid_vectors
from tablelearn.sources.tables import read_table

CELLS_CTE = VALID_VECTORS_CTE + """,
r AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS i, vec_id, features FROM dv),
a AS (SELECT i, k - 1 AS j, features[k] AS v, vec_id FROM r CROSS JOIN range(1, 7) t(k))"""


def measurement_cells(spark: SparkSession, data_dir: str, keep_key: bool = False, m: int | None = None) -> DataFrame:
    return M.rows_to_cells(valid_vectors(spark, data_dir), "vec_id", "features", keep_key, n=m)


def _row_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of A and B side by side: (i, j, a, b)."""
    rows = index_by_key(valid_vectors(spark, data_dir).select("vec_id", "features"), "vec_id", "i")
    zipped = F.arrays_zip(F.col("features").alias("a"), F.reverse("features").alias("b"))
    return rows.select("i", F.posexplode(zipped).alias("j", "ab")).select(
        "i", F.col("j").cast("bigint").alias("j"), F.col("ab.a").alias("a"), F.col("ab.b").alias("b")
    )


def _top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of A's first 6 rows, which hold its whole diagonal."""
    rows = top_k(valid_vectors(spark, data_dir).select("vec_id", "features"), WIDTH, ["vec_id"])
    cells = rows.select((F.col("rank") - 1).cast("bigint").alias("i"), F.posexplode("features").alias("j", "v"))
    return cells.withColumn("j", F.col("j").cast("bigint"))


def _rows(spark, data_dir) -> int:
    return valid_vectors(spark, data_dir).count()


def mat_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, identity and index matrices with A's shape (m distinct vec_id, 6 columns)."""
    m = read_table(spark, data_dir, "dense_vectors").select("vec_id").distinct().count()
    return M.generate(spark, m, WIDTH)


MAT_GENERATE_SQL = """
WITH s AS (SELECT count(DISTINCT vec_id) AS m FROM dense_vectors),
c AS (SELECT i, j FROM s, range(s.m) t(i), range(6) u(j))
SELECT kind, i, j, CASE kind WHEN 'zeros' THEN 0.0 WHEN 'identity' THEN (CASE WHEN i = j THEN 1.0 ELSE 0.0 END)
       ELSE CAST(i * 6 + j AS DOUBLE) END AS v
FROM c, (VALUES ('zeros'), ('identity'), ('index')) k(kind)
"""


def mat_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A in cell form, with the vec_id of each row."""
    return measurement_cells(spark, data_dir, keep_key=True).select("i", "j", "v", "vec_id")


MAT_FROM_ROWS_SQL = f"WITH {CELLS_CTE} SELECT i, j, v, vec_id FROM a"


def mat_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column 1 of A."""
    return measurement_cells(spark, data_dir).where(F.col("j") == 1).select("i", "v")


MAT_SELECT_SQL = f"WITH {CELLS_CTE} SELECT i, v FROM a WHERE j = 1"


def mat_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reshaped to 3m x 2 in column-major order."""
    m = _rows(spark, data_dir)
    return M.reshape(measurement_cells(spark, data_dir, m=m), m, 3 * m)


MAT_RESHAPE_SQL = f"""WITH {CELLS_CTE}, s AS (SELECT count(*) AS m FROM dv)
SELECT (j * m + i) % (3 * m) AS i, (j * m + i) // (3 * m) AS j, v FROM a, s"""


def mat_triangular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper triangles of A, diagonal in both."""
    return M.triangles(measurement_cells(spark, data_dir))


MAT_TRIANGULAR_SQL = f"""WITH {CELLS_CTE}
SELECT 'lower' AS part, i, j, v FROM a WHERE i >= j UNION ALL SELECT 'upper' AS part, i, j, v FROM a WHERE i <= j"""


def mat_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagonal of A as a min(m, 6)-square diagonal matrix."""
    diagonal = M.diagonal(_top_cells(spark, data_dir))
    d = diagonal.count()
    if d == 0:
        return spark.createDataFrame([], "i bigint, j bigint, v double")
    return M.diagonal_matrix(diagonal, d)


MAT_DIAG_SQL = f"""WITH {CELLS_CTE}, s AS (SELECT least(count(*), 6) AS d FROM dv),
g AS (SELECT a.i AS k, a.v FROM a WHERE a.i = a.j)
SELECT g.k AS i, t.j, CASE WHEN g.k = t.j THEN g.v ELSE 0.0 END AS v FROM g, s, range(s.d) t(j)"""


def mat_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """A with column 2 and the block rows 1..2 x columns 1..2 set to 5.0."""
    cells = M.assign_block(measurement_cells(spark, data_dir), None, (2, 2), 5.0)
    return M.assign_block(cells, (1, 2), (1, 2), 5.0)


MAT_ASSIGN_SQL = f"""WITH {CELLS_CTE}
SELECT i, j, CASE WHEN j = 2 OR (i BETWEEN 1 AND 2 AND j BETWEEN 1 AND 2) THEN 5.0 ELSE v END AS v FROM a"""


def mat_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """[A S] and [A; S] where S squares each cell of A."""
    m = _rows(spark, data_dir)
    return M.stack_with(measurement_cells(spark, data_dir, m=m), F.col("v") * F.col("v"), m, WIDTH)


MAT_CONCAT_SQL = f"""WITH {CELLS_CTE}, s AS (SELECT count(*) AS m FROM dv)
SELECT 'horizontal' AS kind, i, j, v FROM a UNION ALL SELECT 'horizontal', i, j + 6, v * v FROM a
UNION ALL SELECT 'vertical', i, j, v FROM a UNION ALL SELECT 'vertical', i + m, j, v * v FROM a, s"""


def mat_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-wise A + B, A * B and A / B (null where B is 0)."""
    p = _row_pairs(spark, data_dir)
    return p.select("i", "j", (F.col("a") + F.col("b")).alias("sum"), (F.col("a") * F.col("b")).alias("product"),
                    F.when(F.col("b") != 0, F.col("a") / F.col("b")).alias("quotient"))


_PAIRS_CTE = CELLS_CTE + """,
ab AS (SELECT x.i, x.j, x.v AS a, y.v AS b FROM a x JOIN a y ON x.i = y.i AND y.j = 5 - x.j)"""

MAT_ARITHMETIC_SQL = f"""WITH {_PAIRS_CTE}
SELECT i, j, a + b AS sum, a * b AS product, CASE WHEN b <> 0 THEN a / b END AS quotient FROM ab"""


def mat_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-wise masks A < B and A = B."""
    p = _row_pairs(spark, data_dir)
    return p.select("i", "j", (F.col("a") < F.col("b")).alias("less"), (F.col("a") == F.col("b")).alias("equal"))


MAT_COMPARE_SQL = f"WITH {_PAIRS_CTE} SELECT i, j, a < b AS less, a = b AS equal FROM ab"


def mat_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A + 1 and A * 2, every cell."""
    a = measurement_cells(spark, data_dir)
    return a.select("i", "j", (F.col("v") + 1.0).alias("plus_one"), (F.col("v") * 2.0).alias("times_two"))


MAT_SCALAR_SQL = f"WITH {CELLS_CTE} SELECT i, j, v + 1 AS plus_one, v * 2 AS times_two FROM a"


def mat_max_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest cell of A and its position (first in column-major order on ties)."""
    largest = F.array_max("features")
    rows = valid_vectors(spark, data_dir).select(
        "vec_id", largest.alias("v"), (F.array_position("features", largest) - 1).alias("j"))
    best = rows.orderBy(F.desc("v"), "j", "vec_id").first()
    # The row's number is the number of smaller keys, so no other row needs one.
    found = [(best["v"], rows.where(F.col("vec_id") < best["vec_id"]).count(), best["j"])] if best else []
    return spark.createDataFrame(found, "v double, i bigint, j bigint")


MAT_MAX_ARGMAX_SQL = f"WITH {CELLS_CTE} SELECT v, i, j FROM a ORDER BY v DESC, j, i LIMIT 1"


def mat_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, column sums and row sums; only the latter need numbered rows."""
    rows = index_by_key(valid_vectors(spark, data_dir).select("vec_id", "features"), "vec_id", "i")
    row_sums = rows.select(F.lit("row").alias("axis"), F.col("i").alias("idx"), V.total("features").alias("sum"))
    by_column = valid_vectors(spark, data_dir).agg(*[F.sum(F.col("features")[k]).alias(f"s{k}") for k in range(WIDTH)])
    sums = [("all", None, sum(F.col(f"s{k}") for k in range(WIDTH)))]
    sums += [("column", k, F.col(f"s{k}")) for k in range(WIDTH)]
    named = [F.struct(F.lit(a).alias("axis"), F.lit(k).cast("bigint").alias("idx"), s.alias("sum")) for a, k, s in sums]
    # An empty matrix has a total, but no columns.
    others = by_column.select(F.inline(F.array(*named))).where("axis = 'all' or sum is not null")
    return others.unionByName(row_sums)


MAT_SUM_SQL = f"""WITH {CELLS_CTE}
SELECT 'all' AS axis, NULL::BIGINT AS idx, sum(v) AS sum FROM a
UNION ALL SELECT 'column', j, sum(v) FROM a GROUP BY j
UNION ALL SELECT 'row', i, sum(v) FROM a GROUP BY i"""


def mat_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the main diagonal (0 for an empty matrix)."""
    return M.trace(_top_cells(spark, data_dir))


MAT_TRACE_SQL = f"WITH {CELLS_CTE} SELECT coalesce(sum(v), 0.0) AS trace FROM a WHERE i = j"


def mat_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6 x m transpose of A."""
    return M.transpose(measurement_cells(spark, data_dir))


MAT_TRANSPOSE_SQL = f"WITH {CELLS_CTE} SELECT j AS i, i AS j, v FROM a"


def mat_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (distinct valid vectors) and columns of A."""
    return valid_vectors(spark, data_dir).agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(WIDTH).alias("cols")
    )


MAT_SHAPE_SQL = f"WITH {VALID_VECTORS_CTE} SELECT count(*) AS rows, 6 AS cols FROM dv"


RANDOM_SEED = 5


def mat_random(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """A uniform random matrix with A's shape."""
    return M.random_cells(spark, _rows(spark, data_dir), WIDTH, seed)


MAT_RANDOM_SQL = f"""
WITH {VALID_VECTORS_CTE},
c AS (SELECT i, j FROM (SELECT count(*) AS m FROM dv) s, range(s.m) t(i), range({WIDTH}) u(j))
SELECT i, j, (CAST('0x' || substr(md5('{RANDOM_SEED}:' || i || ':' || j), 1, 8) AS BIGINT) + 0.5) / 4294967296 AS v FROM c
"""


def ordered_shipped_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities per part and month, as ordered and as shipped, compared cell by cell."""
    lines = read_table(spark, data_dir, "lineitem").where(is_finite("l_quantity") & F.col("l_partkey").isNotNull())
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate")

    def by_month(table: DataFrame, date: str) -> DataFrame:
        keys = [F.col("l_partkey").alias("part"), F.trunc(F.col(date).cast("date"), "month").alias("month")]
        total = F.round(F.sum("l_quantity"), 2).alias("v")
        return table.where(F.col(date).isNotNull()).groupBy(*keys).agg(total)

    ordered, shipped = F.col("a"), F.col("b")
    both = M.side_by_side(by_month(lines.join(orders, "l_orderkey"), "o_orderdate"), by_month(lines, "l_shipdate"), ["part", "month"])
    return both.select(
        "part", "month", ordered.alias("ordered"), shipped.alias("shipped"),
        F.round(ordered - shipped, 2).alias("difference"),
        F.when(ordered != 0, shipped / ordered).alias("ratio"),
        (shipped < ordered).alias("less"), (shipped == ordered).alias("equal"),
    )


ORDERED_SHIPPED_MATRIX_SQL = """
WITH l AS (SELECT * FROM lineitem WHERE isfinite(l_quantity) AND l_partkey IS NOT NULL),
o AS (SELECT l_partkey AS part, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, round(sum(l_quantity), 2) AS v
      FROM l JOIN orders ON l_orderkey = o_orderkey WHERE o_orderdate IS NOT NULL GROUP BY ALL),
s AS (SELECT l_partkey AS part, CAST(date_trunc('month', l_shipdate) AS DATE) AS month, round(sum(l_quantity), 2) AS v
      FROM l WHERE l_shipdate IS NOT NULL GROUP BY ALL),
b AS (SELECT part, month, coalesce(o.v, 0) AS ordered, coalesce(s.v, 0) AS shipped FROM o FULL JOIN s USING (part, month))
SELECT *, round(ordered - shipped, 2) AS difference, CASE WHEN ordered <> 0 THEN shipped / ordered END AS ratio,
       shipped < ordered AS less, shipped = ordered AS equal FROM b
"""


def user_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's mean rating per genre as one vector, 0 where there is none."""
    items = catalogue(spark, data_dir).select("item_id", normalised_genre().alias("genre"))
    rated = valid_ratings(spark, data_dir).distinct().join(items, "item_id")
    means = rated.groupBy("user_id", "genre").agg(F.avg("rating").alias("v"))
    genres = positions_by_sort(means.select("genre").distinct(), ["genre"], "j")
    width = genres.count()
    rows = M.cells_to_rows(means.join(genres, "genre").select(F.col("user_id").alias("i"), "j", "v"), width)
    return rows.select(
        F.col("i").alias("user_id"), "features", F.size(F.filter("features", lambda v: v != 0)).alias("n_genres"))


USER_GENRE_MATRIX_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM ratings WHERE rating BETWEEN 1 AND 5),
m AS (SELECT user_id, {GENRE_SQL} AS genre, avg(rating) AS v FROM r JOIN item_catalog USING (item_id) GROUP BY ALL),
c AS (SELECT user_id, genre, coalesce(v, 0) AS v FROM (SELECT DISTINCT user_id FROM m) CROSS JOIN (SELECT DISTINCT genre FROM m)
      LEFT JOIN m USING (user_id, genre))
SELECT user_id, list(v ORDER BY genre) AS features, CAST(count(*) FILTER (v <> 0) AS INTEGER) AS n_genres FROM c GROUP BY user_id
"""
