"""Jobs over labelled points, weighted points and baskets: numbering, zipping,
stacking, splitting, exploding, cleaning, ranges and generated stand-ins; and
examples made from order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.checks import is_finite
from tablelearn.functions.text import clean_item_lists
from tablelearn.operators.joins import zip_by_position as zip_rows
from tablelearn.operators.rows import index_by_key, positions_by_sort
from tablelearn.operators.sampling import split_column
from tablelearn.sources import generate
from tablelearn.sources.tables import read_table

SPLIT_SEED = 17
GENERATOR_SEED = 42


def distinct_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A labelled-example table with copies removed (rows equal in point_id are copies)."""
    return read_table(spark, data_dir, table).dropDuplicates(["point_id"])


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based row numbers of the distinct weighted points in point_id order."""
    wp = distinct_points(spark, data_dir, "weighted_points").select("point_id")
    return index_by_key(wp, "point_id", "idx").select("point_id", "idx")


INDEX_ROWS_SQL = """
SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS idx FROM (SELECT DISTINCT point_id FROM weighted_points)
"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th regression point beside the i-th weighted point, both in point_id order."""
    left = distinct_points(spark, data_dir, "regression_points").select(
        F.col("point_id").alias("left_id"), F.col("label").alias("left_label"))
    right = distinct_points(spark, data_dir, "weighted_points").select(
        F.col("point_id").alias("right_id"), F.col("label").alias("right_label"))
    zipped = zip_rows(left, right, "left_id", "pos", right_key="right_id")
    return zipped.select("pos", "left_id", "right_id", "left_label", "right_label")


def all_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and labels of every row of the three labelled-example tables, repeats kept."""
    parts = [("regression", "regression_points"), ("sparse", "sparse_points"), ("weighted", "weighted_points")]
    out = None
    for source, table in parts:
        df = read_table(spark, data_dir, table).select(
            F.lit(source).alias("source"), "point_id", F.col("label").cast("double").alias("label"))
        out = df if out is None else out.unionByName(df)
    return out


ALL_LABELLED_POINTS_SQL = """
SELECT 'regression' AS source, point_id, label FROM regression_points
UNION ALL SELECT 'sparse', point_id, label FROM sparse_points
UNION ALL SELECT 'weighted', point_id, label FROM weighted_points
"""


def random_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct regression point in part 0 (weight 0.6) or 1 (weight 0.4), seeded."""
    rp = distinct_points(spark, data_dir, "regression_points").select("point_id")
    return rp.select("point_id", split_column("point_id", [0.6, 0.4], SPLIT_SEED).alias("split"))


RANDOM_SPLIT_POINTS_SQL = f"""
SELECT point_id, CAST(CASE WHEN ((('0x' || substr(md5('{SPLIT_SEED}:' || point_id::VARCHAR), 1, 8))::UBIGINT + 0.5)
       / 4294967296.0) < 0.6 THEN 0 ELSE 1 END AS INTEGER) AS split
FROM (SELECT DISTINCT point_id FROM regression_points)
"""


def explode_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each distinct basket's item list, as stored."""
    b = read_table(spark, data_dir, "baskets").dropDuplicates(["basket_id"])
    return b.select("basket_id", "store_id", F.posexplode("items").alias("pos", "item"))


EXPLODE_BASKET_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT ON (basket_id) basket_id, store_id, items FROM baskets WHERE len(items) > 0)
SELECT basket_id, store_id, CAST(k - 1 AS INTEGER) AS pos, items[k] AS item FROM b, range(1, len(items) + 1) t(k)
"""


def cleaned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets with a list, item names cleaned (case, spacing, Unicode form)."""
    b = read_table(spark, data_dir, "baskets").dropDuplicates(["basket_id"]).where(F.col("items").isNotNull())
    return b.select("basket_id", clean_item_lists("items").alias("items"))


def normalize_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned item lists: NFKC, lower case, trimmed, one inner space, no empties or repeats."""
    return cleaned_baskets(spark, data_dir).select("basket_id", "items", F.size("items").alias("n_items"))


RANGE_START, RANGE_STEP, RANGE_SLICES = 1, 1, 3
ROWS_PER_SLICE = 50_000_000


def range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One integer per ratings row: start, start + step, ... spread over the slices.

    At least three slices; large ranges get one more slice per 50 million
    values, which changes only the layout, never the rows.
    """
    c = read_table(spark, data_dir, "ratings").count()
    slices = max(RANGE_SLICES, c // ROWS_PER_SLICE + 1)
    return generate.integer_range(spark, RANGE_START, RANGE_STEP, c, slices)


RANGE_TABLE_SQL = f"SELECT {RANGE_START} + k * {RANGE_STEP} AS id FROM range((SELECT count(*) FROM ratings)) t(k)"


def generate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many clustered points as dense_vectors has rows (k=5, d=3, r=1)."""
    n = read_table(spark, data_dir, "dense_vectors").count()
    return generate.clusters(spark, n, k=5, d=3, r=1.0, seed=GENERATOR_SEED)


def generate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many regression rows as regression_points (d=3, eps=1, intercept 0)."""
    n = read_table(spark, data_dir, "regression_points").count()
    return generate.linear(spark, n, d=3, eps=1.0, intercept=0.0, seed=GENERATOR_SEED)


def generate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many two-class rows as sparse_points (d=3, eps=1, prob_one=0.5)."""
    n = read_table(spark, data_dir, "sparse_points").count()
    return generate.logistic(spark, n, d=3, eps=1.0, prob_one=0.5, seed=GENERATOR_SEED)


def _u_sql(key: str) -> str:
    return f"((('0x' || substr(md5('{GENERATOR_SEED}:' || {key}), 1, 8))::UBIGINT + 0.5) / 4294967296.0)"


def _normal_sql(key: str) -> str:
    first = _u_sql(key + " || ':a'")
    second = _u_sql(key + " || ':b'")
    return f"(sqrt(-2.0 * ln({first})) * cos(2.0 * pi() * {second}))"


def _cluster_features_sql() -> str:
    parts = []
    for j in range(3):
        centre = _normal_sql(f"'centre:' || cluster::VARCHAR || ':{j}'")
        noise = _normal_sql(f"'point:' || id::VARCHAR || ':{j}'")
        parts.append(f"{centre} * 1.0 + {noise}")
    return ", ".join(parts)


def _linear_sql() -> tuple[str, str]:
    feats, dot = [], []
    for j in range(3):
        x_key = "'x:' || i::VARCHAR || ':" + str(j) + "'"
        w_key = "'weight:" + str(j) + "'"
        feats.append(_u_sql(x_key) + " * 2.0 - 1.0")
        dot.append(f"features[{j + 1}] * ({_u_sql(w_key)} - 0.5)")
    return ", ".join(feats), " + ".join(dot)


def _logistic_features_sql() -> str:
    parts = []
    for j in range(3):
        x_key = "'x:' || id::VARCHAR || ':" + str(j) + "'"
        parts.append(_normal_sql(x_key) + " + label * 1.0")
    return ", ".join(parts)



GENERATE_CLUSTERS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM dense_vectors),
p AS (SELECT i AS id, CAST(i % 5 AS INTEGER) AS cluster FROM n, range(n.n) t(i))
SELECT id, cluster, [{_cluster_features_sql()}] AS features FROM p
"""

GENERATE_LINEAR_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM regression_points),
x AS (SELECT i AS id, [{_linear_sql()[0]}] AS features FROM n, range(n.n) t(i))
SELECT id, {_linear_sql()[1]} + 0.0 + 1.0 * {_normal_sql("'noise:' || id::VARCHAR")} AS label, features FROM x
"""

GENERATE_LOGISTIC_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM sparse_points),
y AS (SELECT i AS id, CAST(CASE WHEN {_u_sql("'label:' || i::VARCHAR")} < 0.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
      FROM n, range(n.n) t(i))
SELECT id, label, [{_logistic_features_sql()}] AS features FROM y
"""


# ------------------------------------------------------------ examples from order lines

LINE_MEASURES = ["l_quantity", "l_discount"]
LINE_CATEGORIES = ["p_brand", "p_type", "o_orderpriority", "c_mktsegment"]


def returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines known to be returned or not, with their part, order and customer where found."""
    part, orders, customer = (read_table(spark, data_dir, t) for t in ("part", "orders", "customer"))
    placed = orders.join(customer, F.col("o_custkey") == F.col("c_custkey"), "left").select(
        "o_orderkey", "o_orderpriority", "c_mktsegment")
    return (
        read_table(spark, data_dir, "lineitem").where("l_returnflag is not null")
        .join(part.select("p_partkey", "p_brand", "p_type"), F.col("l_partkey") == F.col("p_partkey"), "left")
        .join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .select("l_orderkey", "l_linenumber", "l_returnflag", *[F.col(c).cast("double").alias(c) for c in LINE_MEASURES],
                *LINE_CATEGORIES)
    )


def order_line_dictionary(lines: DataFrame) -> DataFrame:
    """Positions of the categories that occur: ``position``, ``place`` of the column, ``column`` and ``value``."""
    found = F.array(*[F.struct(F.lit(k).alias("place"), F.lit(c).alias("column"), F.col(c).alias("value"))
                      for k, c in enumerate(LINE_CATEGORIES)])
    values = lines.select(F.inline(found)).where("value is not null").distinct()
    numbered = positions_by_sort(values, ["place", "value"])
    return numbered.withColumn("position", (F.col("position") + len(LINE_MEASURES) + 1).cast("int"))


def encode_order_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sparse labelled examples: scaled measures first, then one position per category."""
    finite = [F.max(F.when(is_finite(c), F.abs(c))) for c in LINE_MEASURES]
    cells, coded = [], lines
    for k, (c, largest) in enumerate(zip(LINE_MEASURES, lines.agg(*finite).first())):
        scaled = F.when(is_finite(c) & (F.col(c) != 0), F.col(c) / F.lit(largest))
        cells.append(F.struct(F.lit(k + 1).alias("position"), scaled.alias("value")))
    for c in LINE_CATEGORIES:
        codes = dictionary.where(F.col("column") == c).select(F.col("value").alias(c), F.col("position").alias(f"{c}_at"))
        coded = coded.join(codes, c, "left")
        cells.append(F.struct(F.col(f"{c}_at").alias("position"), F.when(F.col(f"{c}_at").isNotNull(), 1.0).alias("value")))
    present = F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull())
    return coded.select(
        F.col("l_orderkey").cast("bigint").alias("order_key"),
        F.col("l_linenumber").cast("int").alias("line_number"),
        F.when(F.col("l_returnflag") == "R", 1.0).otherwise(0.0).alias("label"),
        present["position"].alias("indices"),
        present["value"].alias("values"),
    )


def order_line_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as sparse examples of which lines are returned."""
    lines = returned_lines(spark, data_dir)
    return encode_order_lines(lines, order_line_dictionary(lines))


def order_line_training_set_write(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the examples as ``label index:value ...`` lines, and the dictionary of positions."""
    lines = returned_lines(spark, data_dir)
    dictionary = order_line_dictionary(lines)

    def cell(c: Column) -> Column:
        # Plain decimals: a double's own text may have an exponent, which readers of the format reject.
        number = F.regexp_replace(c["values"].cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
        return F.concat_ws(":", c["indices"].cast("string"), number)

    cells = F.transform(F.arrays_zip("indices", "values"), cell)
    text = F.concat_ws(" ", F.col("label").cast("int").cast("string"), cells)
    encode_order_lines(lines, dictionary).select(text.alias("value")).write.mode("overwrite").text(f"{out_dir}/examples")
    dictionary.select("position", "column", "value").write.mode("overwrite").parquet(f"{out_dir}/dictionary")


ORDER_LINE_TRAINING_SET_SQL = """
WITH j AS (SELECT l_orderkey, l_linenumber, l_returnflag, CAST(l_quantity AS DOUBLE) AS q, CAST(l_discount AS DOUBLE) AS d,
                  p_brand, p_type, o_orderpriority, c_mktsegment
           FROM lineitem LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN orders ON l_orderkey = o_orderkey
           LEFT JOIN customer ON o_custkey = c_custkey WHERE l_returnflag IS NOT NULL),
v AS (SELECT 0 AS c, p_brand AS value FROM j UNION SELECT 1, p_type FROM j UNION SELECT 2, o_orderpriority FROM j
      UNION SELECT 3, c_mktsegment FROM j),
p AS (SELECT c, value, CAST(row_number() OVER (ORDER BY c, value) + 2 AS INTEGER) AS at FROM v WHERE value IS NOT NULL),
m AS (SELECT max(abs(q)) FILTER (isfinite(q)) AS q, max(abs(d)) FILTER (isfinite(d)) AS d FROM j),
e AS (SELECT j.*, CASE WHEN isfinite(j.q) AND j.q <> 0 THEN j.q / m.q END AS x1,
             CASE WHEN isfinite(j.d) AND j.d <> 0 THEN j.d / m.d END AS x2, b.at AS b, t.at AS t, o.at AS o, s.at AS s
      FROM j CROSS JOIN m LEFT JOIN p b ON b.c = 0 AND b.value = p_brand LEFT JOIN p t ON t.c = 1 AND t.value = p_type
      LEFT JOIN p o ON o.c = 2 AND o.value = o_orderpriority LEFT JOIN p s ON s.c = 3 AND s.value = c_mktsegment)
SELECT CAST(l_orderkey AS BIGINT) AS order_key, CAST(l_linenumber AS INTEGER) AS line_number,
       CASE WHEN l_returnflag = 'R' THEN 1.0::DOUBLE ELSE 0.0 END AS label,
       list_filter([CASE WHEN x1 IS NOT NULL THEN 1 END, CASE WHEN x2 IS NOT NULL THEN 2 END, b, t, o, s],
                   lambda i: i IS NOT NULL) AS indices,
       list_filter([x1, x2, b * 0 + 1.0::DOUBLE, t * 0 + 1.0, o * 0 + 1.0, s * 0 + 1.0], lambda x: x IS NOT NULL) AS values
FROM e
"""
