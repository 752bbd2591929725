"""Frequent itemset jobs: brands bought together, products in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.checks import strip_space
from tablelearn.operators.mining import association_rules, frequent_itemsets, frequent_sequences
from tablelearn.plans.points import cleaned_baskets
from tablelearn.session import checkpoint_root
from tablelearn.sources.tables import read_table

BRAND_SUPPORT = 0.02
BASKET_SUPPORT = 0.2
CLEAN_SUPPORT = 0.02
LEAST_CONFIDENCE = 0.5
SEQUENCE_SUPPORT = 0.2


def brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with a matched part, its distinct non-null brands."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand")
    j = li.join(part, "l_partkey")
    return j.groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items"))


def brand_itemsets_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of part brands bought together in at least 2% of orders."""
    found = frequent_itemsets(brand_baskets(spark, data_dir), "items", BRAND_SUPPORT)
    return found.select("itemset", "size", "freq")


def brand_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of brand sets that at least a fifth of customers buy one after another."""
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate")
    part = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey").join(orders, "l_orderkey").join(part, "l_partkey")
    steps = lines.dropna().groupBy("o_custkey", "o_orderdate").agg(F.collect_set("p_brand").alias("brands"))
    return frequent_sequences(steps, "o_custkey", "o_orderdate", "brands", SEQUENCE_SUPPORT)


def trimmed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets with a list; items trimmed, nulls and empties dropped (case kept)."""
    b = read_table(spark, data_dir, "baskets").dropDuplicates(["basket_id"]).where(F.col("items").isNotNull())
    items = F.filter(F.transform("items", lambda x: strip_space(x)), lambda x: x.isNotNull() & (x != ""))
    return b.select("basket_id", F.array_distinct(items).alias("items"))


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least a fifth of baskets, with their basket counts."""
    return frequent_itemsets(trimmed_baskets(spark, data_dir), "items", BASKET_SUPPORT)


def normalized_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least 2% of baskets after cleaning item names."""
    return frequent_itemsets(cleaned_baskets(spark, data_dir), "items", CLEAN_SUPPORT)


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between cleaned products: support 0.02, confidence 0.5 and more."""
    checkpoint_root(spark)
    baskets = cleaned_baskets(spark, data_dir)
    found = frequent_itemsets(baskets, "items", CLEAN_SUPPORT).checkpoint()
    return association_rules(found, baskets.count(), LEAST_CONFIDENCE)


def _itemset_sql(baskets_cte: str, support: float, with_items: bool) -> str:
    """Itemsets of up to three items by self-joins of distinct (basket, item) rows."""
    items_col = "items, " if with_items else ""
    return f"""WITH {baskets_cte},
n AS (SELECT count(*) AS n FROM b),
e AS (SELECT DISTINCT id, item FROM b, unnest(items) t(item) WHERE item IS NOT NULL),
s AS (SELECT [x.item] AS items, count(*) AS freq FROM e x GROUP BY x.item
      UNION ALL SELECT [x.item, y.item], count(*) FROM e x JOIN e y ON x.id = y.id AND x.item < y.item GROUP BY x.item, y.item
      UNION ALL SELECT [x.item, y.item, z.item], count(*) FROM e x JOIN e y ON x.id = y.id AND x.item < y.item
                JOIN e z ON x.id = z.id AND y.item < z.item GROUP BY x.item, y.item, z.item)
SELECT {items_col}'[' || array_to_string(items, ',') || ']' AS itemset, CAST(len(items) AS INTEGER) AS size, freq
FROM s, n WHERE freq >= ceil({support} * n.n)"""


BRAND_ITEMSETS_ENTRY_SQL = _itemset_sql(
    """b AS (SELECT l.l_orderkey AS id, list(DISTINCT p.p_brand) FILTER (WHERE p.p_brand IS NOT NULL) AS items
         FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY l.l_orderkey)""",
    BRAND_SUPPORT, False)

FREQUENT_ITEMSETS_JOB_SQL = _itemset_sql(
    """b AS (SELECT basket_id AS id, list_filter(list_transform(items, lambda x: trim(x, ' \t\r\n')),
                lambda x: x IS NOT NULL AND x <> '') AS items
         FROM (SELECT DISTINCT ON (basket_id) basket_id, items FROM baskets) WHERE items IS NOT NULL)""",
    BASKET_SUPPORT, True)
