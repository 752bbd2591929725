"""Frequent itemsets with Spark's parallel FP-growth, and the rules between them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float,
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset in at least ceil(min_support * n) baskets, n counting every row.

    Returns ``items`` (sorted by code point), ``itemset`` ('[a,b]'), ``size``
    and ``freq``.  Repeated items inside a basket are removed first.
    """
    data = baskets.select(F.array_distinct(F.col(items)).alias("items"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    found = fp.fit(data).freqItemsets
    ordered = F.array_sort("items")
    return found.select(
        ordered.alias("items"),
        F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias("itemset"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
    )


def frequent_sequences(steps: DataFrame, who: str, when: str, items: str, min_support: float) -> DataFrame:
    """Every ordered list of item sets that at least ``min_support`` of all ``who`` follow.

    ``steps`` has one row per ``who`` and ``when`` with the set of ``items`` of that step.
    Returns ``sequence`` ('[a,b] > [c]'), ``length`` (number of sets) and ``freq``.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(when).alias("when"), F.col(items).alias("items"))))
    histories = steps.groupBy(who).agg(ordered.alias("steps")).select(F.col("steps.items").alias("sequence"))
    # No limit on the number of items in a sequence.
    found = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(histories)
    sets = F.transform("sequence", lambda s: F.concat(F.lit("["), F.array_join(F.array_sort(s), ","), F.lit("]")))
    return found.select(F.array_join(sets, " > ").alias("sequence"), F.size("sequence").alias("length"), F.col("freq").cast("bigint"))


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules 'baskets with these items also hold that one' between frequent itemsets.

    ``itemsets`` holds ``items`` (sorted, without repeats) and ``freq``, and every subset
    of a set that it holds; ``n`` is the number of baskets.  Each set of two and more
    items gives one rule per item: its frequency is found by one join with the sets that
    lack the item, and the frequency of the item itself by another.
    """
    parts = F.transform("items", lambda y: F.struct(F.array_except("items", F.array(y)).alias("antecedent"), y.alias("consequent")))
    rules = itemsets.where(F.size("items") > 1).select("freq", F.inline(parts))
    sets = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_with"))
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_alone"))
    confidence = F.col("freq") / F.col("_with")
    return (
        rules.join(sets, "antecedent")
        .where(confidence >= min_confidence)
        .join(single, "consequent")
        .select(
            F.concat(F.lit("["), F.array_join("antecedent", ","), F.lit("] => "), F.col("consequent")).alias("rule"),
            "antecedent", "consequent", "freq", confidence.alias("confidence"),
            (confidence / (F.col("_alone") / F.lit(n))).alias("lift"),
        )
    )
