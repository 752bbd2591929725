"""Exact deduplication by radix partitioning on successive blocks of bytes.

Documents start in one group.  Every level splits the groups by the next block
of bytes and sets aside documents that are alone, or whose text has ended
together with the block.  What is left in one group at its end is equal byte for
byte, so no digest takes part in the comparison.  Blocks grow from level to level:
the first, short one already separates most documents, and only the few that
still share a group carry the rest of their text further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit("")),
        WHITE_SPACE,
        F.coalesce(text, F.lit("")),
    )


def exact_groups(docs: DataFrame, first_block: int = 32, growth: int = 64) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the compared text).  The longest original
    text of a group stays, then the smallest ``doc_id``; a null id comes last, and
    of fully repeated rows exactly one stays.  Null and empty texts form one
    group.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    bare = without_white_space(F.col("text"))
    live = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.sha2(bare, 256).alias("text_sha256"),
        F.lit(0).cast("long").alias("node"),
        bare.cast("binary").alias("rest"),
    )
    keys, settled, width = ["node", "block", "ended"], [], first_block
    while True:
        cut = live.withColumns(
            {
                "block": F.substring("rest", 1, width),
                "ended": F.octet_length("rest") <= width,
            }
        )
        shared = (
            cut.groupBy(*keys)
            .count()
            .where("count > 1")
            .select(*keys, F.monotonically_increasing_id().alias("child"))
            .checkpoint()
        )
        going_on = F.col("child").isNotNull() & ~F.col("ended")
        split = (
            cut.join(shared, keys, "left")
            .select(
                "doc_id",
                "row",
                "chars",
                "text_sha256",
                going_on.alias("going_on"),
                F.col("child").alias("node"),
                F.when(going_on, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
            )
            .checkpoint()
        )
        settled.append(
            split.where("not going_on")
            .drop("going_on", "rest")
            .withColumn("level", F.lit(len(settled)))
        )
        live = split.where("going_on").drop("going_on")
        if live.isEmpty():
            break
        width *= growth
    rows = reduce(DataFrame.unionByName, settled)
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = (
        rows.where("node is not null")
        .groupBy("level", "node")
        .agg(best.alias("best"), F.count("*").alias("size"))
    )
    alone = F.col("size").isNull()
    return rows.join(groups, ["level", "node"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which copy stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
