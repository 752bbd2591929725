"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``root``; nodes without a link to another node are left
    out.  Large-star and small-star steps alternate until the links no longer
    change: they are then one star around each component's smallest node.  Only
    minima are aggregated per node, so a node with many links is never gathered.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while before[0]:
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (
            around.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
            .checkpoint()
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        links, after = small, _state(small)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )
