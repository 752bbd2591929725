"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key that places equal texts side by side.  A size-weighted
sample of the keys gives quantile boundaries, and the records are range-partitioned by
them; ranges that turn out overfull are sampled again and subdivided.  Large groups of
equal texts get a shard with room for them; all other records fill up the shards in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root

ROW_OVERHEAD = 8
LOW_BITS = 32


def _key() -> Column:
    """Text hash in the upper half, id hash in the lower: a group of copies can be cut."""
    low = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << LOW_BITS) - 1))
    high = F.shiftleft(F.xxhash64("text"), LOW_BITS)
    return high.bitwiseOR(low)


def _interval(cuts: np.ndarray) -> Callable[..., Column]:
    """A function that numbers the interval between sorted ``cuts`` that a value lies in."""

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(), "right").astype(np.int32))

    return number


def _boundaries(rows: DataFrame, range_bytes: float, large: np.ndarray, draws_per_range: int) -> np.ndarray:
    """Keys that cut the records into ranges of about ``range_bytes``.

    A record is drawn with a probability in proportion to its size, so about
    ``draws_per_range`` are drawn for each range.  Only groups named in ``large`` are
    cut; any other boundary moves to the start of its group.
    """
    step = range_bytes / draws_per_range
    chance = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance * step < F.col("size")).select("key", "size").toPandas().sort_values("key")
    weight = np.maximum(drawn["size"].to_numpy(float), step).cumsum()
    wanted = np.arange(range_bytes, weight[-1] if len(weight) else 0, range_bytes)
    keys = drawn["key"].to_numpy(np.int64)[np.searchsorted(weight, wanted)]
    return np.unique(np.where(np.isin(keys >> LOW_BITS, large), keys, keys >> LOW_BITS << LOW_BITS))


def _ranges(rows: DataFrame, range_bytes: float, large: np.ndarray, draws_per_range: int) -> np.ndarray:
    """Boundaries after all overfull ranges that can be cut have been subdivided."""
    bounds, part = np.zeros(0, np.int64), rows
    while True:
        more = np.union1d(bounds, _boundaries(part, range_bytes, large, draws_per_range))
        if len(more) == len(bounds):
            return bounds
        bounds = more
        sized = rows.withColumn("range", _interval(bounds)("key"))
        overfull = sized.groupBy("range").agg(F.sum("size").alias("n")).where(F.col("n") > 2 * range_bytes)
        part = sized.join(F.broadcast(overfull.select("range")), "range", "left_semi")


def _homes(groups: list[tuple[int, int]], room: np.ndarray) -> dict[int, int]:
    """A shard for each (group, bytes) that still fits into one, largest first; takes up ``room``."""
    homes = {}
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard = int(np.argmax(room))
        if size <= room[shard]:
            homes[group] = shard
            room[shard] -= size
    return homes


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 8, draws_per_range: int = 50, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Put every record into one of ``shards`` shards with nearly equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` and ``slot``, a gapless position within the shard.  Equal
    texts share a shard; only a group for which no shard has room left is cut.  Null
    texts count as empty, null ids and repeated rows are records like any other, a very
    long text is one record, and an empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            _key().alias("key"),
        )
        .checkpoint()
    )
    total, n = rows.agg(F.sum("size"), F.count("*")).first()
    if total is None:
        return rows.select(
            "doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")
        )
    range_bytes = total / max(shards * ranges_per_shard, n // rows_per_range)
    group = F.shiftright("key", LOW_BITS)
    # At most two such groups per range.
    sizes = rows.groupBy(group.alias("group")).agg(F.sum("size").alias("n")).where(F.col("n") > range_bytes / 2)
    groups = [tuple(r) for r in sizes.collect()]
    large, room = np.array(sorted(g for g, _ in groups), np.int64), np.full(shards, total / shards)
    homes = _homes(groups, room)
    bounds = _ranges(rows, range_bytes, large, draws_per_range)
    shard_of = np.array([homes.get(g, -1) for g in large.tolist()], np.int32)

    @F.pandas_udf("int")
    def home(groups: pd.Series) -> pd.Series:
        """The group's own shard; -1 for a large group to be cut, -2 for all others."""
        at = np.searchsorted(large, groups.to_numpy())
        known = np.append(large, 0)[at] == groups.to_numpy()
        return pd.Series(np.where(known & (at < len(large)), np.append(shard_of, -2)[at], -2).astype(np.int32))

    ranged = rows.withColumns({"range": _interval(bounds)("key"), "home": home(group)}).withColumn(
        "filling", F.when(F.col("home") < 0, F.col("size")).otherwise(0)
    )
    per_range = ranged.groupBy("range").agg(F.sum("filling").alias("n"))
    # One row per range: the window is over the table of ranges only.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    in_order = Window.partitionBy("range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    together = Window.partitionBy("range", group)
    placed = (
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("start", F.col("offset") + F.sum("filling").over(in_order) - F.col("filling"))
        .withColumns({"group_start": F.min("start").over(together), "group_size": F.sum("filling").over(together)})
        .withColumn(
            "middle",
            F.when(F.col("home") == -2, F.col("group_start") + F.col("group_size") / 2)
            .otherwise(F.col("start") + F.col("size") / 2),
        )
        .withColumn("filled", _interval(np.cumsum(room)[:-1])("middle"))
        .withColumn("shard", F.when(F.col("home") >= 0, F.col("home")).otherwise(F.col("filled")))
        .select("doc_id", "size", "text_crc32", "key", "range", "shard")
        .checkpoint()
    )
    pieces = placed.groupBy("shard", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    in_piece = Window.partitionBy("shard", "range").orderBy("key", "doc_id", "size")
    return (
        placed.withColumn("position", F.row_number().over(in_piece) - 1)
        .join(F.broadcast(pieces), ["shard", "range"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("position")).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
