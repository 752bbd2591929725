"""Near-duplicate detection with SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.session import checkpoint_root

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEGMENTS, SEGMENT_BITS = 2, 32
CLOSE = "a <> b and bit_count(a ^ b) <= 2"
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(min(shingle_words, len(words)))))
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = np.array([digest(join(s), seed) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (as a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["doc_id", "fp"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def _flip(bit: int) -> Column:
    return F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")


def _segment(value: Column, segment: int) -> Column:
    """One segment of a fingerprint as a table key; the segment's number keeps tables apart."""
    mask = (1 << SEGMENT_BITS) - 1
    part = F.shiftrightunsigned(value, segment * SEGMENT_BITS).bitwiseAND(F.lit(mask).cast("long"))
    return F.struct(F.lit(segment).alias("segment"), part.alias("value"))


def _probes(value: Column) -> Column:
    """Keys of the radius-1 balls around the segments.

    Of two segments that differ in one bit, only the one that lacks the bit looks
    for the other, so the two meet once.
    """
    balls = []
    for segment in range(SEGMENTS):
        balls.append(_segment(value, segment))
        for bit in range(segment * SEGMENT_BITS, (segment + 1) * SEGMENT_BITS):
            lacks = value.bitwiseAND(_flip(bit)) == 0
            balls.append(F.when(lacks, _segment(value.bitwiseOR(_flip(bit)), segment)))
    return F.array_compact(F.array(*balls))


def _links_in_crowds(fps: DataFrame) -> DataFrame:
    """Links that connect fingerprints whose segments are shared by very many others.

    All segments take part in the key at once: a fingerprint is entered under itself
    and every value one bit away, so two that differ in 2 bits meet at the values
    halfway between them.  An entry has at most 65 members, all within 2 bits of
    each other; linking them to the smallest one connects them without all pairs.
    """
    flips = F.array(F.lit(0).cast("long"), *map(_flip, range(64)))

    def around(value: str) -> Column:
        return F.explode(F.transform(flips, lambda f: F.col(value).bitwiseXOR(f)))

    met = (
        fps.select("fp", around("fp").alias("key"))
        .groupBy("key")
        .agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    more = (
        met.where("n > 2")
        .select("a", around("key").alias("fp"))
        .distinct()
        .hint("merge")  # as for the probes, these rows are far more than Spark expects
        .join(fps, "fp")
        .select("a", F.col("fp").alias("b"))
    )
    return met.where("n = 2").select("a", "b").union(more).where(CLOSE)


def _looked_up(fps: DataFrame, table: DataFrame) -> DataFrame:
    """Every fingerprint ``a`` with each ``b`` that ``table`` has under one of its probes.

    Spark takes the exploded probes for as many rows as there are fingerprints, so
    without the hint it would gather them on the driver to broadcast them.
    """
    probes = fps.select(F.col("fp").alias("a"), F.explode(_probes(F.col("fp"))).alias("key"))
    return probes.hint("merge").join(table, "key").select("a", "b")


def close_pairs(fps: DataFrame, crowd: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` at 2 or fewer differing bits.

    There is one table per segment, keyed by the segment's value.  Two differing bits
    leave at least one of the two segments with at most one of them, so looking up
    the radius-1 ball of every segment finds all partners; whole distances are then
    verified.  An entry with more than ``crowd`` fingerprints isn't compared pair by
    pair: those that belong to it or look it up are indexed again by all segments.
    """
    parallel = fps.sparkSession.conf.get("spark.sql.shuffle.partitions")
    fps = fps.repartition(int(parallel), "fp")
    members = fps.select(
        F.explode(F.array(*(_segment(F.col("fp"), s) for s in range(SEGMENTS)))).alias("key"),
        F.col("fp").alias("b"),
    )
    crowded = members.groupBy("key").count().where(F.col("count") > crowd).select("key").checkpoint()
    table = members.join(crowded, "key", "left_anti").unionByName(
        crowded.withColumn("b", F.lit(None).cast("long"))
    )
    found = _looked_up(fps, table).where(f"b is null or ({CLOSE})").distinct().checkpoint()
    # A null partner stands for a crowded entry.  Its members look it up themselves.
    in_crowds = found.where("b is null").select(F.col("a").alias("fp"))
    return found.where("b is not null").union(_links_in_crowds(in_crowds)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Connected groups of documents whose fingerprints differ in at most 2 bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach.  Texts without words (null,
    empty, white space) have fingerprint zero and link like any other.  Null ids are
    passed over when the smallest is taken; repeated rows share one fingerprint.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    fps = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_pairs(fps.select("fp")))
    rooted = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
