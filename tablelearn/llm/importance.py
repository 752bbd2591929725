"""Resampling of a corpus towards a target distribution by importance weights.

Every hashed word feature has a gain: how much more frequent it is in the target
texts than in the corpus.  A document's weight sums the gains of its features, read
from one array.  Adding Gumbel noise to the weights turns the highest scores into a
draw without replacement.  Exact ranks come from parallel sorting by regular sampling:
sorted runs give splitters at regular steps, each range between splitters is merged by
itself, and the sizes of the ranges before it give its first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablelearn.session import checkpoint_root

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
BLOCK = 1 << 20
ROWS_PER_RANGE = 1_000_000
MOST_SAMPLES = 200_000


def feature_buckets(text: str | None, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of all runs of 1 to ``longest`` words, as (run length, buckets) per block of text."""
    data = (text or "").encode().translate(WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        cut = data.find(b" ", at + BLOCK)
        stop = len(data) if cut < 0 else cut
        words = data[at:stop].split()
        yield 1, np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
        for n in range(2, longest + 1):
            run = before[max(0, len(before) - n + 1) :] + words
            grams = [b" ".join(run[i : i + n]) for i in range(len(run) - n + 1)]
            yield n, np.fromiter(map(zlib.crc32, grams), np.int64, len(grams)) % buckets
        if longest > 1:
            before = (before + words)[1 - longest :]
        at = stop


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in summed.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed bucket shares, rounded down."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def gumbel_noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel draw that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((4, len(batch)), np.int64)
            for i, (doc_id, text) in enumerate(zip(*batch.columns)):
                for n, found in feature_buckets(text.as_py(), longest, len(shared.value)):
                    rows[:3, i] += (len(found) * (n == 1), len(found), shared.value[found].sum())
                rows[3, i] = rows[2, i] + gumbel_noise(doc_id.as_py(), seed)
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_words long, n_features long, weight long, score long"
    )


def _sort_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Keys that sort by falling score, then rising id (nulls last), then stored row."""
    for doc_id, score, row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "score", "row"))):
        yield -score, doc_id is None, doc_id, row


def ranked_by_score(rows: DataFrame, n_rows: int, n_ranges: int) -> DataFrame:
    """Add ``rank``, 1 for the highest ``score``; ties go to the smaller ``doc_id``.

    ``row`` must tell rows apart; it orders rows that tie in both, so no range holds
    more than its share however many rows are equal.
    """
    step = max(1, n_rows // MOST_SAMPLES)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]

    def regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each run starts at another place, so that short runs count by their share.
        skip = TaskContext.get().partitionId() * 7919 % step
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, len(batch), step)))
            skip = (skip - len(batch)) % step

    keys = rows.select("doc_id", "score", "row")
    runs = keys.sortWithinPartitions(*order).mapInArrow(regular_samples, keys.schema)
    samples = sorted(key for batch in runs.toArrow().to_batches() for key in _sort_keys(batch))
    splitters = [samples[len(samples) * i // n_ranges] for i in range(1, n_ranges)] if samples else []
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def with_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [bisect_right(shared.value, key) for key in _sort_keys(batch)]
            yield batch.append_column("range", pa.array(ranges, pa.int32()))

    dealt = rows.mapInArrow(with_range, StructType([*rows.schema, StructField("range", IntegerType())]))
    sizes = dict(dealt.groupBy("range").count().collect())
    before, total = [], 0
    for i in range(n_ranges):
        before.append((i, total))
        total += sizes.get(i, 0)
    starts = rows.sparkSession.createDataFrame(before, "range int, before long")
    merged = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (
        dealt.withColumn("place", merged)
        .join(F.broadcast(starts), "range")
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("range", "before", "place")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that their words follow the target texts.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank`` (1, 2, ... for the drawn ones, null for all others).  Only documents of
    ``least_words`` and more take part.  A null or empty text has no features and
    weight 0.  Rows that repeat an id get the same noise and are drawn one by one; a
    null id is an id of its own that ties last.  An empty corpus gives no rows, an empty
    target weights that favour rare words.  Texts are read in blocks, so a very long one
    needs no more memory than its own size.  Only the id and text columns are read.

    The tasks share one gain per bucket and one splitter per range of a million rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = (
        scored_documents(docs, gains, longest, seed)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    takes_part = F.col("n_words") >= least_words
    n_rows = scored.where(takes_part).count()
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_RANGE)
    ranked = ranked_by_score(scored.where(takes_part), n_rows, n_ranges)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = F.when(F.col("rank") <= percent * n_rows // 100, F.col("rank")).alias("rank")
    others = scored.where(~takes_part).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, drawn).union(others)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn towards the benchmark's words."""
    return resample(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
