"""Benchmark decontamination by winnowing.

Every text keeps the minimum hash of its 5-word grams per window of 6 grams.  A
window spans 10 words, so two texts that share 10 consecutive words always share a
fingerprint.  Hits are extended to the 10-word windows around them, and those are
compared as text, so no hash decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.word_windows import (
    gram_hashes,
    mixed,
    window_minima,
    word_hashes,
    word_spans,
)
from tablelearn.session import checkpoint_root

SPAN_WORDS, GRAM_WORDS = 10, 5
FILTER_BITS = 25
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
WINDOWS = "array<struct<at:int,size:int,words:string>>"


class _Words:
    """The lower-cased words of one text with their hashes."""

    def __init__(self, text: str | None) -> None:
        self.data = (text or "").encode().translate(LOWER)
        codes = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = word_spans(codes, IS_WORD)
        self.hashes = word_hashes(codes, self.starts, self.ends)

    def fingerprints(self) -> np.ndarray:
        """The winnowed hash of every 10-word window."""
        grams = gram_hashes(self.hashes, GRAM_WORDS)
        return window_minima(grams, SPAN_WORDS - GRAM_WORDS + 1)

    def window(self, at: int, size: int) -> dict:
        span = self.data[self.starts[at] : self.ends[at + size - 1]]
        words = span.translate(_SPACED).split(b" ")
        return {"at": at, "size": size, "words": " ".join(w.decode() for w in words if w)}


_SPACED = bytes(c if IS_WORD[c] else 32 for c in range(256))


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions of the hashes in the filter; windows of other sizes fall elsewhere."""
    return mixed(hashes + np.uint64(size)) >> np.uint64(64 - FILTER_BITS)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Every window of every item, with the filter slots of its two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = _Words(text)
                n = min(len(words.starts), SPAN_WORDS)
                if not n:
                    continue
                whole = _slots(gram_hashes(words.hashes, n), n).tolist()
                marks = whole
                if n == SPAN_WORDS:
                    marks = _slots(words.fingerprints(), 0).tolist()
                rows += [
                    {"item": item, "size": n, "words": words.window(i, n)["words"]}
                    | {"slots": [whole[i], marks[i]]}
                    for i in range(len(whole))
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("item", pa.string()), ("size", pa.int32()), ("words", pa.string())]
        + [("slots", pa.list_(pa.int64()))]
    )
    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item string, size int, words string, slots array<long>"
    )


def _candidates(docs: DataFrame, bits: np.ndarray, short: list[int]) -> DataFrame:
    """Word count of every document, and those of its windows that pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    def passes(slots: np.ndarray) -> np.ndarray:
        byte = shared.value[(slots >> np.uint64(3)).astype(np.int64)]
        return (byte >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, windows = [], []
            for text in batch.column(1):
                words, found = _Words(text.as_py()), []
                counts.append(len(words.starts))
                if counts[-1] >= SPAN_WORDS:
                    hit = np.flatnonzero(passes(_slots(words.fingerprints(), 0)))
                    if len(hit):
                        whole = gram_hashes(words.hashes, SPAN_WORDS)[hit]
                        hit = hit[passes(_slots(whole, SPAN_WORDS))]
                    found += [words.window(i, SPAN_WORDS) for i in hit.tolist()]
                for n in short:
                    hit = np.flatnonzero(passes(_slots(gram_hashes(words.hashes, n), n)))
                    found += [words.window(i, n) for i in hit.tolist()]
                windows.append(found)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(windows, kind)],
                ["doc_id", "n_words", "windows"],
            )

    kind = pa.list_(
        pa.struct([("at", pa.int32()), ("size", pa.int32()), ("words", pa.string())])
    )
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_words long, windows {WINDOWS}"
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of every document lie in a passage of the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item's 10-word window), ``n_items`` (items with such windows),
    ``items_sha256`` (of their ids, sorted as strings and joined by commas) and
    ``contaminated``.  An item of 1 to 9 words counts as one window; null and wordless
    texts have none.  An item with a null id marks words but is not counted.  Repeated
    rows are judged one by one.  Only the ids and texts of both tables are read.

    What the tasks share is a filter of fixed size (4 MB), whatever the benchmark's;
    when it fills up, more windows reach the join, and the result stays the same.
    """
    checkpoint_root(docs.sparkSession)
    windows = _benchmark_windows(benchmark).checkpoint()
    words = (
        windows.select(F.explode("slots").alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sizes = [r.size for r in windows.select("size").distinct().collect()]
    short = sorted(n for n in sizes if n < SPAN_WORDS)
    rows = (
        _candidates(docs, np.unpackbits(bits.view(np.uint8), bitorder="little"), short)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = rows.select("row", F.inline("windows")).join(
        windows.select("size", "words").distinct(), ["size", "words"]
    )
    hit = (
        found.select("row", F.explode(F.expr("sequence(at, at + size - 1)")).alias("word"))
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_hit"))
    )
    items = (
        found.select("row", "size", "words")
        .distinct()
        .join(windows.select("size", "words", "item").distinct(), ["size", "words"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<string>")
    ids = F.coalesce("items", none)
    return (
        rows.drop("windows")
        .join(hit, "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap of every document with the benchmark's items."""
    return benchmark_overlap(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
