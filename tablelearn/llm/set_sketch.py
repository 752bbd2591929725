"""Near-duplicate detection on shingle sets with SetSketch registers.

A register holds the exponentially spaced level of the least of one random value per
shingle, so similar sets agree in many registers and the sketch of a union is the larger
of each register.  Documents that agree in a whole band of registers become candidates,
the likelihood of both sketches rules out unlike ones, and full sets confirm the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.word_windows import gram_hashes, mixed, word_hashes, word_spans
from tablelearn.session import checkpoint_root

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE = 1.02, 20
CHUNK = 128
BLOCK_SETS, BLOCK_COST = 1000, 1_000_000
COLUMNS = 4096
MOST_SENT = 1_000_000
#: A pair is ruled out where even the least wanted similarity is exp(18) times less likely
#: than the best one, which is six standard deviations.
LEAST_LOG_RATIO = -18.0

_rng = np.random.default_rng(20260202)
FACTORS = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_FACTORS = _rng.integers(1, 2**63, (BANDS, BAND_REGISTERS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; of all words if they are fewer."""
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    starts, ends = word_spans(data, IN_WORD)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(data, starts, ends), min(shingle_words, len(starts))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of shingle hashes; the sketch of a union is the larger of each register."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), CHUNK):
        np.minimum(least, (shingles[at : at + CHUNK, None] * FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-((least >> np.uint64(11)) + 0.5) / 2**53) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 2**15 - 1).astype(np.int16)


def log_ratio(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """How likely ``similarity`` or more is against the likeliest value, as a logarithm.

    ``a`` and ``b`` hold one sketch per row.  The chances that a register of one set is
    larger, smaller or equal follow from the known set sizes and the similarity.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    share_a = (size_a / (size_a + size_b))[:, None]
    values = np.append(np.linspace(0, 1, 101), similarity)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)

    up = chance(share_a - (1 - share_a) * values)
    down = chance(1 - share_a - share_a * values)
    likely = larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))
    return likely[:, values >= similarity].max(axis=1) - likely.max(axis=1)


def _sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, digest and sketch of every row, with a key of its text and a row number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests), pa.array(sketches, pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), *columns], names)

    names = ["doc_id", "text_key", "size", "digest", "sketch"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(run, f"doc_id {kind}, text_key long, size long, digest binary, sketch binary")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """(``bucket``, ``node``) for every band in which a set agrees with another one.

    ``weight`` counts the members of all buckets that the node is in: it is largest for
    the text that most others were copied from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int16)
            bands = levels.reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
            keys = mixed((mixed(bands + np.uint64(1)) * BAND_FACTORS).sum(axis=2, dtype=np.uint64))
            nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
            yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], ["bucket", "node"])

    members = sets.select("node", "sketch").mapInArrow(run, "bucket long, node long").checkpoint()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "bucket").checkpoint()
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    return members.drop("n").join(weights, "node")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` of the wanted sets, read from their texts again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_set(t.as_py(), shingle_words).view(np.int64) for t in batch.column("text")]
            yield pa.record_batch([batch.column("node"), pa.array(shingles, pa.list_(pa.int64()))], ["node", "shingles"])

    keys = wanted.select("node", F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).checkpoint()
    if keys.count() <= MOST_SENT:
        keys = F.broadcast(keys)
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    texts = docs.join(keys, same).select("node", "text")
    return texts.mapInArrow(run, "node long, shingles array<long>").checkpoint()


def _of(table: DataFrame, end: str) -> DataFrame:
    """The table with its node named ``end`` and all other columns ending in it."""
    return table.select(*(F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in table.columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        sketches = [np.frombuffer(b"".join(s), np.int16).reshape(-1, REGISTERS) for s in (a, b)]
        return pd.Series(log_ratio(*sketches, size_a.to_numpy(), size_b.to_numpy(), percent / 100) >= LEAST_LOG_RATIO)

    known = sets.select("node", "size", "sketch")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(_of(known, "a"), "a")
        .join(_of(known, "b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        .where(likely("sketch_a", "sketch_b", "size_a", "size_b"))
        .select("a", "b")
        .join(_of(full, "a"), "a")
        .join(_of(full, "b"), "b")
        .where(both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * percent)
        .select("a", "b")
    )


def shared_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many shingles every set of ``a`` shares with every set of ``b``."""
    sides = [(np.repeat(np.arange(len(x)), x.value_lengths()), x.flatten().to_numpy()) for x in (a, b)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    counts = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(common), COLUMNS):
        columns, parts = common[at : at + COLUMNS], []
        for (row, shingle), n in zip(sides, counts.shape):
            place = np.minimum(np.searchsorted(columns, shingle), len(columns) - 1)
            held = columns[place] == shingle
            parts.append(np.zeros((n, len(columns)), np.float32))
            parts[-1][row[held], place[held]] = 1
        counts += parts[0] @ parts[1].T
    return counts


def joined_by_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a link matrix the first row that links join it to, or its size."""
    none = len(linked)
    rows, columns = np.arange(none), np.full(linked.shape[1], none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        after = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        if (after == rows).all():
            return rows, columns
        rows = after


def _bridges(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of one ``leader`` that don't share a root yet.

    Members outside the leader's component are compared with all members, as blocks of
    bounded size, so that any number of tasks can share a large group.  A block returns
    at most one link per member.
    """
    cost = F.col("size") + BLOCK_COST // BLOCK_SETS
    blocks = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("apart"), cost).otherwise(0)) / BLOCK_COST).alias("n_apart"),
        F.ceil(F.sum(cost) / BLOCK_COST).alias("n_all"),
    )
    members = members.join(blocks, "leader")
    dealt = "inline(transform(sequence(0, {} - 1), other -> struct({} as x, {} as y)))"
    own = "pmod(xxhash64(node), {})"
    apart = F.expr(dealt.format("n_all", own.format("n_apart"), "other"))
    every = F.expr(dealt.format("n_apart", "other", own.format("n_all")))
    dealt = (
        members.where("apart")
        .select("leader", "node", "apart", apart)
        .union(members.select("leader", "node", F.lit(False), every))
        .join(full, "node")
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sides = [table.filter(mask) for mask in (table["apart"], pc.invert(table["apart"]))]
        if not all(map(len, sides)):
            return none
        sets = [side["shingles"].combine_chunks() for side in sides]
        sets = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in sets]
        nodes = [side["node"].to_numpy() for side in sides]
        shared = shared_counts(*sets)
        sizes = [x.value_lengths().to_numpy() for x in sets]
        linked = shared * 100 >= (sizes[0][:, None] + sizes[1] - shared) * percent
        first, second = joined_by_links(linked)
        a, b = np.append(first, second), np.concatenate(nodes)
        held = a < len(first)
        return pa.table({"a": nodes[0][a[held]], "b": b[held]})

    none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    return dealt.groupBy("leader", "x", "y").applyInArrow(run, "a long, b long").where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar.

    Two sets link where the shingles in both make up at least ``percent`` of those in
    either.  Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach) and ``kept`` (whether that is the row's own id).
    Letters A-Z count as lower case; a text with fewer words than a shingle is one
    shingle; null and wordless texts have none and link to nothing.  Null ids are passed
    over when the smallest is taken.  Repeated rows share one group, and all that carry
    the smallest id are kept.  Columns other than ``doc_id`` and ``text`` are not read.

    Of the sets that agree in a band of registers, all meet the most copied one first,
    which joins most groups with one comparison per member.  Only members that stay
    apart are then compared with all that met the same one, so no link is lost.  Two sets at the
    least similarity miss all 32 bands once in 4 million pairs, more similar ones
    practically never.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    marked = _sketched(docs, shingle_words)
    classes = marked.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first")).checkpoint()
    sets = marked.join(classes.select("node"), F.col("row") == F.col("node")).drop("row", "digest").checkpoint()
    members = _bucket_members(sets).checkpoint()
    full = _full_sets(docs, sets.join(members.select("node").distinct(), "node"), shingle_words)

    leaders = members.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    led = members.join(leaders, "bucket").where("node <> leader").select("leader", "node").distinct().checkpoint()
    pairs = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = _confirmed(pairs, sets, full, percent).checkpoint()

    roots = connected_components(links)
    placed = (
        led.join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(_of(roots, "leader"), "leader", "left")
        .withColumn("apart", F.col("root") != F.coalesce("root_leader", "leader"))
    )
    split = placed.groupBy("leader").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = placed.join(split.select("leader"), "leader").join(sets.select("node", "size"), "node").checkpoint()
    links = links.union(_bridges(placed, full, percent))

    classes = classes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "root").select("digest", "component_id")
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    grouped = marked.where("size > 0").join(named, "digest").select(*columns)
    alone = marked.where("size = 0").withColumn("component_id", F.col("doc_id")).select(*columns)
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
