"""Product-quantised vector codes, with codebooks trained on all vectors.

Vectors are cut into equal parts, and each part position has a small codebook, fitted
by Lloyd's rounds.  Every task keeps its vectors in blocks, with one cover tree per part
position.  Where the triangle inequality shows that a whole subtree is nearest to one
entry, the subtree's sum is read from cumulative sums; only the points of ambiguous
leaves are compared one by one.  All arithmetic is on integers, so the result depends
neither on the layout of the rows nor on the order of the sums.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tablelearn.session import checkpoint_root

SCALE = 4096
LARGEST = 1 << 26
MOST_ENTRIES = 256
BLOCK_ROWS = 4096
LEAF_POINTS = 64


class CoverTree:
    """Integer points as nested balls: siblings lie apart, and each level halves the radius.

    ``order`` lists the points so that each node covers a contiguous run of them; its
    first point is its centre.  ``nodes`` holds start, end, first child and number of
    children per node; ``radius`` the distance of its farthest point.
    """

    def __init__(self, order: np.ndarray, nodes: np.ndarray, radius: np.ndarray, points: np.ndarray) -> None:
        self.order, self.nodes, self.radius = order, nodes, radius
        self.points = points[order].astype(np.int64)
        self.sums = np.zeros((len(order) + 1, points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=self.sums[1:])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        exact = points.astype(float)
        order, nodes, radii = np.arange(len(points)), [[0, len(points), 0, 0]], []
        for node in nodes:
            start, end = node[:2]
            run = order[start:end]
            away = np.sqrt(((exact[run] - exact[run[0]]) ** 2).sum(axis=1))
            radii.append(away.max())
            if len(run) <= LEAF_POINTS or not radii[-1]:
                continue
            node[2], at = len(nodes), start
            while len(run):
                near = away <= radii[-1] / 2
                stop = at + int(near.sum())
                order[at:stop], run = run[near], run[~near]
                nodes.append([at, stop, 0, 0])
                at = stop
                if len(run):
                    away = np.sqrt(((exact[run] - exact[run[0]]) ** 2).sum(axis=1))
            node[3] = len(nodes) - node[2]
        return cls(order, np.array(nodes), np.array(radii), points)

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of points with their nearest entry: arrays of starts, ends and entries."""
        front = np.zeros(1, np.int64)
        while len(front):
            start, end, child, children = self.nodes[front].T
            apart = _distances(self.points[start], entries)
            nearest = apart.argmin(axis=1)
            rows = np.arange(len(front))
            best = np.sqrt(apart[rows, nearest].astype(float))
            apart[rows, nearest] = np.iinfo(np.int64).max
            second = np.sqrt(apart.min(axis=1).astype(float))
            sure = best + 2 * self.radius[front] < second * (1 - 1e-9)
            yield start[sure], end[sure], nearest[sure]
            leaf = ~sure & (children == 0)
            if leaf.any():
                at = _ranges(start[leaf], end[leaf])
                yield at, at + 1, _distances(self.points[at], entries).argmin(axis=1)
            deeper = ~sure & (children > 0)
            front = _ranges(child[deeper], child[deeper] + children[deeper])


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the half-open ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _pack(points: np.ndarray, parts: int) -> bytes:
    """The points and one cover tree per part position, in their smallest whole-number types."""
    fits = np.abs(points).max() < 1 << 15
    arrays = {"points": points.astype(np.int16 if fits else np.int32)}
    for part, piece in enumerate(np.split(points, parts, axis=1)):
        tree = CoverTree.build(piece)
        arrays[f"order{part}"] = tree.order.astype(np.uint16)
        arrays[f"nodes{part}"] = tree.nodes.astype(np.uint16)
        arrays[f"radius{part}"] = tree.radius
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpack(packed: bytes, parts: int) -> tuple[np.ndarray, list[CoverTree]]:
    stored = np.load(io.BytesIO(packed))
    points = stored["points"].astype(np.int64)
    names = ("order", "nodes", "radius")
    return points, [
        CoverTree(*(stored[f"{name}{part}"].astype(kind) for name, kind in zip(names, (int, int, float))), piece)
        for part, piece in enumerate(np.split(points, parts, axis=1))
    ]


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The scaled components, rounded down, one row per vector."""
    values = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _planted(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """Blocks of vectors with their trees; the other columns stay beside them as ``rows``."""
    others = F.struct(*(F.col(f"`{name}`") for name in vectors.columns if name != column))

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        packed, rows = _pack(_whole_numbers(table["vector"].chunk(0)), parts), table["row"].chunk(0)
        return pa.record_batch([pa.array([packed]), pa.ListArray.from_arrays([0, len(rows)], rows)], ["trees", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                held.append(batch.slice(at, BLOCK_ROWS))
                if sum(map(len, held)) >= BLOCK_ROWS:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    rows = vectors.select(F.col(f"`{column}`").alias("vector"), others.alias("row"))
    schema = StructType([StructField("trees", BinaryType()), StructField("rows", ArrayType(rows.schema["row"].dataType))])
    return rows.mapInArrow(run, schema)


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moves to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for packed in batch.column(0):
                for part, tree in enumerate(_unpack(packed.as_py(), parts)[1]):
                    for start, end, entry in tree.assign(shared.value[part]):
                        np.add.at(totals[part, :, :width], entry, tree.sums[end] - tree.sums[start])
                        np.add.at(totals[part, :, width], entry, end - start)
        flat = totals.ravel()
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

    summed = blocks.select("trees").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in summed.collect():
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of all blocks with ``code`` and ``error``."""
    parts = len(books)
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, rows in zip(*batch.columns):
                points, trees = _unpack(packed.as_py(), parts)
                codes, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for part, tree in enumerate(trees):
                    for start, end, entry in tree.assign(shared.value[part]):
                        codes[tree.order[_ranges(start, end)], part] = np.repeat(entry, end - start)
                    nearest = shared.value[part][codes[:, part]]
                    error += ((np.split(points, parts, axis=1)[part] - nearest) ** 2).sum(axis=1)
                texts = pa.array([code.tobytes().hex() for code in codes])
                columns = dict(zip(kept, rows.values.flatten())) | {"code": texts, "error": pa.array(error)}
                yield pa.RecordBatch.from_pydict(columns)

    fields = blocks.schema["rows"].dataType.elementType
    kept = fields.names
    return blocks.mapInArrow(run, StructType([*fields, StructField("code", StringType()), StructField("error", LongType())]))


def compress(
    vectors: DataFrame,
    column: str,
    key: str,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by its parts' nearest codebook entries.

    Returns the rows without ``column`` but with ``code`` (two hex digits per part) and
    ``error`` (squared distance to the coded vector, on components scaled by 4096), and
    the codebooks (part, entry, place).  The vectors with the smallest ``key`` are the
    first entries; with fewer vectors than ``entries`` the codebooks are shorter.  Ties
    go to the lower entry.

    Rows are left out if their vector is null, holds a null or a number that isn't
    finite, or differs in length from the first usable one, whose length is a multiple
    of ``parts``.  Repeated rows and null keys are coded one by one; null keys come
    last.  Components beyond 16384 count as 16384.  Without vectors there are no rows.

    The driver holds the codebooks and their sums, never vectors beyond the first ones.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"entries must be from 1 to {MOST_ENTRIES}")
    spark = vectors.sparkSession
    checkpoint_root(spark)
    name = f"`{column}`"
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & (F.size(name) > 0) & (F.size(name) % parts == 0))
    order = [F.asc_nulls_last(key), F.col(name)]
    first = usable.orderBy(*order).select(F.size(name)).first()
    if first is None:
        return _coded(_planted(usable, column, parts), np.zeros((parts, 1, 1), np.int64)), np.zeros((parts, 0, 0), np.int64)
    usable = usable.where(F.size(name) == first[0])
    start = usable.orderBy(*order).limit(entries).select(name).collect()
    scaled = _whole_numbers(pa.array([list(r[0]) for r in start], pa.list_(pa.float64())))
    books = scaled.reshape(len(scaled), parts, -1).transpose(1, 0, 2)
    blocks = _planted(usable, column, parts).checkpoint()
    for _ in range(rounds):
        books = _next_codebooks(blocks, books)
    return _coded(blocks, books), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, books = compress(table, "embedding", "vec_id")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
