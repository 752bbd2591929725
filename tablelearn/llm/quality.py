"""Quality classifier: ordinal cumulative-link regression on graded documents.

One weight vector over hashed text features gives a document's score; ordered
thresholds on that score separate the grades.  The chance of a grade above k is
``sigmoid(score - threshold[k])``, which gives an expected grade and the tail
probability that selection uses.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.word_windows import mixed, word_hashes, word_spans

GRADES = 3
LEAST_TAIL = 0.5
FEATURE_BITS = 18
PREFIX_BYTES, SUFFIX_BYTES = 5, 2
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
IS_MARK = np.zeros(256, bool)
IS_MARK[list(string.punctuation.encode())] = True


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features: words, their beginnings and ends, shares of repeats and marks."""
    data = (text or "").encode()
    lower = np.frombuffer(data.translate(LOWER), np.uint8)
    starts, ends = word_spans(lower, IN_WORD)
    if not len(starts):
        return np.zeros(1, np.int32)
    words = word_hashes(lower, starts, ends)
    heads = word_hashes(lower, starts, np.minimum(ends, starts + PREFIX_BYTES))
    tails = word_hashes(np.frombuffer(data, np.uint8), np.maximum(starts, ends - SUFFIX_BYTES), ends)
    distinct = int(8 * len(np.unique(words)) / len(words))
    marks = int(min(15, 64 * IS_MARK[lower].mean()))
    shares = np.array([distinct, 100 + marks], np.uint64)
    kinds = [words, heads + np.uint64(1), tails + np.uint64(2), shares]
    slots = mixed(np.concatenate(kinds)) >> np.uint64(64 - FEATURE_BITS)
    return np.unique(slots).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(
    features: list[np.ndarray], grades: np.ndarray, levels: int, least_z: float, least_docs: int = 4
) -> np.ndarray:
    """Features whose documents' grades differ from the rest by at least ``least_z`` deviations."""
    every, sizes = np.concatenate(features), [len(f) for f in features]
    seen = np.bincount(every, minlength=1 << FEATURE_BITS)
    spread = np.maximum(seen * (1 - seen / (len(features) + 1)), 1e-9)
    z = np.zeros(len(seen))
    for level in range(levels):
        of_level = (grades == level).astype(float)
        share = of_level.mean()
        excess = np.bincount(every, np.repeat(of_level, sizes), len(seen)) - share * seen
        z = np.maximum(z, np.abs(excess) / np.sqrt(share * (1 - share) * spread + 1e-9))
    return np.flatnonzero((seen >= least_docs) & (z >= least_z))


def fit_ordinal(
    features: list[np.ndarray],
    grades: np.ndarray,
    levels: int,
    epochs: int = 20,
    rate: float = 0.1,
    l2: float = 1e-3,
    least_z: float = 8.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by adaptive gradient steps on small batches.

    Only telling features get a weight, so the many ordinary words of a long text don't
    outweigh the few that decide.
    """
    names = telling_features(features, grades, levels, least_z)
    place = np.full(1 << FEATURE_BITS, -1)
    place[names] = np.arange(len(names))
    features = [(p := place[f])[p >= 0] for f in features]
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
    gaps, gap_squares = np.zeros(levels - 1), np.full(levels - 1, 1e-6)
    gaps[0] = -1.0
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(grades)), max(1, len(grades) // 64)):
            flat = np.concatenate([features[i] for i in part])
            row = np.repeat(np.arange(len(part)), [len(features[i]) for i in part])
            score = np.bincount(row, weights[flat], len(part))
            # The likelihood of a grade is the difference of two neighbouring tails.
            inner = _sigmoid(score[:, None] - thresholds(gaps))
            tail = np.hstack([np.ones((len(part), 1)), inner, np.zeros((len(part), 1))])
            slope = tail * (1 - tail)
            of, rows = grades[part], np.arange(len(part))
            chance = np.maximum(tail[rows, of] - tail[rows, of + 1], 1e-9)
            pull = (slope[rows, of + 1] - slope[rows, of]) / chance
            step = np.bincount(flat, pull[row], len(weights)) / len(part) + l2 * weights
            squares += step**2
            weights -= rate * step / np.sqrt(squares)
            by_cut = np.zeros(levels + 1)
            np.add.at(by_cut, of, slope[rows, of] / chance)
            np.add.at(by_cut, of + 1, -slope[rows, of + 1] / chance)
            by_cut = by_cut[1:levels] / len(part)
            by_gap = np.cumsum(by_cut[::-1])[::-1] * np.append(1.0, np.exp(gaps[1:]))
            gap_squares += by_gap**2
            gaps -= rate * by_gap / np.sqrt(gap_squares)
    fitted = np.zeros(1 << FEATURE_BITS, np.float32)
    fitted[names] = weights
    return fitted, thresholds(gaps)


def thresholds(gaps: np.ndarray) -> np.ndarray:
    """Ordered thresholds: the first one, then positive steps."""
    return np.cumsum([gaps[0], *np.exp(gaps[1:])])


def train(graded: DataFrame, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``text`` and ``grade`` (0 to levels - 1) in one task; the caller bounds the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, grades = [], []
        for batch in batches:
            features += [text_features(t.as_py()) for t in batch.column(0)]
            grades += batch.column(1).to_pylist()
        if features:
            weights, cuts = fit_ordinal(features, np.array(grades), levels)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "cuts": [cuts.tolist()]})

    rows = graded.select("text", "grade").repartition(1).mapInArrow(run, "weights binary, cuts array<double>")
    fitted = rows.collect()
    if not fitted:
        return np.zeros(1 << FEATURE_BITS, np.float32), np.full(levels - 1, -30.0) + np.arange(levels - 1)
    return np.frombuffer(fitted[0].weights, np.float32), np.array(fitted[0].cuts)


def grader(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]) -> Callable[[str], Column]:
    """A function of a text column: its ``score``, ``expected_grade`` and ``tail_probability``.

    The last one is the chance of the best grade.  A null text is graded as an empty one.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score:double,expected_grade:double,tail_probability:double>")
    def graded(texts: pd.Series) -> pd.DataFrame:
        weights, cuts = shared.value
        score = np.array([weights[text_features(t)].sum(dtype=float) for t in texts])
        tails = _sigmoid(score[:, None] - cuts)
        return pd.DataFrame({"score": score, "expected_grade": tails.sum(axis=1), "tail_probability": tails[:, -1]})

    return graded


def graded_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> DataFrame:
    """At most ``most_rows`` labelled texts with their grade, drawn by a hash of the id.

    Grade 0: toxic; 1: of low quality; 2: good.  Labels with a null are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    drawn = (
        labels.dropna(subset=["doc_id", "quality", "toxic"])
        .select("doc_id", grade.alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_grades(spark: SparkSession, data_dir: str, least_tail: float = LEAST_TAIL) -> DataFrame:
    """Expected grade of every document, and whether selection keeps it.

    ``kept`` is true where the best grade has a probability of at least ``least_tail``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = grader(spark, train(graded_sample(docs, labels), GRADES))
    return docs.select("doc_id", grade("text").alias("grade")).select(
        "doc_id",
        "grade.*",
        (F.col("grade.tail_probability") >= least_tail).alias("kept"),
    )
