"""Topic mixtures of documents by expectation maximisation.

Each word is shared out among the topics by how much its document and its term lean to
them, and the shares add up to the new leanings (Asuncion et al., "On smoothing and
inference for topic models").  Only the small table of terms by topics travels between
the passes; a document's own leanings follow from the earlier tables, so they are worked
out where the document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.learning import one_task_per_core
from tablelearn.session import checkpoint_root

STORED_EVERY = 5


def _drawn(document: np.ndarray, term: np.ndarray, topics: int, seed: int) -> np.ndarray:
    """Uniform draws per word and topic that depend on the document, the term and the seed alone."""
    x = document[:, None] + (term.astype(np.uint64)[:, None] * np.uint64(topics) + np.arange(topics, dtype=np.uint64)
                             + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


class _Steps:
    """Steps of the fit for a batch of documents: ``tables`` holds the terms by topics before each one."""

    def __init__(self, tables: list[np.ndarray | None], topics: int, lean: float, smooth: float, seed: int) -> None:
        self.tables, self.topics, self.lean, self.smooth, self.seed = tables, topics, lean, smooth, seed

    def run(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms of all words, their shares after the last step, and the documents' leanings."""
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        document = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        own = batch["own"].flatten().to_numpy().reshape(-1, self.topics)
        for table in self.tables:
            if table is None:
                keys = batch["key"].to_numpy().view(np.uint64)
                share = _drawn(keys[document], term, self.topics, self.seed)
            else:
                smoothed = table + self.smooth - 1
                share = (smoothed / smoothed.sum(axis=0))[term] * (own + self.lean - 1)[document]
            share *= (count / share.sum(axis=1))[:, None]
            own = np.add.reduceat(share, first)
        return term, share, own

    def store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                offsets = np.arange(0, (len(batch) + 1) * self.topics, self.topics, dtype=np.int32)
                own = pa.ListArray.from_arrays(offsets, self.run(batch)[2].ravel())
                yield batch.set_column(batch.schema.get_field_index("own"), "own", own)

    def table(self, data: DataFrame, vocabulary: int) -> np.ndarray:
        """The terms by topics after the last step, in one pass."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((self.topics, vocabulary))
            for batch in batches:
                if len(batch):
                    term, share, _ = self.run(batch)
                    total += [np.bincount(term, s, minlength=vocabulary) for s in share.T]
            yield pa.record_batch([pa.array([total.ravel().tolist()])], ["total"])

        parts = one_task_per_core(data).mapInArrow(sums, "total array<double>").collect()
        return np.sum([p.total for p in parts], axis=0).reshape(self.topics, vocabulary).T


def topic_mixtures(docs: DataFrame, key: str, terms: str, counts: str, vocabulary: int, topics: int = 3,
                   lean: float = 5.0, smooth: float = 5.0, iterations: int = 20, seed: int = 0) -> DataFrame:
    """The share of each topic in every document: (key, mixture).

    ``terms`` holds a document's different terms as numbers below ``vocabulary``, at least
    one, and ``counts`` how often each occurs.  ``lean`` and ``smooth`` are the
    concentrations of topics in documents and of terms in topics, both above 1.
    """
    given = docs.select(
        F.col(key).alias("document"), F.xxhash64(key).alias("key"), F.col(terms).cast("array<int>").alias("terms"),
        F.col(counts).cast("array<double>").alias("counts"), F.array().cast("array<double>").alias("own"))
    checkpoint_root(docs.sparkSession)
    settings = topics, lean, smooth, seed
    data, tables, since = given.persist(), [None], 0
    if not data.count():
        data.unpersist()
        return given.select(F.col("document").alias(key), F.col("own").alias("mixture"))
    for _ in range(iterations):
        tables.append(_Steps(tables[since:], *settings).table(data, vocabulary))
        if len(tables) - 1 - since == STORED_EVERY:
            # From here on, steps start from the leanings so far.
            stored = data.mapInArrow(_Steps(tables[since:-1], *settings).store, data.schema).persist()
            stored.count()
            data.unpersist()
            data, since = stored, len(tables) - 1
    smoothed = F.transform("own", lambda x: x + (lean - 1))
    total = F.aggregate(smoothed, F.lit(0.0), lambda s, x: s + x)
    fitted = data.mapInArrow(_Steps(tables[since:], *settings).store, data.schema).select(
        F.col("document").alias(key), F.transform(smoothed, lambda x: x / total).alias("mixture")).checkpoint()
    data.unpersist()
    return fitted
