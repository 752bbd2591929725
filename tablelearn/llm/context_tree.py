"""Code lengths of texts under a context-tree-weighted model of the corpus.

Every byte is coded as eight binary decisions.  For each decision, a
Krichevsky-Trofimov estimator sits at every context of 0 to 4 preceding bytes, and
context-tree weighting mixes the estimates across all depths.  The mixture depends
only on how often each 5-byte string occurs, so the corpus is reduced to string
counts, the tree is weighted in groups that share the nearest context byte, and each
text's score is a sum over its strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.word_windows import word_hashes, word_spans
from tablelearn.session import checkpoint_root

DEPTH = 4
SHARED_KEYS = 1 << 18
WORD, STRING, END = 0, 1, 1
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
BLOCK_BYTES = 1 << 21


def _word_keys(data: np.ndarray) -> np.ndarray:
    """A 64-bit key of every lower-cased word, then the key of the end."""
    hashes = word_hashes(data, *word_spans(data, IN_WORD)).view(np.int64)
    return np.append(hashes, END)


def _string_keys(data: np.ndarray) -> np.ndarray:
    """Every byte with the bytes before it as one number; texts begin after zeros."""
    padded = np.concatenate([np.zeros(DEPTH, np.int64), data])
    keys = padded[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= padded[DEPTH - back : len(padded) - back] << (8 * back)
    return keys


def _blocks(texts: pa.Array) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Texts as (position, bytes, lower-cased bytes), in lists of about 2 MB."""
    block, size = [], 0
    for at, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        block.append((at, np.frombuffer(data, np.uint8), np.frombuffer(data.translate(LOWER), np.uint8)))
        size += len(data)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count(docs: DataFrame) -> DataFrame:
    """How often every word and string occurs in the training texts.

    Strings that only held-out texts have are listed with a count of zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out = batch.column(1).to_pylist()
            for block in _blocks(batch.column(0)):
                words = [_word_keys(lower) for at, _, lower in block if not held_out[at]]
                known = [_string_keys(data) for at, data, _ in block if not held_out[at]]
                other = [_string_keys(data) for at, data, _ in block if held_out[at]]
                for kind, keys, weight in ((WORD, words, 1), (STRING, known, 1), (STRING, other, 0)):
                    if keys:
                        key, n = np.unique(np.concatenate(keys), return_counts=True)
                        yield pa.record_batch([np.full(len(key), kind, np.int32), key, n * weight], ["kind", "key", "n"])

    counted = docs.select("text", "held_out").mapInArrow(run, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


SUBTREE = pa.schema(
    [("key", pa.int64()), ("n", pa.int64()), ("chances", pa.list_(pa.float64())), ("node", pa.int64())]
    + [(c, pa.float64()) for c in ("zeros", "ones", "weighted")]
)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(np.multiply.reduce([x + i for i in range(8)]))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of that many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log of the weighted probability, and the share of the node's own estimate in it."""
    own = block_probability(zeros, ones)
    if below is None:
        return own, np.ones(len(own))
    weighted = np.logaddexp(own, below) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def weigh_subtree(strings: pa.Table) -> pa.Table:
    """Weight the contexts that end in one byte.

    ``strings`` holds (key, n).  Returns a row per string with the probabilities of a one
    at each of its eight decisions, mixed over depths 1 to 4, and a row per decision node
    with its counts and weighted probability, for the root.
    """
    key, n = strings["key"].to_numpy(), strings["n"].to_numpy().astype(float)
    symbol, bits = key & 255, np.arange(8)
    node = (1 << bits) | (symbol[:, None] >> (8 - bits))
    bit = (symbol[:, None] >> (7 - bits) & 1).ravel()
    at = ((key >> 8)[:, None] << 8 | node).ravel()
    count = np.repeat(n, 8)
    at, inverse = np.unique(at, return_inverse=True)
    zeros = np.bincount(inverse, count * (1 - bit), len(at))
    ones = np.bincount(inverse, count * bit, len(at))
    below, levels = None, []
    for depth in range(DEPTH, 0, -1):
        weighted, share = _weigh(zeros, ones, below)
        levels.append((inverse, share, (ones + 0.5) / (zeros + ones + 1)))
        if depth > 1:
            at, inverse = np.unique(at & ((1 << 8 * depth) - 1), return_inverse=True)
            zeros, ones, below = (np.bincount(inverse, v, len(at)) for v in (zeros, ones, weighted))
    chances = _mixed_chances(levels)
    per_string = pa.ListArray.from_arrays(np.arange(0, chances.size + 1, 8, np.int32), chances.ravel())
    per_node = {"node": at & 255, "zeros": zeros, "ones": ones, "weighted": weighted}
    per_string = {"key": key, "n": n.astype(np.int64), "chances": per_string}
    found = [pa.table(per_string), pa.table(per_node)]
    return pa.concat_tables(found, promote_options="default").select(SUBTREE.names)


def _mixed_chances(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Chance of a one for every (string, decision), mixed from the deepest level up."""
    place, chance = slice(None), 0.0
    for up, share, own in levels:
        place = up[place]
        chance = share[place] * own[place] + (1 - share[place]) * chance
    return chance.reshape(-1, 8)


def _string_values(strings: DataFrame) -> DataFrame:
    """log10 of the chance of every string's last byte after the others."""
    nearest = F.shiftright("key", 8).bitwiseAND(F.lit(255))
    rows = (
        strings.groupBy(nearest.alias("nearest"))
        .applyInArrow(
            lambda group: weigh_subtree(group),
            "key long, n long, chances array<double>, node long, zeros double, ones double, weighted double",
        )
        .checkpoint()
    )
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]
    root = rows.where("node is not null").groupBy("node").agg(*sums).toPandas()
    weighted, share = _weigh(*(root[c].to_numpy() for c in ("zeros", "ones", "weighted")))
    own_share, own = np.ones(256), np.full(256, 0.5)
    own_share[root["node"]] = share
    own[root["node"]] = (root["ones"] + 0.5) / (root["zeros"] + root["ones"] + 1)

    @F.pandas_udf("double")
    def value(key: pd.Series, chances: pd.Series) -> pd.Series:
        symbol, bits = key.to_numpy()[:, None] & 255, np.arange(8)
        node, bit = (1 << bits) | (symbol >> (8 - bits)), symbol >> (7 - bits) & 1
        below = np.vstack(chances.to_numpy()) if len(chances) else np.zeros((0, 8))
        one = own_share[node] * own[node] + (1 - own_share[node]) * below
        return pd.Series(np.log10(np.where(bit == 1, one, 1 - one)).sum(axis=1))

    return rows.where("key is not null").select("key", "n", value("key", "chances").alias("value"))


class _Table:
    """Values by key: a direct table in which frequent keys win, and a search for the rest."""

    BITS = 21

    def __init__(self, frame: pd.DataFrame) -> None:
        by_count = frame.sort_values("n")
        keys, values = by_count["key"].to_numpy(np.int64), by_count["value"].to_numpy(float)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.full(1 << self.BITS, -1, np.int32)
        self.slots[self._slot(self.keys[np.argsort(order)])] = np.argsort(order)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys, and which keys the table lacks."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.ones(len(keys), bool)
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        again = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        at[missed] = again
        lacking = np.zeros(len(keys), bool)
        lacking[missed] = self.keys[again] != keys[missed]
        return np.where(lacking, 0.0, self.values[at]), lacking


def _most_frequent(values: DataFrame) -> pd.DataFrame:
    """The most frequent keys, at most SHARED_KEYS of them, whatever the corpus."""
    levels = values.groupBy(F.least("n", F.lit(10**6)).alias("n")).count().orderBy(F.desc("n")).toPandas()
    fits = levels["n"][levels["count"].cumsum() <= SHARED_KEYS]
    least = int(fits.min()) if len(fits) else 2**62
    return values.where(F.col("n") >= least).toPandas()


def score_documents(docs: DataFrame) -> DataFrame:
    """Log-probability of every whole text under the corpus model, and a word baseline.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model and the baseline learn
    from the other rows.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` (a
    unigram model with half a count added), ``score`` (log10 of the context-tree
    probability of the bytes) and ``bits_per_byte`` (null for an empty text).  Null texts
    count as empty; repeated rows count and are scored each; other columns are not read.
    Without training rows all estimates are even.

    Values of the most frequent words and strings go to all tasks as a table of bounded
    size; values of the others are joined to the texts that hold them.
    """
    checkpoint_root(docs.sparkSession)
    counts = _count(docs).checkpoint()
    words = counts.where(F.col("kind") == WORD).select(
        "key", "n", F.log10(F.col("n") + 0.5).alias("value")
    )
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    strings = _string_values(counts.where(F.col("kind") == STRING).select("key", "n")).checkpoint()
    tables = docs.sparkSession.sparkContext.broadcast(
        (_most_frequent(words), _most_frequent(strings))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Table(t) for t in tables.value]
        for batch in batches:
            for block in _blocks(batch.column(1)):
                sums, rest = [], []
                for kind, keys in enumerate(
                    ([_word_keys(lower) for _, _, lower in block], [_string_keys(data) for _, data, _ in block])
                ):
                    ends = np.cumsum([len(k) for k in keys])
                    values, lacking = found[kind].find(np.concatenate(keys))
                    for per_key in (values, ~lacking):
                        running = np.append(0, np.cumsum(per_key, dtype=float))
                        sums.append(running[ends] - running[ends - [len(k) for k in keys]])
                    sums.append(np.array([len(k) for k in keys]))
                    cut = np.append(0, np.cumsum(lacking))[np.append(0, ends)]
                    rest.append((np.concatenate(keys)[lacking], cut))
                at = [pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(keys)) for keys, cut in rest]
                key = batch.slice(block[0][0], len(block))
                yield pa.record_batch(
                    [key.column(0), key.column(2), *(pa.array(sums[i], t) for i, t in picked), *at], names
                )

    picked = [(2, pa.int64()), (1, pa.int64()), (0, pa.float64()), (5, pa.int64()), (3, pa.float64())]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, words double, "
        "n_bytes long, strings double, rare_words array<long>, rare_strings array<long>"
    )
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    rows = (
        docs.select("doc_id", "text", "held_out")
        .mapInArrow(run, schema)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    for column, values in (("rare_words", words), ("rare_strings", strings)):
        named = values.select("key", F.col("value").alias("v"))
        wanted = rows.select("row", F.explode(column).alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
        joined = wanted.join(named, "key", "left").groupBy("row")
        # A word that training lacks has half a count.
        value = F.coalesce("v", F.lit(float(np.log10(0.5))))
        joined = joined.agg(
            F.sum(value * F.col("times")).alias(f"{column}_value"),
            F.sum(F.when(F.col("v").isNotNull(), F.col("times"))).alias(f"{column}_known"),
        )
        rows = rows.join(joined, "row", "left")
    zero = F.lit(0)
    score = F.col("strings") + F.coalesce("rare_strings_value", zero)
    base = F.col("words") + F.coalesce("rare_words_value", zero)
    return rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_words_known", zero)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        score.alias("score"),
        F.try_divide(-score * float(np.log2(10)), F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those whose id does not fall in fold 1 of 5."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_documents(docs.select("doc_id", "text", F.coalesce(fold == 1, F.lit(False)).alias("held_out")))
