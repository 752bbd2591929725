"""Removal of passages that earlier documents hold, with a run-length BWT index.

A passage counts when 50 bytes of it also start in a document with a smaller id.
Every 50-byte string belongs to the least hash of its 20-byte grams, so equal strings
meet in one bucket wherever they stand.  Neighbouring strings with the same least hash
travel as one piece.  Pieces whose hash occurs nowhere else cannot match and stay behind.

Each bucket builds a run-compressed Burrows-Wheeler transform of its distinct pieces.
A run ends where the symbol or the 50-byte context changes; its sample holds the
earliest document with that context.  Streaming the pieces through the index gives, for
every position, the earliest document that matches at least 50 bytes from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.word_windows import BYTE_VALUE, STEP, mixed, window_minima
from tablelearn.session import checkpoint_root

MATCH, GRAM, MOST_WINDOWS = 50, 20, 62
SYMBOL_BITS, FIRST_SYMBOLS = 9, 7
HASH_BUCKET_BYTES, INDEX_BUCKET_BYTES = 1 << 25, 1 << 21
STEPS = {size: np.uint64(pow(int(STEP), size, 2**64)) for size in (1, 2, 4, 8)}
NO_DOCUMENT = np.iinfo(np.int64).max


def cut_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and number of 50-byte strings of every piece of a text."""
    if len(data) < MATCH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, four = BYTE_VALUE[data], None
    for size in (1, 2, 4, 8):
        four = grams if size == 4 else four
        grams = grams[:-size] * STEPS[size] + grams[size:]
    grams = mixed(grams[: len(data) - GRAM + 1] * STEPS[4] + four[16:])
    least = window_minima(grams, MATCH - GRAM + 1)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(starts, append=len(least))
    if counts.max() > MOST_WINDOWS:
        parts = -(-counts // MOST_WINDOWS)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(starts + counts, parts)
        starts = np.repeat(starts, parts) + place * MOST_WINDOWS
        counts = np.minimum(ends - starts, MOST_WINDOWS)
    return least[starts], starts, counts


def _split_ties(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank the places ``tied`` by ``keys``, in place; returns those that still share a rank.

    A rank is one more than the first row that its places take in the whole order.
    ``keys`` order the places by their old rank first.
    """
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    old, at = ranks[tied], np.arange(len(tied))
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(begins, append=len(keys))
    group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
    ranks[tied] = np.repeat((old + at - group)[begins], sizes)
    return tied[np.repeat(sizes > 1, sizes)]


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of distinct pieces.

    ``pieces`` are 50 to 111 bytes long and ``documents`` holds the first document of each.
    """

    def __init__(self, pieces: list[bytes], documents: np.ndarray) -> None:
        self.lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(self.lengths + 1)
        text = np.zeros(ends[-1], np.int64)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
        left = np.repeat(ends, self.lengths + 1) - np.arange(len(text)) - 1

        def later(values: np.ndarray, by: int) -> np.ndarray:
            """Values ``by`` places on; nothing follows a piece's end."""
            moved = np.zeros_like(values)
            moved[:-by] = values[by:]
            return np.where(left >= by, moved, 0)

        keys = np.zeros(len(text), np.int64)
        for i in range(FIRST_SYMBOLS):
            keys = keys << SYMBOL_BITS | (later(text, i) if i else text)
        ranks, depth, context = np.ones(len(text), np.int64), FIRST_SYMBOLS, None
        tied = _split_ties(ranks, np.arange(len(text)), keys)
        while depth < MATCH + MOST_WINDOWS - 1:
            if depth == 28:
                context = ranks << 31 | later(ranks, MATCH - depth)
            if len(tied):
                tied = _split_ties(ranks, tied, (ranks << 31 | later(ranks, depth))[tied])
            depth *= 2
        # Suffixes that are equal to their ends keep the order of their places.
        rows = np.sort(ranks << 31 | np.arange(len(text))) & (1 << 31) - 1
        symbols = np.where(rows > 0, text[rows - 1], 0)
        context = np.where(left >= MATCH, context, -1)[rows]
        new_context = np.append(True, context[1:] != context[:-1])
        cuts = np.flatnonzero(new_context | np.append(True, symbols[1:] != symbols[:-1]))

        first = np.minimum.reduceat(np.repeat(documents, self.lengths + 1)[rows], np.flatnonzero(new_context))
        sample = first[np.cumsum(new_context)[cuts] - 1]
        self.sample = np.where(context[cuts] < 0, NO_DOCUMENT, sample)
        self.starts = cuts
        self.ends = np.append(cuts[1:], len(rows))
        sizes = self.ends - cuts
        by_symbol = np.argsort(symbols[cuts], kind="stable")
        self.step = np.empty(len(cuts), np.int64)
        self.step[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self.next_run = self._search(self.step)

    def _search(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, rows, "right") - 1

    def first_documents(self) -> np.ndarray:
        """Earliest document with the 50 bytes from each position of each piece on.

        All pieces are streamed from their ends, one symbol per step.  Row i of the
        result belongs to piece i; places without 50 bytes hold NO_DOCUMENT.
        """
        found = np.full((len(self.lengths), MOST_WINDOWS), NO_DOCUMENT)
        active = np.arange(len(self.lengths))
        row = active.copy()
        run = self._search(row)
        for matched in range(1, int(self.lengths.max()) + 1):
            row = self.step[run] + row - self.starts[run]
            # Most rows land in the run that the first row of their own run goes to.
            run = self.next_run[run]
            beyond = np.flatnonzero(row >= self.ends[run])
            run[beyond] = self._search(row[beyond])
            if matched >= MATCH:
                found[active, self.lengths[active] - matched] = self.sample[run]
                going_on = self.lengths[active] > matched
                active, row, run = active[going_on], row[going_on], run[going_on]
        return found


def _repeated_pieces(docs: DataFrame, buckets: int) -> DataFrame:
    """The pieces of every document whose hash occurs more than once: (document, row_key, pieces).

    Hashes travel in arrays, one per batch of documents and bucket, and each distinct
    hash once per batch, so a passage in very many documents does not pile up.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            cut = [cut_pieces(np.frombuffer(t.as_buffer() or b"", np.uint8))[0] for t in batch.column(2)]
            hashes = np.concatenate(cut) if cut else np.zeros(0, np.uint64)
            order = np.argsort(hashes).astype(np.uint32)
            ordered = hashes[order]
            same = np.append(False, ordered[1:] == ordered[:-1])
            twice = order[same | np.append(same[1:], False)]
            ends = np.cumsum([len(c) for c in cut]).astype(np.int64)
            name = task << 32 | number
            home = {"batch": name, "bucket": -1 - name, "hashes": ends.tobytes(), "places": twice.tobytes()}
            home |= {"document": batch.column(0).to_pylist(), "row_key": batch.column(1).to_pylist()}
            rows = [home]
            ordered, order = ordered[~same], order[~same]
            bucket = (ordered >> np.uint64(32)) % np.uint64(buckets)
            by_bucket = np.argsort(bucket, kind="stable")
            # Only buckets that hold hashes: the rows never outnumber the hashes.
            filled, begins = np.unique(bucket[by_bucket], return_index=True)
            for b, part in zip(filled.tolist(), np.split(by_bucket, begins[1:])):
                low = ordered[part].astype(np.uint32)
                rows.append({"batch": name, "bucket": b, "hashes": low.tobytes(), "places": order[part].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, packed)

    def meet(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            return group
        hashes = [np.frombuffer(h.as_buffer(), np.uint32) for h in group["hashes"]]
        places = [np.frombuffer(p.as_buffer(), np.uint32) for p in group["places"]]
        every = np.concatenate(hashes)
        order = np.argsort(every)
        same = every[order][1:] == every[order][:-1]
        repeated = np.zeros(len(every), bool)
        repeated[order[np.append(False, same) | np.append(same, False)]] = True
        parts = np.split(repeated, np.cumsum([len(h) for h in hashes])[:-1])
        kept = pa.array([p[r].tobytes() for p, r in zip(places, parts)], pa.binary())
        group = group.set_column(3, "places", kept)
        return group.set_column(2, "hashes", pa.array([b""] * len(group), pa.binary()))

    def back_home(group: pa.Table) -> pa.Table:
        places = np.unique(np.concatenate([np.frombuffer(p.as_buffer(), np.uint32) for p in group["places"]]))
        home = group.filter(pa.compute.less(group["bucket"], 0))
        ends = np.frombuffer(home["hashes"][0].as_buffer(), np.int64)
        cuts = np.searchsorted(places, np.append(0, ends))
        begins = np.append(0, ends)[:-1]
        pieces = places.astype(np.int64) - np.repeat(begins, np.diff(cuts))
        lists = pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(pieces.astype(np.int32)))
        table = pa.table({"document": home["document"][0].values, "row_key": home["row_key"][0].values, "pieces": lists})
        return table.filter(pa.compute.greater(pa.compute.list_value_length(lists), 0))

    packed = pa.schema(
        [("batch", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary())]
        + [(c, pa.list_(pa.int64())) for c in ("document", "row_key")]
    )
    schema = "batch long, bucket long, hashes binary, places binary, document array<long>, row_key array<long>"
    sent = docs.mapInArrow(send, schema).groupBy("bucket").applyInArrow(meet, schema)
    return sent.groupBy("batch").applyInArrow(back_home, "document long, row_key long, pieces array<int>")


def _matched_spans(candidates: DataFrame, buckets: int) -> DataFrame:
    """Spans that match an earlier document, from texts with their repeated pieces."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, int] = {}
            rows = []
            for document, row_key, text, pieces in zip(*batch.columns):
                data, at = text.as_py(), pieces.values.to_numpy()
                hashes, starts, counts = (c[at] for c in cut_pieces(np.frombuffer(data, np.uint8)))
                bucket = (hashes % np.uint64(buckets)).tolist()
                document, row_key = document.as_py(), row_key.as_py()
                for b, s, n in zip(bucket, starts.tolist(), counts.tolist()):
                    piece = data[s : s + n + MATCH - 1]
                    first[piece] = min(document, first.get(piece, document))
                    rows.append((document, row_key, s, b, piece))
            # A piece that an earlier document of the batch holds is settled here: its
            # length says enough, and any bucket can take it.
            columns = list(
                zip(*((d, k, s, s % buckets, None, len(p)) if first[p] < d else (d, k, s, b, p, 0) for d, k, s, b, p in rows))
            )
            if columns:
                columns = [pa.array(c, f.type) for c, f in zip(columns, sent)]
                yield pa.record_batch(columns, schema=sent)

    sent = pa.schema(
        [("document", pa.int64()), ("row_key", pa.int64()), ("start", pa.int32()), ("bucket", pa.int32())]
        + [("piece", pa.binary()), ("settled", pa.int32())]
    )
    return (
        candidates.mapInArrow(
            send, "document long, row_key long, start int, bucket int, piece binary, settled int"
        )
        .groupBy("bucket")
        .applyInArrow(_match, "document long, row_key long, start int, stop int")
    )


def _match(rows: pa.Table) -> pa.Table:
    """Matched spans of the pieces of one bucket."""
    document, start = rows["document"].to_numpy(), rows["start"].to_numpy()
    settled = rows["settled"].to_numpy()
    earlier = np.arange(MOST_WINDOWS) < settled[:, None] - MATCH + 1
    asked = np.flatnonzero(settled == 0)
    if len(asked):
        coded = rows["piece"].combine_chunks().take(pa.array(asked)).dictionary_encode()
        which = coded.indices.to_numpy()
        first = np.full(len(coded.dictionary), NO_DOCUMENT)
        np.minimum.at(first, which, document[asked])
        found = RunLengthIndex(coded.dictionary.to_pylist(), first).first_documents()
        earlier[asked] = found[which] < document[asked][:, None]
    edges = np.diff(earlier.astype(np.int8), axis=1, prepend=0, append=0)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    return pa.table(
        {
            "document": document[row],
            "row_key": rows["row_key"].to_numpy()[row],
            "start": (start[row] + begin).astype(np.int32),
            "stop": (start[row] + end + MATCH - 1).astype(np.int32),
        }
    )


def remove_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of maximal removed runs."""
    if not len(starts):
        return data, 0
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    removed = np.cumsum(change[:-1]) > 0
    runs = np.count_nonzero(np.diff(removed.view(np.int8), prepend=0) == 1)
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), runs


def remove_repeated_text(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string of a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``; with ``with_text`` also ``kept``, the bytes
    that stay.  Null texts count as empty.  A null id counts as larger than all others, and
    rows that repeat an id do not count as earlier than each other.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_DOCUMENT))).alias("document"),
        F.xxhash64("doc_id", text).alias("row_key"),
        text.cast("binary").alias("text"),
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = ["document", "row_key"]
    # Of equal texts only the first is searched; the others are repeats from end to end.
    firsts = (
        rows.select(F.sha2("text", 256).alias("digest"), F.struct(*keys).alias("row"))
        .groupBy("digest")
        .agg(F.min("row").alias("row"))
        .select("row.*")
    )
    repeated = _repeated_pieces(rows.join(firsts, keys), total // HASH_BUCKET_BYTES + 1)
    candidates = rows.join(repeated.dropDuplicates(keys), keys)
    spans = (
        _matched_spans(candidates, total // INDEX_BUCKET_BYTES + 1)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    found = firsts.join(spans, keys, "left").withColumn("first", F.lit(True))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for document, data, first, found in zip(*batch.columns):
                data, ends = data.as_py(), [[], []]
                if found.is_valid:
                    ends = found.values.flatten()
                elif not first.is_valid and len(data) >= MATCH:
                    ends = [[0], [len(data)]]
                kept, runs = remove_spans(data, *(np.asarray(e, np.int64) for e in ends))
                row = [document.as_py(), len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()]
                out.append(row + [kept] * with_text)
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names)

    schema = "document long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    done = rows.join(found, keys, "left").select("document", "text", "first", "spans").mapInArrow(finish, schema)
    return done.select(
        F.nullif("document", F.lit(int(NO_DOCUMENT))).alias("doc_id"), *names[1:]
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already hold, and what is left."""
    return remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
