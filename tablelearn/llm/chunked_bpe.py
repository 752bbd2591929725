"""BPE encoding that reuses content-defined chunks.

A rolling hash over the last 16 bytes cuts every text where the content says so:
passages that documents share fall into the same chunks, wherever they stand, and
each chunk is encoded once.  A cut may go through a word.  The pieces on both sides
of a join are therefore re-encoded together, out to the next white space on either
side, where the tokens agree exactly with those of the undivided text.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

GEAR = np.random.default_rng(16).integers(0, 2**32, 256, dtype=np.uint32)
CUT_BITS = 8
KNOWN_WORDS, KNOWN_CHUNKS = 600_000, 20_000
SPACE = b" \t\n\x0b\x0c\r"
MARKS = string.punctuation.replace("'", "").encode()


def cut_points(data: bytes) -> list[int]:
    """Ends of the content-defined chunks, on average 256 bytes apart."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        h[span:] += h[:-span] << np.uint32(span)
    cuts = (np.flatnonzero(h < 1 << (32 - CUT_BITS)) + 1).tolist()
    return cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)]


def _byte_letters() -> dict[int, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable bytes stand for themselves, the others follow from letter 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class _Words(dict):
    """Ids of the words met so far; an unknown word is encoded when it is looked up.

    Plain words in Latin letters go to the vocabulary's merges directly, without the
    library's costly normalisation, which leaves them as they are once lower-cased.
    Marks after a word are tokens of their own.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.direct = True
        probe = "Übung, d'été?!"
        self.direct = all(self[w.encode()] == self.whole(w.encode()) for w in probe.split())

    def whole(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(MARKS)
        text = bare.decode()
        if not self.direct or not text.isalpha() or max(text) > "\u024f" or "\u0130" in text:
            ids = self[word] = self.whole(word)
            return ids
        lower = text.lower().encode()
        ids = self.get(lower)
        if ids is None:
            letters = lower.decode("latin-1").translate(self.letters)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters)])
            self[lower] = ids
            return ids + self[word[len(bare) :]] if len(bare) < len(word) else ids
        if len(bare) < len(word):
            ids += self[word[len(bare) :]]
        self[word] = ids
        return ids


class ChunkedTokenizer:
    """Encodes texts with a ``tokenizers`` file whose tokens never span white space.

    ``words`` holds the tokens of words met so far and ``chunks`` those of chunks;
    both start afresh when full, so their memory is bounded.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pair = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a", "b")]
        if tokenizer.decoder is not None or pair[0] != pair[1] + pair[2]:
            raise ValueError("the tokenizer must drop white space and have no decoder")
        self.tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.words = _Words(tokenizer)
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The word begun before the chunk, the ids of its whole words, the word left open."""
        words = chunk.split()
        if len(words) < 2 and len(chunk) == len(b"".join(words)):
            return None
        head = b"" if chunk[0] in SPACE else words.pop(0)
        tail = b"" if chunk[-1] in SPACE else words.pop()
        return head, b"".join(map(self.words.__getitem__, words)), tail

    def encode(self, text: str | None) -> bytes:
        """The ids of the text as little-endian 32-bit numbers."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        if len(self.chunks) > KNOWN_CHUNKS:
            self.chunks.clear()
        data, at, out, open_word = (text or "").encode(), 0, [], b""
        for end in cut_points(data) if data else ():
            chunk, at = data[at:end], end
            if chunk not in self.chunks:
                self.chunks[chunk] = self._chunk(chunk)
            coded = self.chunks[chunk]
            if coded is None:
                open_word += chunk
                continue
            head, ids, tail = coded
            out += [self.words[open_word + head] if open_word or head else b"", ids]
            open_word = tail
        return b"".join([*out, self.words[open_word] if open_word else b""])

    def decode(self, ids: bytes) -> str:
        """The text of the ids; without a decoder that is their tokens, one space apart."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[str, ChunkedTokenizer] = {}
BATCH_BYTES = 1 << 23


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Tokens of every whole text, and the text that they decode to, as digests.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``; with ``with_ids`` also ``ids`` and ``decoded`` themselves.  Null
    and empty texts have no tokens.  Null ids and repeated rows are encoded like any
    other; columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _loaded:
            _loaded[tokenizer_file] = ChunkedTokenizer(tokenizer_file)
        tokenizer, rows, size = _loaded[tokenizer_file], [], 0
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py())
                decoded = tokenizer.decode(ids)
                row = [len(ids) // 4, _sha256(ids), _sha256(decoded.encode())]
                rows.append(row + [np.frombuffer(ids, "<i4"), decoded] * with_ids)
                size += len(ids)
                if size > BATCH_BYTES or at == len(batch) - 1:
                    key = batch.column(0).slice(at + 1 - len(rows), len(rows))
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.record_batch([key, *columns], names)
                    rows, size = [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" * with_ids
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents, encoded with the lower-casing word tokenizer and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, f"{folder}/word_bpe_49k.json")
