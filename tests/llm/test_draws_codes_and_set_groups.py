"""Importance resampling, vector codes and set-similarity groups against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import importance, set_sketch, vector_codes


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_resample(rows, target, percent, longest, buckets, least_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for f in found for b in f[2]), Counter(b for x in target for b in features(x)[1])
    s_all, t_all = s.total() + buckets, t.total() + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in s}
    out, part = {}, []
    for i, n_words, fs in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in fs)
        out[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n_words >= least_words:
            part.append((-out[i][2], i))
    for rank, (_, i) in enumerate(sorted(part)[: percent * len(part) // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("percent,longest,buckets", [(10, 1, 10_000), (50, 3, 7)])
def test_resampling_equals_a_plain_version(spark, docs, rows, monkeypatch, percent, longest, buckets):
    monkeypatch.setattr(importance, "BLOCK", 100)
    target = [r[1] for r in rows[:9]]
    got = importance.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, buckets
    )
    want = plain_resample([r[:2] for r in rows], target, percent, longest, buckets, 20)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_ranks_are_exact_when_most_rows_tie(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50).cast("long").alias("score"),
        F.col("id").alias("row"),
    )
    ranked = importance.ranked_by_score(rows.repartition(7, "row"), 5000, 20).collect()
    ranked.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    keys = [(-r.score, r.doc_id is None, r.doc_id or 0, r.row) for r in ranked]
    assert keys == sorted(keys)


def plain_codes(vectors, parts, entries, rounds):
    """Every part against every entry, in order of the ids."""
    ids, points = zip(*sorted(vectors))
    points = np.floor(np.array(points, float) * 4096).astype(int)
    codes, errors = [], np.zeros(len(points), int)
    for piece in np.split(points, parts, axis=1):
        book = piece[:entries].copy()
        for _ in range(rounds + 1):
            apart = ((piece[:, None] - book[None]) ** 2).sum(axis=2)
            code, nearest = apart.argmin(axis=1), apart.min(axis=1)
            fitted, last = book, book.copy()
            for e in range(len(book)):
                if (code == e).any():
                    fitted[e] = piece[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors += nearest
        assert last.shape == book.shape
    texts = ["".join(f"{c:02x}" for c in code) for code in np.array(codes).T]
    return dict(zip(ids, zip(texts, errors.tolist())))


@pytest.mark.parametrize("rows,width,spread", [(900, 12, 0.3), (700, 8, 0.001), (5, 4, 1.0)])
def test_codes_equal_a_plain_version(spark, monkeypatch, rows, width, spread):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 300)
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 1, (6, width))
    vectors = [(i, (centres[i % 6] + draw.normal(0, spread, width)).tolist()) for i in range(rows)]
    odd = [(-1, None), (-2, [None] * width), (-3, [math.nan] * width), (-4, [math.inf] * width), (-5, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, v array<double>").withColumn("a.b", F.lit("x"))
    coded, books = vector_codes.compress(table.repartition(3), "v", "vec_id", parts=4, rounds=3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == plain_codes(vectors, 4, 16, 3)
    assert books.shape == (4, min(16, rows), width // 4) and coded.columns == ["vec_id", "a.b", "code", "error"]


def test_a_subtree_is_only_assigned_whole_when_all_its_points_agree():
    draw = np.random.default_rng(8)
    points = np.concatenate([draw.integers(-50, 50, (400, 3)), np.full((90, 3), 7)])
    tree, entries = vector_codes.CoverTree.build(points), draw.integers(-50, 50, (9, 3))
    found, runs = np.full(len(points), -1), 0
    for start, end, entry in tree.assign(entries):
        runs += len(start)
        for s, e, c in zip(start, end, entry):
            found[tree.order[s:e]] = c
    assert (found == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all() and runs < len(points)


def test_codes_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, v array<double>")
    assert vector_codes.compress(table, "v", "vec_id")[0].count() == 0


def plain_groups(rows, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_up_copies():
    """Invented texts: chains and stars of near copies around the least similarity."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    for edits in (1, 2, 3, 4, 5, 6):
        base = draw.choices(words, k=120)
        texts.append(base)
        for _ in range(25):
            copy = list(base if draw.random() < 0.7 else texts[-1])
            for _ in range(edits):
                copy[draw.randrange(120)] = draw.choice(words)
            texts.append(copy)
    draw.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_similar_sets_group_like_all_pairs(spark, docs, rows):
    got = {r.doc_id: tuple(r)[1:] for r in set_sketch.near_duplicate_groups(docs).collect()}
    assert got == plain_groups([r[:2] for r in rows], 85)
    copies = made_up_copies()
    table = spark.createDataFrame(copies, "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in set_sketch.near_duplicate_groups(table).collect()}
    assert got == plain_groups(copies, 85)


def test_sketches_merge_and_tell_similarity():
    draw = np.random.default_rng(4)
    every = draw.integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2)
    a, b = every[:2000], every[1000:]
    merged = np.maximum(set_sketch.registers(a), set_sketch.registers(b))
    assert (merged == set_sketch.registers(every)).all()
    pair = (set_sketch.registers(a)[None], set_sketch.registers(b)[None], np.array([2000]), np.array([2000]))
    assert set_sketch.log_ratio(*pair, 0.3)[0] > -5 and set_sketch.log_ratio(*pair, 0.85)[0] < -18


@pytest.mark.parametrize("operator", [lambda d: importance.resample(d, d), set_sketch.near_duplicate_groups])
def test_odd_and_empty_tables_give_a_row_per_row(operator, odd_docs, no_docs):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(no_docs).count() == 0
