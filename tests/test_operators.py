"""Operators on small tables built here, checked against brute force or known values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.functions.special import chi2_survival
from tablelearn.functions.text import clean_list
from tablelearn.operators import matrix, rows, sampling, stats
from tablelearn.operators.joins import zip_by_position
from tablelearn.operators.linalg import least_squares, truncated_svd
from tablelearn.operators.pipe import first_lines


def test_index_by_key_many_buckets(spark):
    ids = list(range(1000, 0, -3))
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    out = rows.index_by_key(df, "id", "idx", rows_per_bucket=37).collect()
    got = sorted((r["id"], r["idx"]) for r in out)
    assert got == list(zip(sorted(ids), range(len(ids))))


def test_positions_by_sort_ties_and_layout(spark):
    data = [(k % 7, k % 3, float(k % 5)) for k in range(300)]
    df = spark.createDataFrame(data, "a int, b int, c double").repartition(6)
    out = rows.positions_by_sort(df, ["a", "b", "c"]).collect()
    assert sorted(r["position"] for r in out) == list(range(300))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [(r["a"], r["b"], r["c"]) for r in ordered]
    assert keys == sorted(keys)


def test_pair_with_previous_across_ranges(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 200), "t": rng.permutation(200), "x": rng.normal(size=200)})
    df = spark.createDataFrame(pdf).repartition(4)
    out = rows.pair_with_previous(df, "g", "t", ["t"], ["x"], rows_per_bucket=17).toPandas()
    for g, grp in pdf.sort_values("t").groupby("g"):
        got = out[out.g == g].sort_values("seq")
        assert list(got.seq) == list(range(1, len(grp) + 1))
        assert np.isnan(got.prev_x.iloc[0])
        assert np.allclose(got.prev_x.iloc[1:].to_numpy(), grp.x.iloc[:-1].to_numpy())


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "id int, n int")
    out = rows.top_k(df, 3, [F.col("n").desc(), F.col("id")], "rank").collect()
    assert [(r["rank"], r["id"]) for r in out] == [(1, 3), (2, 7), (3, 11)]


def test_sampling_is_layout_independent(spark):
    # Identical rows are drawn independently, so the sample may keep one copy of a pair.
    df = spark.createDataFrame([(i % 50, float(i % 3)) for i in range(2000)], "a int, b double")
    s1 = sorted(sampling.bernoulli_sample(df.repartition(1), 0.1, 0).collect())
    s8 = sorted(sampling.bernoulli_sample(df.repartition(8), 0.1, 0).collect())
    assert s1 == s8
    assert abs(len(s1) - 200) < 4 * math.sqrt(2000 * 0.09)


def test_random_split_is_disjoint_cover(spark):
    df = spark.range(5000).withColumnRenamed("id", "point_id")
    a, b = sampling.random_split(df, "point_id", [0.6, 0.4], 9)
    ia = {r[0] for r in a.collect()}
    ib = {r[0] for r in b.collect()}
    assert not ia & ib and len(ia | ib) == 5000
    assert abs(len(ia) - 3000) < 4 * math.sqrt(5000 * 0.24)


def test_zip_requires_equal_lengths(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(5,)], "k int")
    with pytest.raises(ValueError):
        zip_by_position(a, b, "k")


def test_vector_functions(spark):
    df = spark.createDataFrame([([1.2, 0.5, -2.5],), ([1.0, 2.0, 3.0, 4.0],)], "v array<double>")
    r = df.select(
        V.round_half_up("v").alias("r"), V.ceiling("v").alias("c"), V.floor("v").alias("f"),
        V.sign("v").alias("s"), V.cumulative_sum("v").alias("cs"), V.get("v", -1).alias("last"),
        V.slice_inclusive("v", 2, 0, -1).alias("rev"), V.dot("v", "v").alias("dd"),
    ).collect()
    assert r[0]["r"] == [1.0, 1.0, -2.0]
    assert r[0]["c"] == [2.0, 1.0, -2.0]
    assert r[0]["f"] == [1.0, 0.0, -3.0]
    assert r[0]["s"] == [1.0, 1.0, -1.0]
    assert r[1]["cs"] == [1.0, 3.0, 6.0, 10.0]
    assert r[1]["last"] == 4.0
    assert r[1]["rev"] == [3.0, 2.0, 1.0]
    assert r[1]["dd"] == 30.0


def _small_matrix(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0]), (2, [7.0, 8.0, 9.0])], "k int, v array<double>")
    return matrix.rows_to_cells(df, "k", "v")


def test_matrix_operations(spark):
    cells = _small_matrix(spark)
    assert matrix.trace(cells).collect()[0][0] == 15.0
    top = matrix.argmax(cells).collect()[0]
    assert (top["v"], top["i"], top["j"]) == (9.0, 2, 2)
    t = {(r["i"], r["j"]): r["v"] for r in matrix.transpose(cells).collect()}
    assert t[(0, 2)] == 7.0
    block = {(r["i"], r["j"]): r["v"] for r in
             matrix.assign_block(matrix.assign_block(cells, None, (2, 2), 5.0), (1, 2), (1, 2), 5.0).collect()}
    assert [[block[(i, j)] for j in range(3)] for i in range(3)] == [[1, 2, 5], [4, 5, 5], [7, 5, 5]]
    reshaped = {(r["i"], r["j"]): r["v"] for r in matrix.reshape(cells, 3, 9).collect()}
    assert [reshaped[(p, 0)] for p in range(9)] == [1, 4, 7, 2, 5, 8, 3, 6, 9]


def test_generate_identity(spark):
    g = matrix.generate(spark, 4, 3, kinds=("identity",)).collect()
    assert sum(r["v"] for r in g) == 3.0 and len(g) == 12


STAT_ROWS = [[1, 2, 3, 4, 5], [6, 7, 1, 5, 9], [3, 5, 6, 3, 1], [3, 1, 1, 5, 6]]


def test_column_summary_known_values(spark):
    df = spark.createDataFrame([(r,) for r in [[float(x) for x in row] for row in STAT_ROWS]], "f array<double>")
    out = {r["dim"]: r for r in stats.column_summary(df, {k: F.col("f")[k] for k in range(5)}, "dim", "int").collect()}
    assert [out[k]["max"] for k in range(5)] == [6, 7, 6, 5, 9]
    assert [round(out[k]["variance"], 6) for k in range(5)] == [4.25, 7.583333, 5.583333, 0.916667, 10.916667]
    assert [round(out[k]["l2"], 6) for k in range(5)] == [7.416198, 8.888194, 6.855655, 8.660254, 11.958261]


def test_spearman_known_row(spark):
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(STAT_ROWS)], "i int, f array<double>")
    m = stats.spearman_matrix(df, "i", "f", len(STAT_ROWS[0]))
    assert np.allclose(m[0], [1, 0.632456, -0.5, 0.5, 0.632456], atol=1e-6)


def test_chi2_survival_known_value():
    assert math.isclose(chi2_survival(5.482517, 1), 0.019208, abs_tol=1e-6)
    assert math.isclose(chi2_survival(10.0, 4), math.exp(-5) * (1 + 5), rel_tol=1e-10)


def test_goodness_of_fit_exact(spark):
    counts = spark.createDataFrame([(10,), (20,), (30,)], "observed long")
    r = stats.goodness_of_fit(counts).collect()[0]
    assert r["n"] == 60 and r["dof"] == 2
    assert math.isclose(r["statistic"], (100 + 0 + 100) / 20)


def test_dimsum_threshold_zero_is_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 4))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "k long, f array<double>")
    est = {(r["i"], r["j"]): r["cosine"] for r in stats.dimsum_similarities(df, "k", "f", 4, 0.0).collect()}
    g = x.T @ x
    for (i, j), v in est.items():
        assert math.isclose(v, g[i, j] / math.sqrt(g[i, i] * g[j, j]), abs_tol=1e-9)


def test_dimsum_accuracy_on_scaled_columns(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(20000, 1))
    x = np.hstack([base * 50 + rng.normal(size=(20000, 1)) * 20, base * 3 + rng.normal(size=(20000, 1)),
                   rng.normal(size=(20000, 1)) * 1000])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "k long, f array<double>")
    est = {(r["i"], r["j"]): r["cosine"] for r in stats.dimsum_similarities(df, "k", "f", 3, 0.5).collect()}
    g = x.T @ x
    exact = g[0, 1] / math.sqrt(g[0, 0] * g[1, 1])
    assert exact > 0.5 and abs(est[(0, 1)] - exact) <= 0.2


def test_least_squares_rank_deficient(spark):
    # A rank-2 system whose minimum-norm solution is (-0.5, 0, 0.5).
    a = [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], [7.0, 8.0, 9.0]]
    df = spark.createDataFrame([(row, 1.0) for row in a], "f array<double>, y double")
    x, rank = least_squares(df, "f", "y", 3)
    assert rank == 2
    assert np.allclose(x, [-0.5, 0.0, 0.5], atol=1e-6)


def test_svd_singular_values(spark):
    a = [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], [7.0, 8.0, 9.0]]
    df = spark.createDataFrame([(row,) for row in a], "f array<double>")
    s, v = truncated_svd(df, "f", 3, 4)
    assert np.allclose(s, [16.848103, 1.068370], atol=1e-5)


def test_clean_list_is_idempotent():
    # Made-up product names with odd case, spacing and Unicode forms.
    raw = ["  Milk ", "milk", "ＢＲＥＡＤ", None, "", "green  tea", "Green Tea"]
    cleaned = clean_list(raw)
    assert cleaned == ["milk", "bread", "green tea"]
    assert clean_list(cleaned) == cleaned


def test_pipe_keeps_first_line_per_bucket(spark):
    # Made-up file lines, one with a stray carriage return.
    df = spark.createDataFrame(
        [("a", 2, "second"), ("a", 1, "first\r"), ("b", 1, ""), ("b", 2, "x"), ("c", 5, " pad ")],
        "path string, line_no int, line string")
    got = {r["path"]: r["first_line"] for r in first_lines(df, "path", "line_no", "line").collect()}
    assert got == {"a": "first", "b": "", "c": " pad "}


def test_take_from_files_uses_stored_positions(spark, tmp_path):
    from tablelearn.sources.tables import read_table_with_position
    from tablelearn.operators.sampling import take_from_files

    path = str(tmp_path / "t")
    spark.createDataFrame([(i % 7,) for i in range(500)], "x int").repartition(4).write.parquet(f"{path}.parquet")
    rows = read_table_with_position(spark, str(tmp_path), "t")
    a = take_from_files(rows, 300, 5).select("draw", "x", "_file", "_row").collect()
    b = take_from_files(rows.repartition(9), 300, 5).select("draw", "x", "_file", "_row").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["draw"] for r in a) == list(range(300))
    stored = {(r["_file"], r["_row"]): r["x"] for r in rows.collect()}
    assert all(stored[(r["_file"], r["_row"])] == r["x"] for r in a)


def test_pair_with_previous_keeps_null_groups_apart(spark):
    df = spark.createDataFrame([(None, t) for t in range(40)] + [(0, t) for t in range(5)], "g long, t long")
    out = rows.pair_with_previous(df, "g", "t", ["t"], ["t"], rows_per_bucket=7).collect()
    for group, n in ((None, 40), (0, 5)):
        got = {r.t: (r.seq, r.prev_t) for r in out if r.g == group}
        assert got == {t: (t + 1, t - 1 if t else None) for t in range(n)}
