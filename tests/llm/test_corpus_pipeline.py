"""The corpus pipeline drops exactly the rows that a plain version drops."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture
def stored(spark, tmp_path):
    """Invented rows: copies with the same id or none, near copies, a benchmark passage, dotted names."""
    passage = " ".join(f"exam{i}" for i in range(12))
    texts = [
        (1, "alpha beta gamma delta"), (1, "alpha beta gamma delta"), (None, "alpha  beta gamma delta"), (None, "lone text here"),
        (None, "lone text here"), (2, f"before {passage} after"), (None, f"again {passage}"), (3, None), (4, ""), (5, "Other words")]
    rows = [(i, t, n, "x") for n, (i, t) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, document string")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)


def kept(docs, after):
    assert after.columns == docs.columns
    return sorted(r["a.b"] for r in after.collect())


def test_one_row_of_equal_texts_stays(spark, stored):
    docs, folder = stored
    left = kept(docs, corpus_pipeline.drop_exact_copies(spark, docs, folder))
    # The longest original stays, though it has no id; of fully repeated rows either one.
    assert left[0] == 2 and left[1] in (3, 4) and left[2:] == [5, 6, 7, 9]


def test_one_row_of_near_copies_stays(spark, stored):
    docs, folder = stored
    left = kept(docs, corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert len(left) == 6 and left[0] in (0, 1) and left[1] in (3, 4) and left[2:] == [5, 6, 7, 9]


def test_every_row_with_a_benchmark_passage_goes(spark, stored):
    docs, folder = stored
    assert kept(docs, corpus_pipeline.drop_contaminated(spark, docs, folder)) == [0, 1, 2, 3, 4, 7, 8, 9]
