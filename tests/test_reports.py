"""Job steps that write, save, reload and report, on the smallest tables."""

import os
import tempfile

from tablelearn.plans import ingest, learning, ratings, statistics
from tablelearn.sources.versions import latest_version
from tests.compare import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def _out():
    return tempfile.mkdtemp(prefix="report-test-")


def test_model_reports_reload_equal(spark):
    for report in (learning.logistic_regression_report, learning.svm_report, learning.naive_bayes_report,
                   learning.decision_tree_report, learning.isotonic_report, learning.als_report):
        out = report(spark, SMALL, _out())
        assert out["reloaded_equal"] is True, report.__name__
    assert learning.decision_tree_report(spark, SMALL, _out())["depth"] <= 5


def test_write_steps(spark):
    out = _out()
    lin = learning.linear_regression_write(spark, SMALL, out)
    assert lin["reloaded_equal"] and lin["rmse"] > 0
    assert spark.read.parquet(f"{out}/weights").count() == 8
    km = learning.kmeans_write(spark, SMALL, out)
    assert km["reloaded_equal"] and spark.read.parquet(f"{out}/centres").count() == 24
    learning.lda_topics_write(spark, SMALL, out)
    assert spark.read.parquet(f"{out}/top_terms").count() == 12
    statistics.vector_statistics_write(spark, SMALL, out)
    assert spark.read.parquet(f"{out}/spearman").count() == 36
    statistics.row_matrix_analysis_write(spark, SMALL, out)
    assert spark.read.parquet(f"{out}/u").count() > 0


def test_parse_job_is_idempotent(spark):
    out = _out()
    first = ingest.parse_text_job(spark, SMALL, out, "libsvm")
    again = ingest.parse_text_job(spark, SMALL, out, "libsvm")
    assert first["loaded"] > 0 and again == {"loaded": 0, "quarantined": 0}
    q = spark.read.parquet(f"{out}/libsvm_quarantine")
    assert set(q.columns) == {"line_id", "path", "line_no", "line", "reason"}


def test_upsert_restart_keeps_last_committed_version(spark):
    table = os.path.join(_out(), "current")
    events = ratings.ratings(spark, SMALL)
    first = ratings.upsert_current_ratings(spark, events, table)
    # A stopped merge: its version folder exists but was never committed.
    spark.read.parquet(f"{table}/v0").limit(3).write.parquet(f"{table}/v1")
    assert latest_version(spark, table) == first["version"] == 0
    second = ratings.upsert_current_ratings(spark, events, table)
    assert second["version"] == 1 and latest_version(spark, table) == 1
    merged = spark.read.parquet(f"{table}/v1")
    assert merged.count() == spark.read.parquet(f"{table}/v0").count()
    assert first["rejected"] == events.where("rating IS NULL OR rating < 1 OR rating > 5").count()
