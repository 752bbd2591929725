"""Multinomial naive Bayes over (document, term, count) rows, with no vocabulary on the driver.

Training is two aggregates: term counts per (class, term) and token totals
per class.  Scoring joins each test document's terms to the per-class term
counts, so a common term is a skewed join key that adaptive execution splits;
the vocabulary never leaves the executors.

With smoothing a and vocabulary size V, the log-likelihood of class c for a
document with term counts n_t is
    sum_t n_t log((T[c, t] + a) / (N_c + a V))
  = L log(1 / (N_c + a V)) + sum_t n_t log(T[c, t] + a),
where L is the document's token count; terms never seen with class c add
n_t log(a).  The predicted class maximises log prior + log-likelihood; ties go
to the smaller class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_counts(docs: DataFrame, doc: str, terms: str) -> DataFrame:
    """(doc, term, n) from a column of token arrays."""
    return docs.select(doc, F.explode(terms).alias("term")).groupBy(doc, "term").agg(F.count(F.lit(1)).alias("n"))


def fit_and_score(train_counts: DataFrame, train_labels: DataFrame, test_counts: DataFrame,
                  doc: str, label: str, vocabulary: int, smoothing: float = 1.0) -> DataFrame:
    """Predicted class for every test document: (doc, prediction)."""
    classes = train_labels.groupBy(label).agg(F.count(F.lit(1)).alias("_docs"))
    n_docs = train_labels.count()
    by_class = train_counts.join(train_labels, doc).groupBy(label, "term").agg(F.sum("n").alias("_tc"))
    totals = by_class.groupBy(label).agg(F.sum("_tc").alias("_tokens"))
    class_info = classes.join(totals, label, "left").select(
        label,
        F.log(F.col("_docs") / F.lit(float(n_docs))).alias("_log_prior"),
        F.log(F.lit(1.0) / (F.coalesce("_tokens", F.lit(0)) + F.lit(smoothing * vocabulary))).alias("_log_norm"),
    )
    seen = test_counts.join(by_class, "term").groupBy(doc, label).agg(
        F.sum(F.col("n") * (F.log(F.col("_tc") + smoothing) - F.log(F.lit(smoothing)))).alias("_seen"))
    lengths = test_counts.groupBy(doc).agg(F.sum("n").alias("_len"))
    # One row per class: model-sized, so it is inlined rather than joined.
    info = class_info.collect()
    per_class = F.array(*[F.struct(F.lit(r[label]).alias(label), F.lit(r["_log_prior"]).alias("_log_prior"),
                                   F.lit(r["_log_norm"]).alias("_log_norm")) for r in info])
    base = lengths.select(doc, "_len", F.inline(per_class))
    scored = base.join(seen, [doc, label], "left").select(
        doc, label,
        (F.col("_log_prior") + F.col("_len") * (F.col("_log_norm") + F.log(F.lit(smoothing)))
         + F.coalesce("_seen", F.lit(0.0))).alias("_score"),
    )
    best = scored.groupBy(doc).agg(F.max(F.struct(F.col("_score"), (-F.col(label)).alias("_neg"))).alias("_b"))
    return best.select(doc, (-F.col("_b._neg")).alias("prediction"))
