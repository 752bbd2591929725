"""The corpus pipeline: from raw documents to the tokens of a clean training corpus.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage
before it kept.  Its result is written as Parquet and read again, so a lost executor
never costs more than one stage.  All but the last stage return the columns of the
documents.  Every row is judged by itself, whether or not it has a ``doc_id`` of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.chunked_bpe import encode_documents
from tablelearn.llm.decontamination import benchmark_overlap
from tablelearn.llm.exact_dedup import exact_groups
from tablelearn.llm.quality import GRADES, LEAST_TAIL, grader, graded_sample, train
from tablelearn.llm.simhash import near_duplicate_groups
from tablelearn.session import new_work_dir, remove_own_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic and low-quality documents, as learned from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = grader(spark, train(graded_sample(docs, labels), GRADES))
    return docs.where(grade("text")["tail_probability"] >= LEAST_TAIL)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each whole row as ``document``, beside its text and a ``doc_id`` that no other row has.

    The new id orders rows as their own ids do, rows without one last.  It also holds the
    row's place, so ``docs`` must be a stored table, which gives the same places when it
    is read again.
    """
    place = F.monotonically_increasing_id().alias("place")
    key = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", place)
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text", key.alias("doc_id"))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    return keyed.join(dropped.select("doc_id"), "doc_id", "left_anti").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = _keyed(docs)
    return _without(keyed, exact_groups(keyed).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicate_groups(keyed).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark, keyed = spark.read.parquet(f"{data_dir}/benchmark.parquet"), _keyed(docs)
    return _without(keyed, benchmark_overlap(keyed, benchmark).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, tokenizer, with_ids=True).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the tokens."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_own_folder(spark, before)
        before = folder
    return docs
