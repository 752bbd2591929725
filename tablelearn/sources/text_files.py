"""Reading and writing plain text files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``path`` and ``line``.

    ``path`` may be a file, a folder or a glob on any Hadoop file system.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def write_lines(lines: DataFrame, out_dir: str, order: str, column: str = "line") -> None:
    """Write one text line per row, sorted by ``order`` within each output file."""
    lines.sortWithinPartitions(order).select(column).write.mode("overwrite").text(out_dir)


def read_libsvm_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files (``label i:v ...``, 1-based) as ``label`` and a sparse ``features`` vector.

    Giving ``num_features`` skips the extra pass that finds the width.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
