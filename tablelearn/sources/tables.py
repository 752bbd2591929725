"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters push down."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table plus ``_file`` (file name) and ``_row`` (0-based row index in that file).

    Together they identify every stored row, copies included, independently of
    how Spark partitions the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select("*", file_name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
