"""Streaming jobs over rating events.

The source is the ratings table read as a file stream.  Every micro-batch reduces its
own rows and writes the result to a folder named after its batch id, overwriting on a
retry, so a batch is never applied twice.  Reading the table merges these partial
results.  Maxima, counts and sums can be merged in any order, so the files may arrive in
any order and in batches of any size, and no state has to be kept between batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.functions.checks import valid_rating
from tablelearn.functions.timeparts import utc_date
from tablelearn.sources.sinks import is_folder, path_exists

LATE_AFTER = dt.timedelta(days=7)
RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp, loaded_at timestamp"


def rating_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """Rating rows of a Parquet file or of the files in the folder ``source``."""
    reader = (
        spark.readStream.schema(RATING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if not is_folder(spark, source):
        # A single table file: list its folder and keep only that file name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _write_partials(reduce: Callable[[DataFrame], DataFrame], table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
    return write


def _read_partials(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch=*")


def latest_ratings(events: DataFrame) -> DataFrame:
    """The greatest (rated_at, loaded_at, rating) per user and item."""
    return events.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "loaded_at", "rating")).alias("v")
    ).select("user_id", "item_id", "v.rating", "v.rated_at", "v.loaded_at")


def daily_totals(events: DataFrame) -> DataFrame:
    """Count and sum of the ratings per item and UTC day."""
    return events.groupBy("item_id", utc_date(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def start_current_ratings(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                          files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep (user_id, item_id) -> latest valid rating up to date from the stream.

    The kept row is the greatest (rated_at, loaded_at, rating), a max that is
    the same for any batch order, so late rows win exactly when their
    rated_at is later and repeats change nothing.
    """
    events = rating_stream(spark, source, files_per_batch).where(valid_rating("rating"))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _write_partials(latest_ratings, table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, rated_at timestamp, "
                                         "loaded_at timestamp")
    return latest_ratings(_read_partials(spark, table_dir))


def start_item_daily_stats(spark: SparkSession, source: str, table_dir: str, late_dir: str, checkpoint: str,
                           files_per_batch: int = 1000, available_now: bool = True) -> list[StreamingQuery]:
    """Per (item, UTC day of rated_at): count, sum and mean of valid on-time ratings.

    A row is late when loaded_at - rated_at exceeds 7 days; late rows go to
    their own table and are not counted.
    """
    events = rating_stream(spark, source, files_per_batch).where(valid_rating("rating"))
    late = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) > int(LATE_AFTER.total_seconds() * 1_000_000)
    stats_writer = events.where(~late).writeStream.option("checkpointLocation", f"{checkpoint}/daily") \
        .foreachBatch(_write_partials(daily_totals, table_dir))
    late_writer = events.where(late).writeStream.outputMode("append") \
        .option("checkpointLocation", f"{checkpoint}/late").format("parquet").option("path", late_dir)
    queries = []
    for w in (stats_writer, late_writer):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def read_item_daily_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], "item_id bigint, day date, n bigint, total double, mean double")
    cur = _read_partials(spark, table_dir).groupBy("item_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return cur.select("item_id", "day", "n", "total", (F.col("total") / F.col("n")).alias("mean"))
