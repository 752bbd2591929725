"""Order-dependent row operators that never funnel a whole table into one task.

* ``index_by_buckets`` numbers rows 0..n-1 from per-bucket row numbers plus
  broadcast bucket offsets.  Any bucket column works as long as buckets are
  ordered consistently with the row order (range buckets) or the numbering
  only has to be deterministic (hash buckets).
* ``index_by_key`` builds range buckets for a unique numeric key from
  approximate quantiles, so each bucket holds about ``rows_per_bucket`` rows.
* ``positions_by_sort`` numbers rows of a global multi-column sort.  It sorts
  once, checkpoints the sorted partitions to the shared checkpoint folder so
  that partition contents are fixed, and adds per-partition offsets.
* ``pair_with_previous`` pairs each row with the previous row of its group.
  Ranges of (group, time) split hot groups, so that one key with a third of all
  rows still spreads over many tasks.
* ``running_sums`` adds up columns along each group's order, split in the same way.
* ``known_before`` gives each row what its group's other rows had told by then.  It
  moves every row once, whatever the size of its group.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root

_UNBOUNDED = Window.unboundedPreceding


def _with_offsets(df: DataFrame, bucket: str) -> DataFrame:
    """Join each row with the number of rows in all earlier buckets."""
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    # One row per bucket: the window below is over the bucket table only.
    offsets = counts.select(
        bucket,
        F.coalesce(
            F.sum("_bucket_rows").over(Window.orderBy(bucket).rowsBetween(_UNBOUNDED, -1)),
            F.lit(0),
        ).alias("_bucket_offset"),
    )
    return df.join(F.broadcast(offsets), bucket)


def index_by_buckets(df: DataFrame, bucket: str, order_cols, index_col: str) -> DataFrame:
    """Number rows 0..n-1 by (bucket, order_cols)."""
    w = Window.partitionBy(bucket).orderBy(*order_cols)
    numbered = df.withColumn("_in_bucket", F.row_number().over(w) - 1)
    return (
        _with_offsets(numbered, bucket)
        .withColumn(index_col, (F.col("_bucket_offset") + F.col("_in_bucket")).cast("bigint"))
        .drop("_in_bucket", "_bucket_offset", bucket)
    )


MAX_BUCKETS = 100_000


def range_bucket(df: DataFrame, key: str, rows_per_bucket: int = 1_000_000, n: int | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``key`` holding about ``rows_per_bucket`` rows.

    At most 100,000 buckets, so the quantile sketch and the offset table stay
    small however large the table grows.  ``n`` may pass a known row count.
    """
    n = df.count() if n is None else n
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + [float(c) for c in cuts] + [math.inf]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket")
        .transform(keyed)
        .drop("_bucket_key")
    )


def index_by_key(df: DataFrame, key: str, index_col: str = "idx",
                 rows_per_bucket: int = 1_000_000, n: int | None = None) -> DataFrame:
    """Consecutive 0-based numbers in ascending order of a unique numeric key."""
    return index_by_buckets(range_bucket(df, key, rows_per_bucket, n), "_bucket", [key], index_col)


ROWS_PER_SORTED_PARTITION = 2_000_000


def positions_by_sort(df: DataFrame, order_cols, index_col: str = "position") -> DataFrame:
    """0-based positions of a global sort on several columns.

    Rows equal in every sort column must be interchangeable (identical rows),
    so any order among them gives the same result.  The range partitions are
    sized from the row count (about two million rows each), so partitions
    stay small however large the table grows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    shuffle_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffle_parts, math.ceil(df.count() / ROWS_PER_SORTED_PARTITION))
    fixed = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    ided = fixed.withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(_UNBOUNDED, -1)),
            F.lit(0),
        ).alias("_part_offset"),
    )
    return (
        ided.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_part_offset") + F.col("_in_part"))
        .drop("_part", "_in_part", "_part_offset")
    )


def place_in_time(df: DataFrame, group: str, time: str) -> tuple[int, Column]:
    """The row count, and a number that never falls along the order of (group, time)."""
    seconds = F.col(time).cast("double")
    n, first, last = df.agg(F.count(F.lit(1)), F.min(seconds), F.max(seconds)).first()
    # Below 1, so that no row of a group lies beyond the next group's first row.
    share = (seconds - (first or 0.0)) / ((last or 0.0) - (first or 0.0) + 1.0)
    return n, F.coalesce(F.col(group).cast("double"), F.lit(-1e300)) + F.coalesce(share, F.lit(0.0))


def running_sums(df: DataFrame, group: str, order_cols, sums: dict[str, Column], place: Column,
                 n: int | None = None, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add, per name in ``sums``, the total of its column over the group's rows up to this one.

    ``place`` is a number that never falls along the order of (group, first of
    ``order_cols``) and is equal for rows that are equal in both.  Rows fall into ranges
    of it of about equal size; only one row of totals passes from a range to the next.
    """
    d = range_bucket(df.withColumns({"_place": place, **sums}), "_place", rows_per_bucket, n).drop("_place")
    per_group = d.groupBy("_bucket", group).agg(*[F.sum(c).alias(c) for c in sums])
    ends = per_group.groupBy("_bucket").agg(F.max(F.struct(F.col(group).alias("g"), *sums)).alias("end"))
    # One row per range: the windows below are over the table of ranges only.
    so_far = Window.partitionBy("end.g").orderBy("_bucket").rowsBetween(_UNBOUNDED, 0)
    carried = ends.select(
        F.lead("_bucket").over(Window.orderBy("_bucket")).alias("_next"),
        F.col("end.g").alias("_group"),
        *[F.sum(f"end.{c}").over(so_far).alias(f"_before_{c}") for c in sums],
    )
    up_to_here = Window.partitionBy("_bucket", group).orderBy(*order_cols).rowsBetween(_UNBOUNDED, 0)
    within = d.withColumns({c: F.sum(c).over(up_to_here) for c in sums})
    j = within.join(carried, (F.col("_bucket") == F.col("_next")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    return j.select(
        *[c for c in df.columns if c not in sums],
        *[(F.col(c) + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in sums],
    )


def known_before(df: DataFrame, table: DataFrame, group: str, asked: str, arrived: str, value: str, prefix: str,
                 copies: bool = False, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add count and mean of ``value`` over the group's other rows that had ``arrived`` before this row was ``asked``.

    ``table`` holds the rows of ``df`` without columns added since; it is scanned for ranges
    of (group, time), so that ``df`` itself is worked out only once.  Copies in ``table``
    count once; say so with ``copies`` if ``df`` has some too.  A row is asked and arrives in the same
    range unless a border lies between, so only rows at borders are sent twice.
    """
    asked_s, arrived_s = (F.col(c).cast("double") for c in (asked, arrived))
    n, first, last = table.agg(
        F.count(F.lit(1)), F.least(F.min(asked_s), F.min(arrived_s)), F.greatest(F.max(asked_s), F.max(arrived_s))).first()
    first, length = first or 0.0, (last or 0.0) - (first or 0.0)
    start = F.coalesce(F.col(group).cast("double"), F.lit(-1e300))

    def place(seconds: Column) -> Column:
        # Below 1, so that no row of a group lies beyond the next group's first row.
        return start + F.coalesce((seconds - first) / (length + 1.0), F.lit(0.0))

    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    cuts = [] if buckets == 1 else sorted(set(table.select(place(asked_s).alias("p")).approxQuantile(
        "p", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))

    def ranged(rows: DataFrame, places: dict[str, Column]) -> DataFrame:
        if not cuts:
            return rows.withColumns({c: F.lit(0) for c in places})
        inputs = [f"{c}_place" for c in places]
        placed = rows.withColumns(dict(zip(inputs, places.values())))
        found = Bucketizer(splitsArray=[[-math.inf, *cuts, math.inf]] * len(inputs), inputCols=inputs, outputCols=[*places])
        # Whole numbers, as Spark doesn't take rows to lie together by a floating-point column.
        return found.transform(placed).drop(*inputs).withColumns({c: F.col(c).cast("int") for c in places})

    both = {"_asked": place(asked_s), "_arrived": place(F.coalesce(arrived_s, asked_s))}
    counted = {"_n": F.lit(1).cast("bigint"), "_sum": F.col(value)}
    moved = ranged(df, both).withColumn("_bucket", F.explode(F.array_distinct(F.array(*both)))).repartition("_bucket", group)
    moved = moved.distinct() if copies else moved
    question = F.struct(F.col(asked).alias("at"), F.lit(0).alias("arrival"))
    arrival = F.struct(F.col(arrived).alias("at"), F.lit(1).alias("arrival"))
    events = moved.withColumn("_event", F.explode(F.array_compact(F.array(
        F.when(F.col("_asked") == F.col("_bucket"), question),
        F.when((F.col("_arrived") == F.col("_bucket")) & F.col(arrived).isNotNull(), arrival)))))
    # At equal times the question comes before the arrival, so equal isn't earlier.
    so_far = Window.partitionBy("_bucket", group).orderBy("_event").rowsBetween(_UNBOUNDED, 0)
    is_arrival = F.col("_event.arrival") == 1
    found = events.withColumns({c: F.coalesce(F.sum(F.when(is_arrival, x)).over(so_far), F.lit(0)) for c, x in counted.items()})
    found = found.where(~is_arrival)
    if cuts:
        # Only groups with a border inside have anything to carry on: one row per range and such group.
        ends = {"_from": start, "_to": place(F.lit(last))}
        cut = ranged(table.distinct(), both | ends).where(F.col("_from") < F.col("_to"))
        parts = cut.select(group, F.explode(F.array(
            F.struct(F.col("_asked").alias("b"), F.lit(0).cast("bigint").alias("_n"), F.lit(0.0).alias("_sum")),
            F.struct(F.col("_arrived").alias("b"), F.col(arrived).isNotNull().cast("bigint").alias("_n"),
                     F.when(F.col(arrived).isNotNull(), F.col(value)).otherwise(0.0).alias("_sum")))).alias("e"))
        earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
        carried = parts.groupBy(F.col(group).alias("_group"), F.col("e.b").alias("_bucket")).agg(
            *[F.sum(f"e.{c}").alias(c) for c in counted]
        ).select("_group", F.col("_bucket").alias("_range"), *[F.sum(c).over(earlier).alias(f"_before{c}") for c in counted])
        found = found.join(F.broadcast(carried), (F.col("_bucket") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group")), "left")
        found = found.withColumns({c: F.col(c) + F.coalesce(f"_before{c}", F.lit(0)) for c in counted})
    itself = F.coalesce(F.col(arrived) < F.col(asked), F.lit(False))
    others = F.col("_n") - itself.cast("bigint")
    total = F.col("_sum") - F.when(itself, F.col(value)).otherwise(0.0)
    return found.select(*df.columns, others.alias(f"{prefix}_n"), F.when(others > 0, total / others).alias(f"{prefix}_mean"))


def pair_with_previous(df: DataFrame, group: str, time: str, order_cols, carry_cols,
                       rows_per_bucket: int = 1_000_000, seq_col: str = "seq", prev_prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry_cols`` within each group.

    ``group`` is an integer column and ``time`` the first of ``order_cols``.  Rows fall
    into ranges of (group, time) of about equal size, so a hot group spreads over many
    of them.  Only the last row of each range is carried on, to the range after it.
    Returns every row with ``seq`` (1-based position in its group) and ``prev_<col>``
    columns, null on the group's first row.
    """
    n, place = place_in_time(df, group, time)
    d = range_bucket(df.withColumn("_place", place), "_place", rows_per_bucket, n).drop("_place")
    w = Window.partitionBy("_bucket", group).orderBy(*order_cols)
    d = d.withColumns({"_rn": F.row_number().over(w), "_lag": F.lag(F.struct(*carry_cols)).over(w)})
    ends = d.groupBy("_bucket").agg(
        F.max(F.struct(F.col(group).alias("g"), "_rn", F.struct(*carry_cols).alias("carried"))).alias("end")
    )
    # One row per range: the windows below are over the table of ranges only.
    so_far = Window.partitionBy("end.g").orderBy("_bucket").rowsBetween(_UNBOUNDED, 0)
    carried = ends.select(
        F.lead("_bucket").over(Window.orderBy("_bucket")).alias("_next"),
        F.col("end.g").alias("_group"),
        F.sum("end._rn").over(so_far).alias("_before"),
        F.col("end.carried").alias("_carried"),
    )
    j = d.join(carried, (F.col("_bucket") == F.col("_next")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    previous = F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.col("_lag"))
    return j.select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + F.col("_rn")).cast("bigint").alias(seq_col),
        *[previous[c].alias(f"{prev_prefix}{c}") for c in carry_cols],
    )


def top_k(df: DataFrame, k: int, order_cols, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of an order, numbered 1..k (a bounded top-k, no full sort)."""
    limited = df.orderBy(*order_cols).limit(k)
    # The window runs over at most k rows.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
