"""Counts over ranges of months without a row per range and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def present_by_month(spans: DataFrame, first: str, last: str) -> DataFrame:
    """How many ranges cover each month, start in it and end in it.

    ``first`` and ``last`` are first days of months, both included in the range.  Only
    starts and ends are counted per month and added up over time, so a long range costs
    no more than a short one.  Returns ``month``, ``present``, ``started`` and ``ended``
    for every month that a range covers.
    """
    one, none = F.lit(1), F.lit(0)
    ends = F.array(*(
        F.struct(F.col(c).alias("month"), s.alias("started"), e.alias("ended")) for c, s, e in ((first, one, none), (last, none, one))))
    changes = spans.select(F.inline(ends)).groupBy("month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    months = changes.agg(F.min("month").alias("low"), F.max("month").alias("high")).select(
        F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")
    counted = months.join(changes, "month", "left").fillna(0)
    present = F.sum("started").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")
    return counted.select("month", present.alias("present"), "started", "ended").where("present > 0")
