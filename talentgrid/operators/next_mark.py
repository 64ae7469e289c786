"""The next mark after each point in time, without pairing points and marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def next_marks(points: DataFrame, marks: DataFrame, keys: list[str], at: str, out: str) -> DataFrame:
    """For every distinct (keys, at) of ``points``, the first ``at`` of ``marks`` strictly after it, or NULL.

    ``at`` is in microseconds. Each day is searched on its own; what a day
    doesn't hold comes from the first marks of later days, one row per key and
    day, so no task ever sees all points of a key.
    """
    both = points.select(*keys, at, F.lit(None).cast("bigint").alias("_mark")).unionByName(
        marks.select(*keys, at, F.col(at).alias("_mark")))
    instants = both.groupBy(*keys, at).agg(F.max("_mark").alias("_mark")).withColumn("_day", F.floor(F.col(at) / DAY))
    # A null key or time finds no day below. Dropped here, it leaves both uses of the instants the same shuffle.
    for column in (*keys, "_day"):
        instants = instants.where(F.col(column).isNotNull())
    later = Window.orderBy(F.col(at).desc()).rowsBetween(Window.unboundedPreceding, -1)
    same_day = instants.withColumn("_same_day", F.min("_mark").over(later.partitionBy(*keys, "_day")))
    days = instants.groupBy(*keys, "_day").agg(F.min("_mark").alias("_first"))
    later_days = Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", F.min("_first").over(later_days).alias("_later"))
    found = same_day.join(days, [*keys, "_day"])
    return found.select(*keys, at, F.coalesce("_same_day", "_later").alias(out))
