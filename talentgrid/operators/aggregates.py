"""Aggregation operators: quarter pivots, means over groups, latest-by, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTERS = ("q1", "q2", "q3", "q4")


def quarter_flags(quarter: Column) -> list[Column]:
    """Four conditional counts, one per calendar quarter (0 for an empty quarter)."""
    return [F.count_if(quarter == n).alias(f"q{n}") for n in range(1, 5)]


def sum_quarters() -> list[Column]:
    return [F.sum(q).alias(q) for q in QUARTERS]


def mean_over(value: str, partition: Sequence[str] = ()) -> Column:
    """The mean of ``value`` over all rows of the same partition.

    Applied to per-group counts, so the window holds one row per group.
    """
    return F.avg(value).over(Window.partitionBy(*partition))


def latest_by(df: DataFrame, group: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per group: the columns ``keep`` of the row greatest by ``order``.

    Ties on the first order columns go to the later ones; no sort is needed.
    """
    best = F.max_by(F.struct(*keep), F.struct(*order))
    return df.groupBy(*group).agg(best.alias("_best")).select(*group, *[F.col(f"_best.{c}").alias(c) for c in keep])


def top_k_per_group(counts: DataFrame, group: str, value: str, tie: str, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` per ``group``; ties go to the smaller ``tie``.

    Run on pre-aggregated counts, so each window holds one row per (group, item).
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def group_copies(df: DataFrame, columns: Sequence[str], name: str = "copies") -> DataFrame:
    """Count identical rows over ``columns`` (nulls group with nulls)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str],
                        left_name: str, right_name: str) -> DataFrame:
    """Row values whose number of copies differs between two tables.

    One shuffle: both sides are tagged, unioned and counted together, so the
    partial aggregation collapses repeated rows before the exchange.
    """
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*columns).agg(
        F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name)
    )
    return counted.where(F.col(left_name) != F.col(right_name))
