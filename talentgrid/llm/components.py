"""Classes of documents that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.staging import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def linked_classes(links: DataFrame) -> DataFrame:
    """`member` and `class_id` (the smallest id of its class) for every id in the links `a`, `b`.

    Links are rewired towards the smallest neighbour, first from above and then
    from below, until nothing changes. The number of passes grows with the
    logarithm of the longest chain. Every pass is written out, and a neighbour
    list is only ever aggregated, never gathered.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        above = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = staged(below.where("a <> b").distinct(), "links")
    members = links.select(F.col("a").alias("member"), F.col("b").alias("class_id"))
    return members.unionAll(links.select("b", "b").distinct())
