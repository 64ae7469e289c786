"""Removal of exact copies of texts, with frequent texts split from the rest.

Texts are equal when they are identical after lower-casing A to Z only. Of equal
texts, the row with the largest `doc_id` stays. Every text becomes a digest.
Misra-Gries counters find digests that may be frequent; exact counts and winners
of these are broadcast, so rows with a frequent text are settled where they lie.
Only the other digests are shuffled, and none of them can fill a task.

A null text counts as an empty one, and all empty texts are equal. Null ids rank
below all others. Of rows that repeat both id and text, exactly one stays. An
empty table gives an empty result. Other columns of any name are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.llm.staging import staged
from talentgrid.sources.tables import read_table

FREQUENT_TEXTS = 10_000


def text_digests(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """`doc_id`, `row` (a number of its own for every row, new if none is given) and the `digest` of the row's text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [sha256((texts[i].as_py() or "").encode().lower()).digest() for i in range(len(texts))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"), "digest": pa.array(found, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), (F.monotonically_increasing_id() if row is None else row).alias("row"), "text")
    return rows.mapInArrow(digest, "doc_id long, row long, digest binary")


def frequent_digests(digests: DataFrame, most: int = FREQUENT_TEXTS) -> DataFrame:
    """At most `most` digests, among them every one that more than 2 in `most` rows hold.

    Each task keeps `most` counters. When more digests arrive, the largest count
    that has to go is taken from all counters, so a counter falls short by at most
    one in `most` of the task's rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for entry in batch.column("digest").value_counts().to_pylist():
                seen[entry["values"]] = seen.get(entry["values"], 0) + entry["counts"]
            if len(seen) > most:
                excess = int(np.partition(np.fromiter(seen.values(), np.int64, len(seen)), -most - 1)[-most - 1])
                seen = {key: n - excess for key, n in seen.items() if n > excess}
        yield pa.record_batch({"digest": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    least = max(2, digests.count() // most + 1)
    counters = digests.select("digest").mapInArrow(count, "digest binary, n long")
    return counters.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest")


def settled_rows(digests: DataFrame, most: int = FREQUENT_TEXTS) -> DataFrame:
    """The rows of `digests` with the `winner` (its `doc_id` and `row`) and the `group_size` of their text."""
    row = F.struct("doc_id", "row")
    candidates = F.broadcast(frequent_digests(digests, most))
    winners = digests.join(candidates, "digest", "left_semi").groupBy("digest").agg(
        F.max(row).alias("winner"), F.count("*").alias("group_size"))
    winners = F.broadcast(staged(winners, "frequent_texts"))
    same_text = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti").select(
        "*", F.max(row).over(same_text).alias("winner"), F.count("*").over(same_text).alias("group_size"))
    return digests.join(winners, "digest").select(*rest.columns).unionAll(rest)


def exact_copies(docs: DataFrame, most: int = FREQUENT_TEXTS) -> DataFrame:
    """For every row: `doc_id`, `keep_id` (the id that stays for its text), `group_size`, `kept` and `text_sha256`."""
    found = settled_rows(staged(text_digests(docs), "text_digests"), most)
    return found.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, most: int = FREQUENT_TEXTS) -> DataFrame:
    """One row of every text, with all its columns.

    The rows are written once with a number, so that rows with equal or null ids are told apart.
    """
    number = "row_" + "_".join(docs.columns)
    numbered = staged(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_rows")
    digests = staged(text_digests(numbered, F.col(number)), "text_digests")
    kept = settled_rows(digests, most).where(F.col("row") == F.col("winner.row")).select(F.col("row").alias(number))
    return numbered.join(kept, number, "left_semi").select(*docs.columns)


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the folder's `documents` table."""
    return exact_copies(read_table(spark, folder, "documents"))
