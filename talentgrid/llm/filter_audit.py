"""How text filters interact: what each removes, in every order they could run in.

Five filters judge every document; a document fails one if

- A: it has under 100 words,
- B: fewer than 80% of its words are distinct,
- C: over 10% of its characters are capital letters A to Z,
- D: it holds one of the characters # $ % & * |,
- E: another document with a smaller id has the same text.

Words are maximal runs of characters other than the blank and the ASCII controls
tab to carriage return. Documents are counted by the set of filters they fail,
which gives a 2x2x2x2x2 table for each language. Every figure of every order is
then a contraction of that table: along each axis it takes the documents that
pass, those that fail, or all.

A null text counts as an empty one, and a null language as the empty string. Of
rows with equal text and equal ids, one passes E; null ids rank above all others.
A document is good or toxic if any of its labels says so, and neither without a
label. An empty table gives an empty report.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.staging import staged
from talentgrid.sources.tables import read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 100
DISTINCT_PERCENT = 80
CAPITALS_PERCENT = 10

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOL = re.compile(rb"[#$%&*|]")

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)

REPORT = """part string, filter_order string, step int, kept long, removed long, redundant long,
    unique_fails long, good_lost long, toxic_lost long, shapley long"""


def failed_by_text(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    data = text.encode()
    words = data.split()  # splits bytes at exactly the six ASCII white-space characters
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, _CAPITALS))) > CAPITALS_PERCENT * len(text),
        _SYMBOL.search(data) is not None,
    )
    return sum(1 << bit for bit, fail in enumerate(fails) if fail)


def judged_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `part` (the language), `failed` (filters A to D) and a `digest` of the text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                failed.append(failed_by_text(text))
                digests.append(sha256(text.encode()).digest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "part": batch.column("part"),
                                   "failed": pa.array(failed, pa.int32()), "digest": pa.array(digests, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "doc_id long, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `part` and set of `failed` filters: how many (`n`), how many `good` and how many `toxic` ones.

    Equal texts are counted together before they are shuffled, so a text that
    very many documents share is a few rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    judged = judged_documents(docs).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    texts = staged(judged.groupBy("digest", *kind).agg(
        F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id")).alias("first")), "judged_texts")
    originals = texts.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("original")).select("original.*")
    originals = originals.groupBy(*kind).agg(F.count("*").alias("n"))
    as_copy = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    counted = texts.select("part", as_copy, "good", "toxic", "n").unionAll(
        originals.select("part", as_copy, "good", "toxic", -F.col("n"))).unionAll(originals.select(*kind, "n"))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def contracted(table: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """For every list of choices (pass, fail or all for each filter), the three counts of the documents it takes."""
    axes = np.array(choices, np.int64)
    return np.einsum("mabcde,sa,sb,sc,sd,se->ms", table, *(axes[:, i] for i in range(len(FILTERS))))


def order_report(part: str, table: np.ndarray) -> pd.DataFrame:
    """Every step of every order for one part; `table` holds all, good and toxic documents by failed filters."""
    steps = [("".join(order), i) for order in permutations(FILTERS) for i in range(len(FILTERS))]

    def take(choose) -> np.ndarray:
        return contracted(table, [[choose(order.index(f), i) for f in FILTERS] for order, i in steps])

    kept = take(lambda place, i: _PASS if place <= i else _ALL)[0]
    removed, good, toxic = take(lambda place, i: _PASS if place < i else _FAIL if place == i else _ALL)
    failing = take(lambda place, i: _FAIL if place == i else _ALL)[0]
    alone = take(lambda place, i: _FAIL if place == i else _PASS)[0]
    report = pd.DataFrame({
        "part": part, "filter_order": [order for order, _ in steps], "step": [i + 1 for _, i in steps], "kept": kept,
        "removed": removed, "redundant": failing - removed, "unique_fails": alone, "good_lost": good, "toxic_lost": toxic})
    report["shapley"] = report["removed"].groupby([order[i] for order, i in steps]).transform("sum")
    return report


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report for every part, order of filters (`filter_order`) and `step` from 1; the step's filter is that letter.

    `kept` documents are left after the step and `removed` ones go in it.
    `redundant` ones fail its filter but went earlier, and `unique_fails` fail no
    other filter. `good_lost` and `toxic_lost` are removed here. `shapley` is what
    its filter removes, summed over all orders.
    """

    def report(counts: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, 1 << len(FILTERS)), np.int64)
        table[:, counts["failed"]] = counts[["n", "good", "toxic"]].to_numpy().T
        by_filter = table.reshape(3, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))  # the lowest bit is A
        return order_report(counts["part"].iloc[0], by_filter)

    return failure_counts(docs, labels).groupBy("part").applyInPandas(report, REPORT)


def run_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filter report over the folder's `documents` and `labels` tables."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
