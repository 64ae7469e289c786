"""Round trip: fields written as CSV by Python's csv module come back exactly."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.csv_fields import field_value, split_fields

ALPHABET = ['a', 'b', 'Z', ' ', ',', '"', 'é', '1', '.', '-', "'", '\\']


def _field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8)))


def test_random_fields_round_trip(spark):
    rng = random.Random(7)
    rows, expected, counts = [], [], []
    for _ in range(400):
        fields = [_field(rng) for _ in range(rng.randint(1, 5))]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((buffer.getvalue(),))
        counts.append(len(fields))
        expected.append([None if f in registry.CSV_NULL_TOKENS else f for f in fields] + [None] * (5 - len(fields)))
    df = spark.createDataFrame(rows, "line string")
    split = df.select(F.explode(F.array(split_fields(F.col("line")))).alias("raw"))
    got = split.select(F.size("raw").alias("n"), *[field_value(F.col("raw"), i).alias(f"f{i}") for i in range(5)])
    results = [tuple(r) for r in got.collect()]
    assert len(results) == len(expected)
    for (n, *values), want, count, (line,) in zip(results, expected, counts, rows):
        assert (n, values) == (count, want), line
