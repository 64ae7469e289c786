"""Column functions: hire-time reading, CSV fields, snapshot names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentgrid.functions.csv_fields import integer_value, is_integer_field, routed_table
from talentgrid.functions.hire_time import hire_time, is_unreadable, local_time
from talentgrid.functions.snapshot_names import snapshot_stamp, snapshot_table

TIMES = [
    ("2021-03-04T10:15:00Z", dt.datetime(2021, 3, 4, 10, 15)),
    ("2021-03-04 10:15:00", dt.datetime(2021, 3, 4, 10, 15)),
    ("2021-12-31T23:30:00-05:00", dt.datetime(2021, 12, 31, 23, 30)),
    ("2022-01-01T00:30:00+05:30", dt.datetime(2022, 1, 1, 0, 30)),
    ("2021-03-04T10:15:00.123456Z", dt.datetime(2021, 3, 4, 10, 15, 0, 123456)),
    ("2021-03-04T10:15", dt.datetime(2021, 3, 4, 10, 15)),
    ("2021-03-04", dt.datetime(2021, 3, 4)),
]
UNREADABLE = ["07/27/2021", "20210727", "2021", "2021-02-30", "2021-01-01T24:00", "27-07-2021 10:00",
              "2021/13/45", "unknown", "2021-03-04T10:15:00 Z", ""]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_times_are_read_as_written_in_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "datetime string")
        got = [r[0] for r in df.select(hire_time(F.col("datetime"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [want for _, want in TIMES]


def test_no_time_and_unreadable(spark):
    df = spark.createDataFrame([(None,), ("Null",)] + [(t,) for t in UNREADABLE], "datetime string")
    rows = df.select(local_time(F.col("datetime")), is_unreadable(F.col("datetime")),
                     hire_time(F.col("datetime"), strict=False)).collect()
    assert [r[1] for r in rows] == [False, False] + [True] * len(UNREADABLE)
    assert all(r[0] is None and r[2] is None for r in rows)
    with pytest.raises(Exception, match="unreadable hire time"):
        df.select(hire_time(F.col("datetime"))).collect()


def test_integer_fields(spark):
    values = ["7", "7.0", "7.", "+7", "-7", "007", "7.5", "7.01", " 7", "7e2", "x", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(is_integer_field(F.col("v")), integer_value(F.col("v"))).collect()]
    assert got == [(True, 7), (True, 7), (True, 7), (True, 7), (True, -7), (True, 7), (False, None),
                   (False, None), (False, None), (False, None), (False, None), (True, 9223372036854775807),
                   (False, None), (True, -9223372036854775808), (True, None)]


def test_routes_and_snapshot_names(spark):
    names = ["landing/a/jobs.csv", "jobs.csv", "landing/a/Jobs.csv", "landing/a/jobs.csv.part", "hired_employees.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(routed_table(F.col("n"))).collect()] == [
        "jobs", "jobs", None, None, "hired_employees"]
    snaps = ["backups/jobs_20210104_120000.avro", "backups/jobs_20211304_120000.avro", "backups/old/jobs_20210104_120000.avro"]
    df = spark.createDataFrame([(n,) for n in snaps], "n string")
    rows = df.select(snapshot_table(F.col("n")), snapshot_stamp(F.col("n"))).collect()
    assert [tuple(r) for r in rows] == [("jobs", dt.datetime(2021, 1, 4, 12, 0)), ("jobs", None), (None, None)]


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n", "\u2028"])
def test_a_line_break_at_the_end_is_not_ignored(spark, ending):
    row = spark.range(1).select(
        is_unreadable(F.lit("2021-03-04T10:15:00Z" + ending)).alias("time"),
        is_integer_field(F.lit("5" + ending)).alias("integer"),
        snapshot_table(F.lit("backups/jobs_20210101_000000.avro" + ending)).alias("snapshot"),
    ).first()
    assert (row["time"], row["integer"], row["snapshot"]) == (True, False, None)
