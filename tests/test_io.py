"""Table writes in their three modes, JSON Lines, listings and name helpers."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.snapshot_names import strip_prefix
from talentgrid.plans import snapshots
from talentgrid.sinks.tables import write_json_lines, write_mode
from talentgrid.sources.snapshots import list_snapshot_files
from talentgrid.sources.tables import list_catalog_tables, list_tables, scan_table


def _db(spark, scratch):
    db = f"io_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    return db


def test_write_modes(spark, scratch):
    db = _db(spark, scratch)
    name = f"{db}.jobs"
    one = spark.createDataFrame([(1, "a")], registry.spark_schema("jobs"))
    two = spark.createDataFrame([(2, "b"), (2, "b")], registry.spark_schema("jobs"))
    write_mode(spark, name, one, "append", scratch)
    write_mode(spark, name, two, "append", scratch)
    assert sorted(tuple(r) for r in scan_table(spark, name).collect()) == [(1, "a"), (2, "b"), (2, "b")]
    with pytest.raises(FileExistsError):
        write_mode(spark, name, one, "fail", scratch)
    write_mode(spark, name, one.limit(0), "replace", scratch)
    assert scan_table(spark, name).count() == 0 and scan_table(spark, name).columns == ["id", "job"]
    write_mode(spark, f"{db}.departments", spark.createDataFrame([(1, "D")], registry.spark_schema("departments")),
               "fail", scratch)
    assert sorted(list_catalog_tables(spark, db)) == ["departments", "jobs"]
    with pytest.raises(ValueError):
        write_mode(spark, name, one, "upsert", scratch)


def test_json_lines_round_trip(spark, scratch):
    # made-up names with a quote, a backslash and non-ASCII text
    rows = spark.createDataFrame([("Ré\"d", None, 1), ("a\\b", "x", 2)], "department string, job string, q1 bigint")
    text = write_json_lines(spark, rows, f"{scratch}/out.jsonl").collect()
    parsed = sorted((json.loads(r["value"]) for r in text), key=lambda o: o["q1"])
    assert parsed == [{"department": "Ré\"d", "job": None, "q1": 1}, {"department": "a\\b", "job": "x", "q1": 2}]


def test_list_tables_of_a_folder(spark, small):
    names = list_tables(spark, small)
    assert {"departments", "jobs", "hired_employees", "csv_deliveries"} <= set(names)


def test_snapshot_files_are_listed_once_each(spark, scratch):
    hires = spark.createDataFrame([(1, "A", "2021-01-01", 1, 1)], registry.spark_schema("hired_employees"))
    jobs = spark.createDataFrame([(1, "a")], registry.spark_schema("jobs")).repartition(3)
    snapshots.backup_table(spark, hires, "hired_employees", scratch, "20240101_120000")
    snapshots.backup_table(spark, jobs, "jobs", scratch, "20240101_120000")
    listing = list_snapshot_files(spark, f"{scratch}/backups").where(~F.col("name").contains("_manifest"))
    names = sorted(r["name"] for r in listing.collect())
    assert names == ["backups/hired_employees_20240101_120000.avro", "backups/jobs_20240101_120000.avro"]
    latest = {r["table_name"] for r in snapshots.latest_snapshots(listing).collect()}
    assert latest == {"hired_employees", "jobs"}


def test_strip_prefix(spark):
    df = spark.createDataFrame([("backups/jobs_1.avro",), ("jobs_2.avro",)], "name string")
    got = [r[0] for r in df.select(strip_prefix(F.col("name"), "backups/")).collect()]
    assert got == ["jobs_1.avro", "jobs_2.avro"]
