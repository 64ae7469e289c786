"""Backups, snapshot choice and restores."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from talentgrid import registry
from talentgrid.plans import reference_sql, snapshots
from talentgrid.sinks.avro import read_avro
from talentgrid.sinks.tables import replace_rows

LISTING = [
    ("backups/jobs_20210104_120000.avro", dt.datetime(2021, 1, 20)),
    ("backups/jobs_20210111_120000.avro", dt.datetime(2021, 1, 11)),
    ("backups/jobs_archive_20210201_120000.avro", dt.datetime(2021, 2, 1)),
    ("backups/departments_20210104_120000.avro", dt.datetime(2021, 1, 11)),
    ("backups/departments_20210111_120000.avro", dt.datetime(2021, 1, 11)),
    ("backups/Jobs_20220101_120000.avro", dt.datetime(2022, 1, 1)),
    ("backups/old/jobs_20220101_120000.avro", dt.datetime(2022, 1, 1)),
    ("backups/jobs_20220101_120000.avro.part", dt.datetime(2022, 1, 1)),
    ("backups/jobs.avro", dt.datetime(2022, 1, 1)),
]


def listing(spark):
    return spark.createDataFrame(LISTING, "name string, time_created timestamp")


def test_latest_snapshot_uses_creation_time_and_exact_names(spark):
    got = {r["table_name"]: r["snapshot_name"] for r in snapshots.latest_snapshots(listing(spark)).collect()}
    assert got == {
        "jobs": "backups/jobs_20210104_120000.avro",
        "departments": "backups/departments_20210111_120000.avro",
    }


def test_catalog_reads_names(spark):
    rows = {r["name"]: r for r in snapshots.snapshot_catalog(listing(spark)).collect()}
    assert rows["backups/jobs_archive_20210201_120000.avro"]["table_name"] == "jobs_archive"
    assert rows["backups/jobs_archive_20210201_120000.avro"]["registered"] is False
    assert rows["backups/jobs_20210104_120000.avro"]["stamp"] == dt.datetime(2021, 1, 4, 12, 0)
    for name in ("backups/Jobs_20220101_120000.avro", "backups/old/jobs_20220101_120000.avro",
                 "backups/jobs_20220101_120000.avro.part", "backups/jobs.avro"):
        assert rows[name]["table_name"] is None and rows[name]["registered"] is False


def _database(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    return db


def test_restore_without_snapshot_raises_and_keeps_table(spark, scratch):
    db = _database(spark, scratch)
    current = spark.createDataFrame([(1, "a")], registry.spark_schema("jobs"))
    replace_rows(spark, f"{db}.hired_employees", current.toDF("id", "name").select(
        "id", "name", F.lit("2021-01-01").alias("datetime"), F.lit(1).cast("bigint").alias("department_id"),
        F.lit(1).cast("bigint").alias("job_id")), scratch)
    rows = spark.createDataFrame([], "snapshot_name string, id bigint, name string, datetime string, "
                                     "department_id bigint, job_id bigint")
    with pytest.raises(LookupError):
        snapshots.restore_table(spark, "hired_employees", listing(spark), rows, f"{db}.hired_employees", scratch)
    assert spark.table(f"{db}.hired_employees").count() == 1


def test_failed_replace_keeps_old_rows(spark, scratch):
    db = _database(spark, scratch)
    good = spark.createDataFrame([(1, "Design"), (2, "Finance")], registry.spark_schema("departments"))
    replace_rows(spark, f"{db}.departments", good, scratch)
    broken = good.select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("write interrupted"))).otherwise(F.col("id")).cast("bigint").alias("id"),
        "department",
    )
    with pytest.raises(Exception):
        replace_rows(spark, f"{db}.departments", broken, scratch)
    assert sorted(tuple(r) for r in spark.table(f"{db}.departments").collect()) == [(1, "Design"), (2, "Finance")]


@pytest.mark.parametrize("nulls", ["sentinel", "preserve"])
def test_backup_then_restore_round_trips(spark, scratch, nulls):
    hires = spark.createDataFrame(
        [(1, "A", "2021-01-01", 1, 1), (None, None, None, None, None), (1, "A", "2021-01-01", 1, 1),
         (9_000_000_000, "Ünïcode, \"quoted\"", "Null", -1, 5000)],
        registry.spark_schema("hired_employees"),
    )
    result = snapshots.backup_table(spark, hires, "hired_employees", scratch, "20240101_120000", nulls)
    assert result.rows == 4
    assert (result.int_nulls_filled, result.text_nulls_filled) == ((3, 2) if nulls == "sentinel" else (0, 0))
    db = _database(spark, scratch)
    restored = snapshots.restore_from_backups(spark, "hired_employees", scratch, f"{db}.hired_employees")
    expected = snapshots.fill_sentinels(hires, "hired_employees") if nulls == "sentinel" else hires
    assert sorted(map(tuple, restored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_gaps_count_missed_weeks(spark):
    rows = [("backups/jobs_20210104_120000.avro", dt.datetime(2021, 1, 4)),
            ("backups/jobs_20210111_120000.avro", dt.datetime(2021, 1, 11)),
            ("backups/jobs_20210201_120000.avro", dt.datetime(2021, 2, 1)),
            ("backups/jobs_archive_20210301_120000.avro", dt.datetime(2021, 3, 1))]
    gaps = snapshots.snapshot_gaps(spark.createDataFrame(rows, "name string, time_created timestamp")).collect()
    assert [(r["previous_name"], r["name"], r["days"], r["missed"]) for r in gaps] == [
        ("backups/jobs_20210111_120000.avro", "backups/jobs_20210201_120000.avro", 21.0, 2)]


def test_empty_table_round_trips(spark, scratch):
    empty = spark.createDataFrame([], registry.spark_schema("departments"))
    result = snapshots.backup_table(spark, empty, "departments", scratch, "20240101_120000")
    assert (result.rows, result.int_nulls_filled, result.text_nulls_filled) == (0, 0, 0)
    db = _database(spark, scratch)
    restored = snapshots.restore_from_backups(spark, "departments", scratch, f"{db}.departments")
    assert restored.count() == 0 and restored.columns == ["id", "department"]


def test_backup_all_skips_unregistered(spark, scratch):
    tables = {
        "jobs": spark.createDataFrame([(1, None)], registry.spark_schema("jobs")),
        "payroll": spark.createDataFrame([(1,)], "x bigint"),
    }
    counts, skipped = snapshots.backup_all(spark, tables, scratch, dt.datetime(2024, 1, 1, 12, 0, 0))
    assert skipped == ["payroll"]
    assert [tuple(r) for r in counts.collect()] == [("jobs", 1, 0, 1)]
    written = read_avro(spark, f"{scratch}/backups/jobs_20240101_120000.avro").collect()
    assert [tuple(r) for r in written] == [(1, "Null")]


JOBS = ["snapshot_catalog", "latest_snapshots", "restore_hired_employees", "snapshot_row_counts",
        "snapshot_vs_current_diff", "departments_above_mean_after_restore", "backup_hired_employees",
        "backup_all_tables", "snapshot_gaps"]


@pytest.mark.parametrize("name", JOBS)
def test_snapshot_jobs_match_reference_sql(spark, small, name):
    df = getattr(snapshots, f"run_{name}")(spark, small)
    cols, expected = duckdb_rows(small, reference_sql(name))
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""


def test_restore_check_on_hand_made_snapshots(spark, scratch):
    # made-up listing: departments match over two manifest entries, jobs lack a row, hires have no snapshot
    listing = spark.createDataFrame(
        [("backups/departments_20240101_000000.avro", "b", dt.datetime(2024, 1, 1), 1),
         ("backups/departments_20230101_000000.avro", "b", dt.datetime(2023, 1, 1), 1),
         ("backups/jobs_20240101_000000.avro", "b", dt.datetime(2024, 1, 1), 1)],
        "name string, bucket string, time_created timestamp, size bigint")
    departments, jobs = (f"backups/{t}_20240101_000000.avro" for t in ("departments", "jobs"))
    manifest = spark.createDataFrame([(1, departments, "departments", 2), (2, departments, "departments", 1), (3, jobs, "jobs", 2)],
                                     "entry_id bigint, snapshot_name string, table_name string, rows bigint")
    rows = {"departments": spark.createDataFrame([(departments, i, "x") for i in (1, 1, 2)], "snapshot_name string, id bigint, department string"),
            "jobs": spark.createDataFrame([(jobs, 1, "x"), ("other", 2, "y")], "snapshot_name string, id bigint, job string"),
            "hired_employees": None}
    before = len(spark.catalog.listDatabases())
    found = {tuple(r) for r in snapshots.snapshot_restore_check(spark, listing, manifest, rows, f"{scratch}/drill").collect()}
    assert found == {("departments", departments, 3, 3, True), ("jobs", jobs, 2, 1, False), ("hired_employees", None, None, None, False)}
    assert len(spark.catalog.listDatabases()) == before
