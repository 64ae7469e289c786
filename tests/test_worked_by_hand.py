"""Reports and checks over a tiny made-up warehouse, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import as_multiset
from talentgrid import registry
from talentgrid.plans import quality, reports, snapshots

ANN = (1, "Ann", "2021-02-10T08:00:00Z", 1, 10)
BO = (2, "Bo", "2021-03-31T23:59:59-05:00", 1, 11)
# Made up: a repeated row, an id with two rows, an orphan department and job, nulls, and a missing time.
TABLES = {
    "hired_employees": [ANN, ANN, BO, (2, "Bo", "2021-04-01", 1, 11), (3, None, "2021-12-31 10:00:00", 2, 10),
                        (None, "Nil", "2020-12-01", 1, 10), (4, "Cy", "Null", 9, None), (5, "Di", None, None, 99),
                        (6, "Ed", "2021-01-05", 9, 11)],
    "departments": [(1, "Ops"), (2, "Ops"), (2, "Legal"), (3, None), (None, "Ghost")],
    "jobs": [(10, "Clerk"), (10, "Clerk"), (11, "Cook")],
}
EXPECTED = {
    quality.run_orphan_hire_keys: [("department", 9, 2), ("job", 99, 1)],
    quality.run_duplicate_dimension_ids: [("departments", 2, 2, 2), ("jobs", 10, 2, 1)],
    quality.run_duplicate_hire_rows: [(*ANN, 2)],
    quality.run_hire_id_conflicts: [(2, 2, 2)],
    quality.run_shared_labels: [("departments", "Ops", 2)],
    quality.run_registered_table_counts: [("departments", 5, 3, 1), ("jobs", 3, 2, 0), ("hired_employees", 9, 6, 1)],
    quality.run_dedupe_hired_employees: TABLES["hired_employees"][1:],
    quality.run_column_null_profile: [
        ("departments", "id", 5, 1, 0), ("departments", "department", 5, 1, 0), ("jobs", "id", 3, 0, 0),
        ("jobs", "job", 3, 0, 0), ("hired_employees", "id", 9, 1, 0), ("hired_employees", "name", 9, 1, 0),
        ("hired_employees", "datetime", 9, 1, 1), ("hired_employees", "department_id", 9, 1, 0),
        ("hired_employees", "job_id", 9, 1, 0)],
    reports.run_hires_by_year_quarter: [
        (2020, "Ops", "Clerk", 0, 0, 0, 2), (2021, "Ops", "Clerk", 4, 0, 0, 2), (2021, "Ops", "Cook", 1, 1, 0, 0),
        (2021, "Legal", "Clerk", 0, 0, 0, 2), (2021, None, "Cook", 1, 0, 0, 0)],
    reports.run_departments_above_mean_by_year: [(2021, 1, "Ops", 4)],
    reports.run_top_jobs_per_department: [(1, 1, 10, 2), (1, 2, 11, 2), (2, 1, 10, 1), (9, 1, 11, 1)],
    reports.run_monthly_hires_by_department: [
        (1, 2020, 12, 1, 1), (1, 2021, 2, 2, 2), (1, 2021, 3, 1, 3), (1, 2021, 4, 1, 4), (2, 2021, 12, 1, 1),
        (9, 2021, 1, 1, 1)],
    reports.run_quarter_over_quarter_change: [
        (1, 2020, 4, 1, 0, 1), (1, 2021, 1, 3, 1, 2), (1, 2021, 2, 1, 3, -2), (2, 2021, 4, 1, 0, 1), (9, 2021, 1, 1, 0, 1)],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, registry.spark_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda j: j.__name__)
def test_rows(spark, warehouse, job):
    assert as_multiset(map(tuple, job(spark, warehouse).collect())) == as_multiset(EXPECTED[job])


def test_backup_counts_and_differences(spark):
    old, new = (f"backups/hired_employees_2021010{d}_000000.avro" for d in (1, 8))
    listing = spark.createDataFrame([(old, dt.datetime(2021, 1, 1)), (new, dt.datetime(2021, 1, 8))],
                                    "name string, time_created timestamp")
    nobody = (-1, "Null", "Null", -1, -1)
    rows = spark.createDataFrame([(old, *ANN), (new, *ANN), (new, *ANN), (new, *nobody)],
                                 ["snapshot_name", *registry.columns("hired_employees")])
    counts = snapshots.snapshot_row_counts(listing, rows).select("snapshot_name", "rows", "distinct_ids")
    assert as_multiset(map(tuple, counts.collect())) == as_multiset([(old, 1, 1), (new, 3, 1)])
    current = spark.createDataFrame([ANN, (None,) * 5, BO], registry.spark_schema("hired_employees"))
    changed = snapshots.snapshot_vs_current_diff(listing, rows, current)
    assert as_multiset(map(tuple, changed.collect())) == as_multiset([(*ANN, 2, 1), (*BO, 0, 1)])
