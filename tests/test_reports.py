"""Reports: a hand-built golden case, ordering, time-zone independence, and the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff
from talentgrid import registry
from talentgrid.plans import approximate, reports

DEPARTMENTS = [(1, "Design"), (2, "Finance"), (3, "Logistics"), (4, "Security")]
JOBS = [(1, "Analyst"), (2, "Planner"), (3, "Analyst")]
HIRES = [
    (1, "A", "2021-01-01T00:00:00Z", 1, 1),
    (2, "B", "2021-03-31T23:59:59Z", 1, 3),
    (3, "C", "2021-04-01T00:00:00Z", 1, 2),
    (4, "D", "2021-12-31T23:30:00-05:00", 1, None),
    (5, None, "2021-07-15T09:00:00Z", 2, 1),
    (6, "F", "2021-08-15T09:00:00Z", 2, 1),
    (7, "G", "2021-10-01T00:00:00Z", 2, 2),
    (None, "H", "2021-10-02T00:00:00Z", 2, 2),
    (9, "I", "2021-05-05T05:00:00Z", 3, 2),
    (9, "I", "2021-05-05T05:00:00Z", 3, 2),
    (11, "K", "2021-02-02T02:00:00Z", -1, 1),
    (12, "L", "2021-06-06T06:00:00Z", None, 1),
    (13, "M", "Null", 4, 1),
    (14, "N", None, 4, 1),
    (15, "O", "2022-01-01T00:00:00Z", 4, 1),
]


def frames(spark, hires=HIRES):
    return (
        spark.createDataFrame(hires, registry.spark_schema("hired_employees")),
        spark.createDataFrame(DEPARTMENTS, registry.spark_schema("departments")),
        spark.createDataFrame(JOBS, registry.spark_schema("jobs")),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hires_by_quarter_golden_in_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [tuple(r) for r in reports.hires_by_quarter(*frames(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [
        ("Design", "Analyst", 2, 0, 0, 0),
        ("Design", "Planner", 0, 1, 0, 0),
        ("Design", None, 0, 0, 0, 1),
        ("Finance", "Analyst", 0, 0, 2, 0),
        ("Finance", "Planner", 0, 0, 0, 2),
        ("Logistics", "Planner", 0, 2, 0, 0),
        (None, "Analyst", 1, 1, 0, 0),
    ]


def test_departments_above_mean_golden(spark):
    hires, departments, _ = frames(spark)
    assert [tuple(r) for r in reports.departments_above_mean(hires, departments).collect()] == [(1, "Design", 4)]
    compared = {r["id"]: r for r in reports.department_hires_vs_mean(hires, departments).collect()}
    assert {k: r["hired"] for k, r in compared.items()} == {1: 4, 2: 3, 3: 2}
    assert compared[1]["mean_hires"] == 3.0 and [k for k, r in compared.items() if r["above"]] == [1]


def test_sentinel_id_counts_after_restore(spark):
    restored = [(-1 if h[0] is None else h[0],) + h[1:] for h in HIRES]
    hires, departments, _ = frames(spark, restored)
    rows = [tuple(r) for r in reports.departments_above_mean(hires, departments).collect()]
    assert sorted(rows) == [(1, "Design", 4), (2, "Finance", 4)]


def test_unreadable_time_fails_the_report(spark):
    # made-up hire row with a time text the reports cannot read
    bad = HIRES + [(16, "P", "07/27/2021", 1, 1)]
    with pytest.raises(Exception, match="unreadable hire time"):
        reports.hires_by_quarter(*frames(spark, bad)).collect()


def test_report_is_ordered_by_names_nulls_last(spark, small):
    rows = reports.run_hires_by_quarter(spark, small).collect()
    keys = [(r["department"] is None, r["department"] or "", r["job"] is None, r["job"] or "") for r in rows]
    assert keys == sorted(keys)


def test_above_mean_is_ordered_by_hires(spark, small):
    hired = [r["hired"] for r in reports.run_departments_above_mean(spark, small).collect()]
    assert hired == sorted(hired, reverse=True)


def test_cells_sum_to_year_hires_with_unique_dimensions(spark):
    hires, departments, jobs = frames(spark)
    unique_jobs = jobs.where(F.col("id") != 3)
    no_dupes = hires.where(F.col("job_id").isNull() | (F.col("job_id") != 3))
    total = sum(sum(r[2:]) for r in reports.hires_by_quarter(no_dupes, departments, unique_jobs).collect())
    year_rows = reports.hire_times_parsed(no_dupes).where(F.col("year") == 2021).count()
    assert total == year_rows


REPORT_JOBS = [
    "hires_by_quarter", "departments_above_mean", "department_hires_vs_mean", "hires_by_year_quarter",
    "departments_above_mean_by_year", "hires_by_quarter_by_ids", "hire_times_parsed",
    "top_jobs_per_department", "monthly_hires_by_department", "quarter_over_quarter_change",
]


def test_json_rows_parse_back(spark, small):
    import json

    for r in reports.run_hires_by_quarter_json(spark, small).collect():
        obj = json.loads(r["json"])
        assert list(obj) == ["department", "job", "q1", "q2", "q3", "q4"]
        assert (obj["department"], obj["job"]) == (r["department"], r["job"])
        assert r["json"] == json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


STRICT_JOBS = [
    lambda h, d, j: reports.hires_by_quarter(h, d, j),
    lambda h, d, j: reports.departments_above_mean(h, d),
    lambda h, d, j: reports.department_hires_vs_mean(h, d),
    lambda h, d, j: reports.departments_above_mean_by_year(h, d),
    lambda h, d, j: reports.hires_by_year_quarter(h, d, j),
    lambda h, d, j: reports.hires_by_quarter_by_ids(h),
    lambda h, d, j: reports.top_jobs_per_department(h),
    lambda h, d, j: reports.monthly_hires_by_department(h),
    lambda h, d, j: reports.quarter_over_quarter_change(h),
    lambda h, d, j: approximate.approx_distinct_hires_by_department(h),
    lambda h, d, j: approximate.forecast_department_hires(h),
]


@pytest.mark.parametrize("job", range(len(STRICT_JOBS)))
def test_unreadable_time_fails_even_on_rows_with_null_keys(spark, job):
    # made-up hire rows: unreadable times on rows with a null department or job
    bad = HIRES + [(17, "Q", "2021-13-01", None, None), (18, "R", "31/12/2021", None, 1)]
    hires, departments, jobs = frames(spark, bad)
    with pytest.raises(Exception, match="unreadable hire time"):
        STRICT_JOBS[job](hires, departments, jobs).collect()


def test_dictionary_order_is_optional(spark):
    departments = spark.createDataFrame([(1, "beta"), (2, "Alpha"), (3, "alpha")], registry.spark_schema("departments"))
    jobs = spark.createDataFrame([(1, "x")], registry.spark_schema("jobs"))
    hires = spark.createDataFrame([(i, "n", "2021-05-01", i, 1) for i in (1, 2, 3)],
                                  registry.spark_schema("hired_employees"))
    binary = [r["department"] for r in reports.hires_by_quarter(hires, departments, jobs).collect()]
    assert binary == ["Alpha", "alpha", "beta"]
    folded = [r["department"] for r in reports.hires_by_quarter(hires, departments, jobs, collation="UNICODE").collect()]
    assert folded == ["alpha", "Alpha", "beta"]
