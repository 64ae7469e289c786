"""Names at the time of hire, against a search through all periods of each hire's ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import as_multiset
from talentgrid.operators.next_mark import DAY, next_marks
from talentgrid.plans.names_at_hire import hires_with_names_at_hire, run_hires_with_names_at_hire
from talentgrid.sources.tables import read_table

HIRE = "id bigint, name string, datetime string, department_id bigint, job_id bigint"
PERIOD = "table_name string, id bigint, label string, valid_from timestamp, valid_to timestamp"
UTC = dt.timezone.utc


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 3, day, hour, tzinfo=UTC)


# Made-up names: department 1 is renamed on the 5th, gone from the 9th to the 12th, and nameless from the 20th.
PERIODS = [
    ("departments", 1, "Sales", at(1), at(5, 12)), ("departments", 1, "Trade", at(5, 12), at(9)),
    ("departments", 1, "Sales", at(12), at(20)), ("departments", 1, None, at(20), None),
    ("departments", 2, "Legal", at(3), None), ("jobs", 1, "Cook", at(2), at(4)), ("jobs", 1, "Chef", at(4), None),
]


def name_then(table, key, text):
    if key is None or text in (None, "Null"):
        return None
    time = dt.datetime.fromisoformat(text[:19]).replace(tzinfo=UTC)
    return next((label for t, i, label, since, until in PERIODS if t == table and i == key and since <= time and (until is None or time < until)), None)


def test_names_follow_the_hire_time(spark):
    times = [f"2021-03-{day:02d}{clock}" for day in range(1, 23) for clock in ("", "T12:00:00Z", "T11:59:59+05:00")]
    hires = [(n, "A", text, department, job) for n, text in enumerate([*times, "Null", None, "2020-01-01"])
             for department, job in ((1, 1), (2, None), (None, 1), (3, 3))]
    hires += hires[:8]  # repeated rows stay
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        named = hires_with_names_at_hire(spark.createDataFrame(hires, HIRE), spark.createDataFrame(PERIODS, PERIOD))
        assert as_multiset(named.collect()) == Counter(
            (*h, name_then("departments", h[3], h[2]), name_then("jobs", h[4], h[2])) for h in hires)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_unreadable_time_fails(spark):
    hires = spark.createDataFrame([(1, "A", "soon", None, None)], HIRE)
    with pytest.raises(Exception, match="unreadable hire time"):
        hires_with_names_at_hire(hires, spark.createDataFrame(PERIODS, PERIOD)).collect()


def test_no_hires_and_no_periods(spark):
    none, never = spark.createDataFrame([], HIRE), spark.createDataFrame([], PERIOD)
    assert hires_with_names_at_hire(none, never).columns == ["id", "name", "datetime", "department_id", "job_id", "department", "job"]
    assert hires_with_names_at_hire(none, never).count() == 0
    one = spark.createDataFrame([(1, "A", "2021-03-01", 1, 1)], HIRE)
    assert as_multiset(hires_with_names_at_hire(one, never).collect()) == Counter([(1, "A", "2021-03-01", 1, 1, None, None)])


def test_hire_times_are_read_from_text_once(spark, small):
    named = run_hires_with_names_at_hire(spark, small)
    assert not any("hired_employees.parquet" in path for path in named.inputFiles())
    assert named.count() == read_table(spark, small, "hired_employees").count()


def test_names_of_one_key_are_not_looked_up_again_for_the_other(spark):
    named = hires_with_names_at_hire(spark.createDataFrame([(1, "A", "2021-03-01", 1, 1)], HIRE), spark.createDataFrame(PERIODS, PERIOD))
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 6  # for each key: days to later days, hires' times to periods, names to hires


def test_next_marks_gather_points_once_and_leave_out_nulls(spark):
    points = [(k, at) for k in (1, 2, None) for at in (0, 5, 5, DAY + 1, 3 * DAY, None)]
    marks = [(1, 5), (1, 2 * DAY), (1, None), (2, DAY), (None, 7), (3, 1)]
    shape = "id bigint, at bigint"
    found = next_marks(spark.createDataFrame(points, shape), spark.createDataFrame(marks, shape), ["id"], "at", "next")
    expected = {(k, at): min((m for i, m in marks if i == k and m is not None and m > at), default=None)
                for k, at in points + marks if k is not None and at is not None}
    assert as_multiset(found.collect()) == Counter((*point, mark) for point, mark in expected.items())
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
