"""CSV deliveries: field rules, verdicts, routing, quarantine and the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff
from talentgrid.plans import csv_ingest

SCHEMA = "delivery_id bigint, bucket string, object_name string, arrived_at timestamp, line_no int, line string"
AT = dt.datetime(2021, 6, 14, 9, 0)


def delivery(delivery_id, object_name, lines, crlf=True):
    out = []
    for i, text in enumerate(lines, start=1):
        last = i == len(lines)
        out.append((delivery_id, "landing", object_name, AT, i, text if (last or not crlf) else text + "\r"))
    return out


GOOD_JOBS = ["1,a", "2,", "3,NA", "4,Null", "", "5", "7.0,d", '8,"e,""f"""', "-9,+x", "10,n/a", "11,#N/A"]


def load(spark, rows):
    return csv_ingest.DeliveryLoad(spark.createDataFrame(rows, SCHEMA))


def test_field_rules(spark):
    got = sorted(tuple(r) for r in load(spark, delivery(1, "landing/d1/jobs.csv", GOOD_JOBS))
                 .dimension_rows().select("id", "label").collect())
    assert got == [(-9, "+x"), (1, "a"), (2, None), (3, None), (4, "Null"), (5, None), (7, "d"),
                   (8, 'e,"f"'), (10, None), (11, None)]


@pytest.mark.parametrize("bad, reason", [("x,c", "bad_integer"), ("7.5,c", "bad_integer"),
                                         ("6,b,extra", "extra_field"), ("9223372036854775808,z", "bad_integer"),
                                         (" 9,z", "bad_integer"), ("6,b,", "extra_field")])
def test_one_bad_line_rejects_the_delivery(spark, bad, reason):
    rows = delivery(1, "landing/d1/jobs.csv", ["1,a", bad, "2,b"]) + delivery(2, "landing/d2/jobs.csv", ["3,c"])
    d = load(spark, rows)
    verdicts = {r["delivery_id"]: (r["status"], r["rows_loaded"]) for r in d.verdicts.collect()}
    assert verdicts == {1: ("rejected", 0), 2: ("loaded", 1)}
    assert [r["id"] for r in d.dimension_rows().collect()] == [3]
    assert [(r["line_no"], r["reason"]) for r in d.bad_lines().collect()] == [(2, reason)]


def test_routing_is_by_exact_base_name(spark):
    rows = (delivery(1, "landing/d1/jobs.csv", ["1,a"]) + delivery(2, "landing/d2/jobs.csv", ["2,b"])
            + delivery(3, "landing/d1/Jobs.csv", ["3,c"]) + delivery(4, "landing/d1/other.csv", ["x,y,z"])
            + delivery(5, "landing/d1/jobs.csv.bak", ["4,d"]) + delivery(6, "landing/d3/departments.csv", [""]))
    verdicts = {r["delivery_id"]: (r["table_name"], r["status"], r["rows_loaded"])
                for r in load(spark, rows).verdicts.collect()}
    assert verdicts == {1: ("jobs", "loaded", 1), 2: ("jobs", "loaded", 1), 3: (None, "ignored", 0),
                        4: (None, "ignored", 0), 5: (None, "ignored", 0), 6: ("departments", "loaded", 0)}


def test_hire_rows_pad_short_lines_and_keep_text(spark):
    # made-up hire lines: a short row, a quoted name with a comma, an unreadable time
    lines = ["1,Ann,2021-01-01T10:00:00Z,4,7", "2,\"Lee, Jr.\",Null", "3,,27-07-2021,-1,5000"]
    d = load(spark, delivery(7, "landing/x/hired_employees.csv", lines))
    got = sorted(tuple(r)[2:] for r in d.hire_rows().collect())
    assert got == [(1, "Ann", "2021-01-01T10:00:00Z", 4, 7), (2, "Lee, Jr.", "Null", None, None),
                   (3, None, "27-07-2021", -1, 5000)]


def test_rejected_delivery_writes_nothing(spark, scratch):
    rows = delivery(1, "landing/a/jobs.csv", ["1,a", "oops,b"]) + delivery(2, "landing/b/departments.csv", ["5,X"])
    verdicts = csv_ingest.ingest_deliveries(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert {r["delivery_id"]: r["status"] for r in verdicts.collect()} == {1: "rejected", 2: "loaded"}
    assert spark.read.parquet(f"{scratch}/jobs").count() == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/departments").collect()] == [(5, "X")]
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/csv_quarantine").collect()] == ["oops,b"]


def test_load_appends_to_catalog_tables(spark, scratch):
    import uuid

    from talentgrid.sinks.tables import create_table
    from talentgrid import registry

    db = f"c_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    create_table(spark, f"{db}.jobs", spark.createDataFrame([(1, "a")], registry.spark_schema("jobs")), f"{scratch}/jobs0")
    rows = delivery(1, "landing/a/jobs.csv", ["2,b", "3,c"]) + delivery(2, "landing/b/departments.csv", ["5,X"])
    csv_ingest.ingest_deliveries(spark, spark.createDataFrame(rows, SCHEMA), scratch, database=db)
    assert sorted(tuple(r) for r in spark.table(f"{db}.jobs").collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in spark.table(f"{db}.departments").collect()] == [(5, "X")]


def test_redelivered_objects_compare_content(spark):
    rows = (delivery(1, "landing/a/jobs.csv", ["1,a", "2,b"]) + delivery(2, "landing/a/jobs.csv", ["1,a", "2,b"])
            + delivery(3, "landing/b/jobs.csv", ["1,a"]) + delivery(4, "landing/b/jobs.csv", ["1,a", "2,b"])
            + delivery(5, "landing/c/jobs.csv", ["1,a"]))
    got = {r["object_name"]: (r["deliveries"], r["same_content"])
           for r in csv_ingest.redelivered_objects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"landing/a/jobs.csv": (2, True), "landing/b/jobs.csv": (2, False)}


JOBS = ["ingest_csv_deliveries", "csv_hire_rows", "csv_dimension_rows", "csv_bad_lines",
        "unparsable_hire_times", "hires_by_quarter_after_csv_loads", "redelivered_objects"]
