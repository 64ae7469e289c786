"""JSON insert requests: fixture cases, a brute-force validator over real requests, ordered apply."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.plans import requests as plans
from talentgrid.sources.requests import parse_requests, row_problems
from talentgrid.sources.tables import read_table

SCHEMA = "request_id bigint, received_at timestamp, client string, body string"
T0 = dt.datetime(2021, 1, 1)


def body(table, values, mode="append"):
    return json.dumps({"table": table, "values": values, "mode": mode})


class Obj:
    """A JSON object as parsed: its key/value pairs in order, repeats included."""

    def __init__(self, pairs):
        self.pairs = pairs
        self.last = dict(pairs)
        self.keys = list(dict.fromkeys(k for k, _ in pairs))


def brute_force(text):
    """Verdict, error row and column of one request, checked one value at a time in Python."""
    try:
        env = json.loads(text, object_pairs_hook=Obj) if text is not None else None
    except ValueError:
        env = None
    if not isinstance(env, Obj):
        return ("envelope", None, None)
    table, values, mode = (env.last.get(k) for k in ("table", "values", "mode"))
    if not (isinstance(table, str) and table in registry.REGISTRY and isinstance(mode, str)
            and mode in registry.WRITE_MODES and isinstance(values, list)):
        return ("envelope", None, None)
    declared = dict(registry.REGISTRY[table])
    for pos, row in enumerate(values):
        if not isinstance(row, Obj) or set(row.keys) != set(declared):
            return ("structure", pos, None)
        for key in row.keys:
            v = row.last[key]
            if declared[key] == registry.INT:
                ok = type(v) is int and -(2 ** 63) <= v < 2 ** 63
            else:
                ok = type(v) is str
            if not ok:
                return ("type", pos, key)
    return ("write_failed" if mode == "fail" else "accepted", None, None)


FIXTURE_CASES = [
    ([{"id": 1, "job": "a"}, {"job": "b", "id": 2}], "accepted", None),
    ([{"id": 1, "job": "a"}, {"id": 1, "job": "a"}], "accepted", None),
    ([], "accepted", None),
    ([{"id": 1}], "structure", None),
    ([{"id": "x", "job": "a", "extra": 0}], "structure", None),
    ([{"ID": 1, "job": "a"}], "structure", None),
    ([{"id": "1", "job": "a"}], "type", "id"),
    ([{"id": 1.0, "job": "a"}], "type", "id"),
    ([{"id": None, "job": "a"}], "type", "id"),
    ([{"id": 1, "job": None}], "type", "job"),
    ([{"job": 5, "id": "x"}], "type", "job"),
    ([{"id": 1, "job": "a"}, {"id": 2, "job": 5}, {"id": 3}], "type", "job"),
    ([{"id": True, "job": "a"}], "type", "id"),
    ([3], "structure", None),
]


def test_fixture_cases(spark):
    rows = [(i, T0, "test", body("jobs", v)) for i, (v, _, _) in enumerate(FIXTURE_CASES)]
    got = {r["request_id"]: r for r in parse_requests(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (_, verdict, column) in enumerate(FIXTURE_CASES):
        assert (got[i]["verdict"], got[i]["error_column"]) == (verdict, column), FIXTURE_CASES[i]
    assert got[3]["message"] == "Data structure doesn't match the target table."
    assert got[6]["message"] == "Invalid data type for 'id'. Expected int."
    assert got[9]["message"] == "Invalid data type for 'job'. Expected str."


def test_envelopes_and_repeated_keys(spark):
    # made-up request bodies: broken JSON, wrong envelopes, a repeated key
    texts = [None, '{"table":"jobs","values":[{"id":1}', '[{"table":"jobs"}]',
             '{"table":"Jobs","values":[],"mode":"append"}', '{"table":"jobs","values":"[]","mode":"append"}',
             '{"table":"jobs","values":[],"mode":"append "}', '{"table":"jobs","values":[]}',
             '{"table":"jobs","values":[{"id":1,"job":"a","id":"x"}],"mode":"append"}',
             '{"table":"jobs","values":[{"id":99999999999999999999,"job":"a"}],"mode":"append"}',
             '{"table":"jobs","values":[{"id":1,"job":"\\u00e9"}],"mode":"fail"}']
    rows = [(i, T0, "test", t) for i, t in enumerate(texts)]
    got = [(r["verdict"], r["error_column"]) for r in
           parse_requests(spark, spark.createDataFrame(rows, SCHEMA)).orderBy("request_id").collect()]
    assert got == [("envelope", None)] * 7 + [("type", "id"), ("type", "id"), ("write_failed", None)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_verdicts_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    requests = read_table(spark, folder, "insert_requests")
    parsed = parse_requests(spark, requests).select("request_id", "body", "verdict", "error_row", "error_column")
    for r in parsed.collect():
        assert (r["verdict"], r["error_row"], r["error_column"]) == brute_force(r["body"]), r["body"]


def test_every_problem_is_listed(spark):
    rows = [(1, T0, "t", body("jobs", [{"id": "x", "job": 5, "extra": 1}, 7, {"id": 2, "job": "b"}]))]
    problems = row_problems(parse_requests(spark, spark.createDataFrame(rows, SCHEMA)))
    got = sorted((tuple(r)[1:] for r in problems.collect()), key=repr)
    expected = [(0, "structure", None), (0, "type", "id"), (0, "type", "job"), (1, "structure", None)]
    assert got == sorted(expected, key=repr)


def test_apply_order_with_late_replace(spark):
    stored = spark.createDataFrame([(1, "Design")], registry.spark_schema("departments"))
    reqs = [
        (1, T0, "t", body("departments", [{"id": 2, "department": "Finance"}])),
        (2, T0 + dt.timedelta(hours=2), "t", body("departments", [{"id": 3, "department": "Ops"}], "replace")),
        (4, T0 + dt.timedelta(hours=1), "t", body("departments", [{"id": 4, "department": "Late"}])),
        (3, T0 + dt.timedelta(hours=3), "t", body("departments", [{"id": 5, "department": "After"}])),
        (5, T0 + dt.timedelta(hours=4), "t", body("departments", [{"id": "bad", "department": "x"}])),
    ]
    log = parse_requests(spark, spark.createDataFrame(reqs, SCHEMA))
    after = plans.table_after_requests(stored, log, "departments")
    assert sorted(r["id"] for r in after.collect()) == [3, 5]
    no_replace = log.where(F.col("request_id") != 2)
    assert sorted(r["id"] for r in plans.table_after_requests(stored, no_replace, "departments").collect()) == [1, 2, 4, 5]


def test_empty_replace_empties_the_table(spark):
    stored = spark.createDataFrame([(1, "a")], registry.spark_schema("jobs"))
    log = parse_requests(spark, spark.createDataFrame([(1, T0, "t", body("jobs", [], "replace"))], SCHEMA))
    after = plans.table_after_requests(stored, log, "jobs")
    assert after.count() == 0 and after.columns == ["id", "job"]


def test_ingest_writes_tables_in_one_pass(spark, small, scratch):
    import uuid

    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    from talentgrid.sinks.tables import create_table

    for t in registry.table_names():
        create_table(spark, f"{db}.{t}", read_table(spark, small, t), f"{scratch}/{t}/initial")
    verdicts = plans.ingest_requests(spark, read_table(spark, small, "insert_requests"), db, scratch)
    expected = plans.run_hired_employees_after_requests(spark, small)
    got = spark.table(f"{db}.hired_employees")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert verdicts.count() == read_table(spark, small, "insert_requests").count()


def test_retried_requests(spark):
    same = body("jobs", [{"id": 1, "job": "a"}])
    rows = [(1, T0, "t", same), (2, T0 + dt.timedelta(1), "t", same), (3, T0 - dt.timedelta(1), "t", same),
            (4, T0, "t", None), (5, T0, "t", None), (6, T0, "t", body("jobs", []))]
    got = sorted(tuple(r) for r in plans.retried_requests(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 3), (2, 3)]


def test_retried_requests_match_reference_sql(spark, small):
    from compare import diff, duckdb_rows
    from talentgrid.plans import reference_sql

    df = plans.run_retried_requests(spark, small)
    cols, expected = duckdb_rows(small, reference_sql("retried_requests"))
    assert df.columns == cols and diff([tuple(r) for r in df.collect()], expected) == ""


def test_fail_mode_creates_an_absent_table_once(spark, scratch):
    import uuid

    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    reqs = [
        (1, T0, "t", body("jobs", [{"id": 1, "job": "a"}], "fail")),
        (2, T0 + dt.timedelta(hours=1), "t", body("jobs", [{"id": 2, "job": "b"}], "fail")),
        (3, T0 + dt.timedelta(hours=2), "t", body("jobs", [{"id": 3, "job": "c"}])),
        (4, T0, "t", body("departments", [{"id": 1, "department": "x"}])),
        (5, T0 + dt.timedelta(hours=1), "t", body("departments", [{"id": 2, "department": "y"}], "fail")),
    ]
    verdicts = plans.ingest_requests(spark, spark.createDataFrame(reqs, SCHEMA), db, scratch)
    got = {r["request_id"]: r["verdict"] for r in verdicts.collect()}
    assert got == {1: "accepted", 2: "write_failed", 3: "accepted", 4: "accepted", 5: "write_failed"}
    assert sorted(r["id"] for r in spark.table(f"{db}.jobs").collect()) == [1, 3]
    assert sorted(r["id"] for r in spark.table(f"{db}.departments").collect()) == [1]
    assert spark.table(f"{db}.hired_employees").count() == 0


def test_text_after_the_object_is_rejected(spark):
    # made-up request bodies that start with a valid object and go on
    good = body("departments", [{"id": 1, "department": "Sales"}])
    endings = [" garbage", good, "}", ",", "]", ',"end":1}', "  \n"]
    rows = [(i, T0, "c", good + ending) for i, ending in enumerate(endings)]
    found = parse_requests(spark, spark.createDataFrame(rows, SCHEMA)).orderBy("request_id").collect()
    assert [r["verdict"] for r in found] == ["envelope"] * 6 + ["accepted"]
