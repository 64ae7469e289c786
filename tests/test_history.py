"""Histories, merges and recovery, against arrivals replayed one by one in Python."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from talentgrid import registry
from talentgrid.operators.next_mark import next_marks
from talentgrid.plans import csv_ingest, history
from talentgrid.plans.requests import written_log
from talentgrid.sources.tables import read_table

HIRES = registry.columns("hired_employees")
LOG = "request_id bigint, received_at timestamp, table_name string, mode string, verdict string, rows {}"
ROW = "array<struct<id: bigint, department: string, job: string, name: string, datetime: string, department_id: bigint, job_id: bigint>>"


def day(n: float) -> dt.datetime:
    return dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def arrivals(load, log, table):
    """(time, deliveries before requests, source, mode, rows) of every delivery line and accepted request, in order."""
    cols = registry.columns(table)
    found = [(r["at"], 0, r["delivery_id"], r["line_no"], "append", [tuple(r[c] for c in cols)])
             for r in load.rows(table).withColumn("at", F.unix_micros("arrived_at")).collect()]
    accepted = log.where((F.col("verdict") == "accepted") & (F.col("table_name") == table))
    found += [(r["at"], 1, r["request_id"], 0, r["mode"], [tuple(e[c] for c in cols) for e in r["rows"]])
              for r in accepted.withColumn("at", F.unix_micros("received_at")).collect()]
    return sorted(found, key=lambda a: a[:4])


def replayed_history(load, log):
    periods = []
    for table in ("departments", "jobs"):
        events, now, open_since = arrivals(load, log, table), {}, {}
        for at in sorted({e[0] for e in events}):
            before = dict(now)
            for event in (e for e in events if e[0] == at):
                if event[4] == "replace":
                    now = {}
                now.update({i: label for i, label in event[5] if i is not None})
            for i in before.keys() | now.keys():
                if i in before and i in now and before[i] == now[i]:
                    continue
                if i in before:
                    periods.append((table, i, before[i], open_since[i], at))
                if i in now:
                    open_since[i] = at
        periods += [(table, i, label, open_since[i], None) for i, label in now.items()]
    return periods


def history_rows(df):
    return [tuple(r) for r in df.select("table_name", "id", "label", F.unix_micros("valid_from"),
                                        F.unix_micros("valid_to")).collect()]


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_dimension_history_equals_a_replay(spark, request, folder):
    folder = request.getfixturevalue(folder)
    load, log = csv_ingest.DeliveryLoad(read_table(spark, folder, "csv_deliveries")), written_log(spark, folder)
    found = history_rows(history.dimension_history(load, log))
    assert found and as_multiset(found) == as_multiset(replayed_history(load, log))


def test_replaces_and_returns_end_and_start_periods(spark):
    # made-up deliveries and requests
    lines = [(1, day(0), "1,a"), (1, day(0), "2,b"), (2, day(2), "1,a"), (3, day(5), "3,c"), (4, day(9), "1,")]
    deliveries = spark.createDataFrame(
        [(i, "in", "jobs.csv", at, n, line) for n, (i, at, line) in enumerate(lines)],
        "delivery_id bigint, bucket string, object_name string, arrived_at timestamp, line_no int, line string")

    def request(i, at, mode, *pairs):
        return i, at, "jobs", mode, "accepted", [(k, None, v, None, None, None, None) for k, v in pairs]

    log = spark.createDataFrame([request(1, day(3), "replace", (2, "b")), request(2, day(5), "replace"),
                                 request(3, day(5), "append", (2, "b")), request(4, day(7), "append", (2, "B"))],
                                LOG.format(ROW))
    load = csv_ingest.DeliveryLoad(deliveries)
    found = {(i, label, a and (a - day(0).timestamp() * 1e6) / 86.4e9, b and (b - day(0).timestamp() * 1e6) / 86.4e9)
             for _, i, label, a, b in history_rows(history.dimension_history(load, log))}
    # 3 arrives at the instant of a replace that follows it; 2 is brought back at that instant.
    assert found == {(1, "a", 0, 3), (1, None, 9, None), (2, "b", 0, 7), (2, "B", 7, None)}


def test_next_marks_equal_a_search(spark):
    points = [("a", t * 40_000_000_000) for t in range(0, 60, 3)] + [("b", 5)]
    marks = [("a", t * 40_000_000_000) for t in (0, 1, 6, 7, 31, 48)]
    frames = [spark.createDataFrame(rows, "k string, at bigint") for rows in (points, marks)]
    found = {(r["k"], r["at"]): r["m"] for r in next_marks(*frames, ["k"], "at", "m").collect()}
    assert all(found[k, t] == min((m for j, m in marks if j == k and m > t), default=None) for k, t in points)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_transfers_equal_a_walk_through_the_backups(spark, request, folder):
    folder = request.getfixturevalue(folder)
    listing, rows = read_table(spark, folder, "snapshot_objects"), read_table(spark, folder, "hire_snapshots")
    shown = {}
    for r in rows.collect():
        if r["id"] != -1 and r["department_id"] != -1:
            shown.setdefault(r["snapshot_name"], {}).setdefault(r["id"], set()).add(r["department_id"])
    last, moves = {}, []
    for backup in sorted(listing.collect(), key=lambda b: (b["time_created"], b["name"])):
        if re.fullmatch(r"backups/hired_employees_[0-9]{8}_[0-9]{6}\.avro", backup["name"]):
            for i, departments in shown.get(backup["name"], {}).items():
                if len(departments) == 1:
                    now = min(departments)
                    if i in last and last[i][0] != now:
                        moves.append((i, last[i][0], now, last[i][1], backup["name"]))
                    last[i] = (now, backup["name"])
    found = [tuple(r) for r in history.department_transfers(listing, rows).collect()]
    assert as_multiset(found) == as_multiset(moves)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_recovery_equals_a_replay_and_keeps_stored_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    before = read_table(spark, folder, "hired_employees").count()
    databases = len(spark.catalog.listDatabases())
    load, log = csv_ingest.DeliveryLoad(read_table(spark, folder, "csv_deliveries")), written_log(spark, folder)
    usable = [r for r in read_table(spark, folder, "snapshot_objects")
              .withColumn("at", F.unix_micros("time_created")).collect()
              if re.fullmatch(r"backups/hired_employees_[0-9]{8}_[0-9]{6}\.avro", r["name"])
              and r["at"] < history.UNUSABLE_SINCE.timestamp() * 1e6]
    chosen = max(usable, key=lambda r: (r["at"], r["name"]))
    rows = read_table(spark, folder, "hire_snapshots").where(F.col("snapshot_name") == chosen["name"]).select(*HIRES)
    table = [tuple(r) for r in rows.collect()]
    for event in arrivals(load, log, "hired_employees"):
        if event[0] > chosen["at"]:
            table = event[5] if event[4] == "replace" else table + event[5]
    found = history.run_recover_hired_employees(spark, folder)
    assert found.columns == HIRES and as_multiset(map(tuple, found.collect())) == as_multiset(table)
    assert read_table(spark, folder, "hired_employees").count() == before
    assert len(spark.catalog.listDatabases()) == databases


def test_recovery_without_a_usable_backup_raises(spark, small):
    listing = read_table(spark, small, "snapshot_objects")
    with pytest.raises(LookupError):
        history.recovered_hires(listing, None, None, None, dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc))


def test_merge_takes_the_last_row_of_an_id_and_repeats_safely(spark):
    # made-up employees
    def hire(i, name):
        return i, name, None, 1, None

    fields = "id bigint, name string, datetime string, department_id bigint, job_id bigint"
    stored = spark.createDataFrame([hire(1, "a"), hire(1, "a"), hire(2, "b"), hire(2, "c"), hire(None, "d"),
                                    hire(None, "d"), hire(None, None)], fields)
    delivered = spark.createDataFrame(
        [(*hire(*row), *place) for row, place in [
            ((2, "old"), (day(1), 9, 1)), ((2, None), (day(2), 1, 1)), ((3, "x"), (day(1), 1, 2)), ((3, "y"), (day(1), 1, 3)),
            ((None, "d"), (day(1), 1, 4)), ((None, "e"), (day(1), 1, 5)), ((None, "e"), (day(1), 1, 6)),
            ((None, None), (day(1), 1, 7))]],
        fields + ", arrived_at timestamp, delivery_id bigint, line_no int")
    merged = csv_ingest.merged_hires(stored, delivered)
    expected = as_multiset([hire(1, "a"), hire(1, "a"), hire(2, None), hire(3, "y"), hire(None, "d"), hire(None, "d"),
                            hire(None, None), hire(None, "e")])
    assert as_multiset(map(tuple, merged.collect())) == expected
    assert as_multiset(map(tuple, csv_ingest.merged_hires(merged, delivered).collect())) == expected
