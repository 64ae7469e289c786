"""Backups as changes and objects delivered again, against plain Python over small made-up and given tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from compare import as_multiset
from talentgrid.plans import csv_ingest, incremental, resends
from talentgrid.sources.tables import read_table

LINES = "delivery_id bigint, bucket string, object_name string, arrived_at timestamp, line_no int, line string"
KEPT = {"departments": "department_snapshots", "jobs": "job_snapshots", "hired_employees": "hire_snapshots"}


def day(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def backups(spark, rows, names):
    """Made-up backups of departments: rows per backup, and their listing in order."""
    listing = spark.createDataFrame([(n, day(i)) for i, n in enumerate(names)], "name string, time_created timestamp")
    held = spark.createDataFrame(rows, "snapshot_name string, id bigint, department string")
    return listing, {"departments": held}


def test_changes_count_copies_and_gaps(spark, scratch):
    a, b, c, d = (f"backups/departments_2021010{i}_000000.avro" for i in (4, 3, 2, 1))  # created in another order than named
    listing, held = backups(spark, [(a, 1, "x"), (a, 1, "x"), (a, None, None), (b, 1, "x"), (b, None, None), (d, 1, "x"), ("other", 9, "z")],
                            [a, b, c, d, "notes.txt"])
    changes = incremental.compact_backups(spark, listing, held, scratch + "/run")
    assert as_multiset(changes.select("snapshot_name", "id", "label", "copies_change").collect()) == Counter([
        (a, 1, "x", 2), (a, None, None, 1), (b, 1, "x", -1), (c, 1, "x", -1), (c, None, None, -1), (d, 1, "x", 1)])
    assert spark.read.parquet(scratch + "/run/replaceable").count() == 4


def test_every_backup_is_rebuilt(spark, small, odd):
    for folder in (small, odd):
        order = incremental.backup_order(read_table(spark, folder, "snapshot_objects"))
        rows = incremental.backup_rows({t: read_table(spark, folder, name) for t, name in KEPT.items()})
        changes = incremental.backup_changes(order, rows)
        names = {(r.table_name, r.snapshot_name): r.place for r in order.collect()}
        held = {name: Counter() for name in names}
        for r in rows.collect():
            if (r.table_name, r.snapshot_name) in held:
                held[r.table_name, r.snapshot_name][tuple(r[c] for c in incremental.ROW)] += 1
        expected, before = Counter(), {}
        for table, name in sorted(names, key=lambda n: (n[0], names[n])):
            now, old = held[table, name], before.get(table, Counter())
            expected.update((table, name, *row, now[row] - old[row]) for row in now.keys() | old.keys() if now[row] != old[row])
            before[table] = now
        assert as_multiset(changes.select("table_name", "snapshot_name", *incremental.ROW, "copies_change").collect()) == expected
        assert incremental.rebuild_report(order, rows, changes).where("differing > 0").count() == 0


def test_a_wrong_change_keeps_all_originals(spark, scratch, monkeypatch):
    name = "backups/departments_20210101_000000.avro"
    listing, held = backups(spark, [(name, 1, "x"), (name, 2, "y")], [name])
    right = incremental.backup_changes
    monkeypatch.setattr(incremental, "backup_changes", lambda order, rows: right(order, rows).where("id = 1"))
    incremental.compact_backups(spark, listing, held, scratch + "/run")
    assert spark.read.parquet(scratch + "/run/rebuilds").first().differing == 1
    assert spark.read.parquet(scratch + "/run/replaceable").count() == 0


def deliveries(spark, *given):
    """Made-up deliveries: (id, object, day, lines)."""
    return spark.createDataFrame([(i, "b", name, day(at), n + 1, line) for i, name, at, lines in given for n, line in enumerate(lines)], LINES)


def test_resent_objects_count_once_in_any_order(spark, scratch):
    first = (1, "a/jobs.csv", 0, ["1,Cook", "1,Cook"])
    corrected = (2, "a/jobs.csv", 2, ["1,Chef"])
    rejected = (3, "a/jobs.csv", 3, ["one,Chef"])
    emptied = (5, "b/jobs.csv", 1, [""])
    held = (4, "b/jobs.csv", 0, ["7,Nurse"])
    expected = Counter([("a/jobs.csv", 2, 1, "jobs", 1, "Chef", None, None, None)])
    for run, batches in enumerate([[[first, corrected, rejected, emptied, held]], [[corrected, emptied], [first, held], [rejected, corrected]]]):
        before = None
        for step, batch in enumerate(batches):
            root = f"{scratch}/{run}_{step}"
            rows = resends.load_resent(spark, deliveries(spark, *batch), root, before)
            before = root
        assert as_multiset(rows.select(*resends.COLUMNS).collect()) == expected
        assert [r.reason for r in spark.read.parquet(f"{before}/csv_quarantine").collect()] == ["bad_integer"]
    own = spark.createDataFrame([(1, "Cook")], "id bigint, job string")  # stored before any delivery
    assert as_multiset(resends.table_with_deliveries(own, rows, "jobs").collect()) == Counter([(1, "Cook"), (1, "Chef")])


def test_given_resent_deliveries(spark, small):
    given = read_table(spark, small, "resent_deliveries")
    load = csv_ingest.DeliveryLoad(given)
    arrived = {r.delivery_id: r.arrived_at for r in given.select("delivery_id", "arrived_at").distinct().collect()}
    newest = {}
    for v in load.verdicts.where("status = 'loaded'").collect():
        newest[v.object_name] = max(newest.get(v.object_name, (arrived[v.delivery_id], v.delivery_id)), (arrived[v.delivery_id], v.delivery_id))
    counting = {delivery for _, delivery in newest.values()}
    expected = {(r.delivery_id, r.line_no) for r in load.loaded.select("delivery_id", "line_no").collect() if r.delivery_id in counting}
    rows = resends.run_load_resent_deliveries(spark, small)
    assert {(r.delivery_id, r.line_no) for r in rows.collect()} == expected and rows.count() == len(expected) > 0
