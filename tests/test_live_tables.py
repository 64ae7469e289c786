"""Live tables against arrivals replayed in order: late input, stops, repeats and replaces."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from talentgrid import registry
from talentgrid.plans.csv_ingest import DeliveryLoad, ingest_deliveries
from talentgrid.sources.requests import parse_requests, request_log
from talentgrid.sources.tables import read_table
from talentgrid.streaming import live_tables as live
from test_history import arrivals

LINES = "delivery_id bigint, bucket string, object_name string, arrived_at timestamp, line_no int, line string, batch_id int"
REQUESTS = "request_id bigint, received_at timestamp, client string, body string, batch_id int"


def replayed(stored, load, log, table):
    rows = [tuple(r) for r in stored.collect()]
    for event in arrivals(load, log, table):
        rows = event[5] if event[4] == "replace" else rows + event[5]
    return rows


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_streams_leave_what_a_replay_leaves(spark, request, folder):
    folder = request.getfixturevalue(folder)
    load = DeliveryLoad(read_table(spark, folder, "csv_deliveries"))
    log = request_log(parse_requests(spark, read_table(spark, folder, "insert_requests")))
    found = live.run_live_tables_from_streams(spark, folder)
    for table in registry.table_names():
        expected = replayed(read_table(spark, folder, table), load, log, table)
        cols = ["id", "label", "datetime", "department_id", "job_id"][:len(registry.columns(table))]
        rows = found.where(F.col("table_name") == table).select(*cols).collect()
        assert as_multiset(map(tuple, rows)) == as_multiset(expected), table
