"""The stored tables kept current from the delivery stream and the request stream together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from talentgrid.session import run_folder
from talentgrid.sinks.live_tables import LiveTables
from talentgrid.sinks.tables import write_parquet
from talentgrid.sources.deliveries import as_one_shape
from talentgrid.sources.requests import VERDICT_COLUMNS
from talentgrid.streaming.deliveries import (
    delivery_months,
    delivery_stream,
    load_stream,
    staged_lines,
    start_delivery_load,
    streamed_verdicts,
)
from talentgrid.streaming.requests import request_stream, staged_log, start_request_log


def publish_arrivals(spark: SparkSession, out: str, tables: LiveTables) -> None:
    """Apply everything both streams have staged under ``out`` to the live tables (see ``sinks.live_tables``)."""
    tables.publish(staged_lines(spark, out), streamed_verdicts(spark, out), staged_log(spark, out),
                   delivery_months(spark, out))


def live_rows(tables: LiveTables) -> DataFrame:
    """The rows of all live tables in one shape, as of one version."""
    return reduce(DataFrame.unionByName, [as_one_shape(rows, t) for t, rows in tables.tables().items()])


# -- jobs over a folder of stored tables ---------------------------------------------------


def run_live_tables_from_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deliveries and requests into live tables that start with the stored rows, and return all rows."""
    root = run_folder(spark, "live_tables_from_streams")
    out = f"{root}/out"
    loads = start_delivery_load(delivery_stream(spark, folder), out, f"{root}/deliveries_checkpoint")
    requests = start_request_log(spark, request_stream(spark, folder), out, f"{root}/requests_checkpoint")
    loads.awaitTermination()
    requests.awaitTermination()
    tables = LiveTables(spark, f"{root}/live").start(folder)
    publish_arrivals(spark, out, tables)
    return live_rows(tables)


def run_stream_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries into the live tables and return the verdicts."""
    root = load_stream(spark, folder, "stream_csv_deliveries")
    publish_arrivals(spark, f"{root}/out", LiveTables(spark, f"{root}/live").start(folder))
    return write_parquet(spark, streamed_verdicts(spark, f"{root}/out"), f"{root}/delivery_verdicts")


def run_stream_insert_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the requests into a log and from it into the live tables, and return the verdicts."""
    root = run_folder(spark, "stream_insert_requests")
    out = f"{root}/out"
    start_request_log(spark, request_stream(spark, folder), out, f"{root}/checkpoint").awaitTermination()
    publish_arrivals(spark, out, LiveTables(spark, f"{root}/live").start(folder))
    return write_parquet(spark, staged_log(spark, out).select(*VERDICT_COLUMNS), f"{root}/request_verdicts")
