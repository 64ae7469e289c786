"""Applying JSON insert requests to the registered tables.

Requests are validated independently (see ``talentgrid.sources.requests``)
and accepted ones are applied in (received_at, request_id) order: an append
adds the request's rows, a replace empties the table first. The content a
table ends with therefore depends only on its last accepted replace: the
stored rows survive only if there is none, and every accepted request from
that replace on contributes its rows. That turns an ordered replay into one
write per table, with no loop over requests and no window over all of them;
the one value that reaches the driver is that last replace's key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.session import run_folder
from talentgrid.sinks.live_tables import LiveTables
from talentgrid.sinks.tables import append_rows, create_table, replace_rows, write_parquet
from talentgrid.functions.json_rows import ACCEPTED_MESSAGE
from talentgrid.sources.requests import (
    VERDICT_COLUMNS,
    accepted_rows,
    arrival_key,
    parse_requests,
    request_log,
    row_problems,
    rows_to_write,
)
from talentgrid.sources.tables import read_table

REQUEST_WINDOW = "10 minutes"


def table_after_requests(stored: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """A table's content after applying every accepted request in arrival order."""
    rows, replaced = rows_to_write(log, table)
    added = rows.select(*registry.columns(table))
    return added if replaced else stored.select(*registry.columns(table)).unionByName(added)


def settle_absent_tables(log: DataFrame, absent: list[str]) -> DataFrame:
    """Accept a valid ``fail`` request that creates a table which does not exist yet.

    For each absent table, the first valid request in arrival order creates
    it; when that request asks for ``fail``, it is accepted. Later ``fail``
    requests find the table and keep their ``write_failed`` verdict. The first
    request per table is one row per table, so it is broadcast.
    """
    if not absent:
        return log
    valid = log.where(F.col("verdict").isin("accepted", "write_failed") & F.col("table_name").isin(*absent))
    first = valid.groupBy("table_name").agg(F.min(arrival_key()).alias("_first"))
    marked = log.join(F.broadcast(first), "table_name", "left")
    creates = (F.col("mode") == "fail") & (F.col("verdict") == "write_failed") & (arrival_key() == F.col("_first"))
    return marked.select(
        *[
            F.when(creates, F.lit("accepted")).otherwise(F.col("verdict")).alias("verdict") if c == "verdict"
            else F.when(creates, F.lit(ACCEPTED_MESSAGE)).otherwise(F.col("message")).alias("message") if c == "message"
            else F.col(c)
            for c in log.columns
        ]
    )


def apply_log(spark: SparkSession, log: DataFrame, database: str, root: str) -> None:
    """Write the accepted rows of a request log to the catalog tables of ``database``, once.

    One write per table: an append when the log holds no accepted replace for
    it, otherwise a staged replace with the rows from the last replace on (the
    old rows stay until the new ones are written). A missing table is created.
    For a log that grows and is applied again and again, see ``sinks.live_tables``.
    """
    for table in registry.table_names():
        rows, emptied = rows_to_write(log, table)
        rows = rows.select(*registry.columns(table))
        name = f"{database}.{table}"
        if emptied:
            replace_rows(spark, name, rows, root)
        elif spark.catalog.tableExists(name):
            append_rows(spark, name, rows)
        else:
            create_table(spark, name, rows, f"{root}/{table}/initial")


def ingest_requests(spark: SparkSession, requests: DataFrame, database: str, root: str) -> DataFrame:
    """Validate requests, write accepted rows to the catalog tables of ``database``, return verdicts.

    The requests are parsed once into a request log under ``root``; the
    verdict table and the table writes (see :func:`apply_log`) read from it.
    A rejected request writes nothing. A ``fail`` request is accepted only
    when it creates a table that does not exist yet.
    """
    log_path = f"{root}/request_log"
    absent = [t for t in registry.table_names() if not spark.catalog.tableExists(f"{database}.{t}")]
    log = settle_absent_tables(request_log(parse_requests(spark, requests)), absent)
    log.write.mode("errorifexists").parquet(log_path)
    log = spark.read.parquet(log_path)
    target = f"{root}/request_verdicts"
    log.select(*VERDICT_COLUMNS).write.mode("errorifexists").parquet(target)
    apply_log(spark, log, database, root)
    return spark.read.parquet(target)


def request_outcomes_by_window(parsed: DataFrame, width: str = REQUEST_WINDOW) -> DataFrame:
    """Accepted and rejected requests per window of receipt, with the rows accepted ones carry."""
    accepted = F.col("verdict") == "accepted"
    out = parsed.groupBy(F.window("received_at", width).alias("w")).agg(
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.coalesce(F.sum(F.when(accepted, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_written"),
    )
    return out.select(F.col("w.start").alias("window_start"), "accepted", "rejected", "rows_written")


def retried_requests(requests: DataFrame) -> DataFrame:
    """Requests whose body repeats an earlier request's body exactly, with the first such request.

    Bodies are told apart by their SHA-256, so only digests are shuffled.
    """
    digests = requests.where(F.col("body").isNotNull()).select("request_id", "received_at", F.sha2("body", 256).alias("_body"))
    first = digests.groupBy("_body").agg(
        F.min_by("request_id", F.struct("received_at", "request_id")).alias("first_request_id"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2)
    repeats = digests.join(first, "_body").where(F.col("request_id") != F.col("first_request_id"))
    return repeats.select("request_id", "first_request_id")


# -- jobs over a folder of stored tables ---------------------------------------------------


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_requests(spark, read_table(spark, folder, "insert_requests"))


def written_log(spark: SparkSession, folder: str) -> DataFrame:
    """The validated request log, written once to this run's folder and read back.

    Validation is the expensive step, and a job reads the log more than once
    (the last-replace lookup, then the rows). A written log is validated once,
    cuts the lineage, and survives the loss of an executor.
    """
    path = f"{run_folder(spark, 'request_log')}/request_log"
    request_log(_parsed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def run_ingest_insert_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the folder's requests to live tables that start with its stored rows, and return the verdicts."""
    root = run_folder(spark, "ingest_insert_requests")
    log = written_log(spark, folder)
    LiveTables(spark, f"{root}/live").start(folder).publish(log=log.withColumn("batch_id", F.lit(0)))
    return write_parquet(spark, log.select(*VERDICT_COLUMNS), f"{root}/request_verdicts")


def run_insert_request_errors(spark: SparkSession, folder: str) -> DataFrame:
    return row_problems(_parsed(spark, folder))


def run_request_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = accepted_rows(written_log(spark, folder), "hired_employees")
    return rows.select("request_id", "row_pos", *registry.columns("hired_employees"))


def run_hired_employees_after_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table_after_requests(read_table(spark, folder, "hired_employees"), written_log(spark, folder),
                                "hired_employees")


def run_dimensions_after_requests(spark: SparkSession, folder: str) -> DataFrame:
    log = written_log(spark, folder)
    frames = []
    for table in ("departments", "jobs"):
        after = table_after_requests(read_table(spark, folder, table), log, table)
        frames.append(after.select(F.lit(table).alias("table_name"), "id",
                                   F.col(registry.label_column(table)).alias("label")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_retried_requests(spark: SparkSession, folder: str) -> DataFrame:
    return retried_requests(read_table(spark, folder, "insert_requests"))


def run_request_outcomes_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return request_outcomes_by_window(_parsed(spark, folder))


def request_outcomes_by_client(parsed: DataFrame) -> DataFrame:
    """Requests, verdict counts and rows written per calling client."""
    accepted = F.col("verdict") == "accepted"
    return parsed.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("verdict") == "envelope").alias("envelope"),
        F.count_if(F.col("verdict") == "structure").alias("structure"),
        F.count_if(F.col("verdict") == "type").alias("type"),
        F.count_if(F.col("verdict") == "write_failed").alias("write_failed"),
        F.coalesce(F.sum(F.when(accepted, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_written"),
    )


def run_request_outcomes_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return request_outcomes_by_client(_parsed(spark, folder))
