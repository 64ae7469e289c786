"""Insert requests as a stream.

Every micro-batch validates its requests (each on its own, so no state is
needed for that) and writes them to the request log, in a folder named after
its batch id: a replayed micro-batch overwrites its own folder, so a request
is logged, and therefore applied, exactly once. Table contents are a
function of the log (see ``talentgrid.plans.requests``), which makes late
requests harmless: the final contents equal those of applying every accepted
request in (received_at, request_id) order. ``streaming.live_tables`` brings
the tables up to date from the log whenever the caller chooses (at the end of
a bounded run, or on a schedule).

The ten-minute outcome counts use Spark's own stateful aggregation: the
state lives in the checkpoint, each micro-batch emits the windows it changed,
and the newest emitted value of a window is its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.plans.requests import REQUEST_WINDOW, table_after_requests
from talentgrid.sinks.live_tables import month
from talentgrid.sources.requests import VERDICT_COLUMNS, parse_requests, request_log
from talentgrid.sources.tables import path_exists, read_table, stream_table


def request_stream(spark: SparkSession, folder: str, table: str = "insert_requests",
                   files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a request table's Parquet files, oldest files first."""
    return stream_table(spark, folder, table, files_per_batch)


def start_request_log(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True):
    """Validate streamed requests and log them, one folder per micro-batch, by month of receipt."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = request_log(parse_requests(batch.sparkSession, batch)).withColumn("arrived_in", month(F.col("received_at")))
        log.write.mode("overwrite").partitionBy("arrived_in").parquet(f"{out}/request_log/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def staged_log(spark: SparkSession, out: str) -> DataFrame:
    """The request log, with the ``batch_id`` that brought each request; empty before any micro-batch."""
    path = f"{out}/request_log"
    none = spark.createDataFrame([], "request_id bigint, received_at timestamp, client string, body string")
    empty = request_log(parse_requests(spark, none)).select("*", F.lit("").alias("arrived_in"), F.lit(0).alias("batch_id"))
    return spark.read.schema(empty.schema).parquet(path) if path_exists(spark, path) else empty


def logged_requests(spark: SparkSession, out: str) -> DataFrame:
    return staged_log(spark, out).drop("arrived_in", "batch_id")


def streamed_verdicts(spark: SparkSession, out: str) -> DataFrame:
    return logged_requests(spark, out).select(*VERDICT_COLUMNS)


def tables_after_stream(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Each registered table as the logged requests leave it."""
    log = logged_requests(spark, out)
    return {t: table_after_requests(read_table(spark, folder, t), log, t) for t in registry.table_names()}


def start_outcome_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                         width: str = REQUEST_WINDOW, available_now: bool = True):
    """Stateful per-window outcome counts; each micro-batch writes the windows it updated."""
    parsed = parse_requests(spark, stream)
    accepted = F.col("verdict") == "accepted"
    counts = parsed.groupBy(F.window("received_at", width).alias("w")).agg(
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.sum(F.when(accepted, F.col("n_rows")).otherwise(F.lit(0))).alias("rows_written"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), "accepted", "rejected",
            F.col("rows_written").cast("bigint").alias("rows_written"),
        ).write.mode("overwrite").parquet(f"{out}/window_updates/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The newest emitted counts of every window."""
    updates = spark.read.parquet(f"{out}/window_updates")
    newest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    ranked = updates.withColumn("_r", F.row_number().over(newest))
    return ranked.where(F.col("_r") == 1).select("window_start", "accepted", "rejected", "rows_written")


# -- jobs over a folder of stored tables ---------------------------------------------------


def run_request_outcomes_by_window(spark: SparkSession, folder: str) -> DataFrame:
    from talentgrid.session import run_folder

    root = run_folder(spark, "request_outcomes_by_window")
    query = start_outcome_counts(spark, request_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return current_outcomes(spark, f"{root}/out")
