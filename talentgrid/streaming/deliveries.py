"""CSV deliveries as a stream.

Each micro-batch parses its lines and writes, into folders named after its
batch id, (a) the parsed lines, by month of arrival, and (b) per-delivery
partial counts with the months in which the delivery has lines. A replayed
micro-batch overwrites exactly its own folders, so nothing is written twice,
and the stream's checkpoint lets a stopped query resume where it left off.

The verdict of a delivery is the sum of its partial counts over all batches,
so a delivery whose lines arrive in several micro-batches is judged on all of
them, however late the last line comes. Loaded rows are the staged lines of
deliveries whose verdict is 'loaded': each line is stored once, so each
delivery is loaded at most once.

The hourly line counts keep per-batch partials of (hour, base name,
delivery) too, so the number of distinct deliveries per hour stays exact
across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.csv_fields import base_name
from talentgrid.session import run_folder
from talentgrid.sinks.live_tables import month
from talentgrid.sources.deliveries import MAX_COLUMNS, parse_lines, typed_rows
from talentgrid.sources.tables import path_exists, stream_table


def delivery_stream(spark: SparkSession, folder: str, table: str = "csv_deliveries",
                    files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a delivery table's Parquet files, oldest files first."""
    return stream_table(spark, folder, table, files_per_batch)


def delivery_stream_from(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a folder where delivery files land."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# What later steps read from the staged lines (verdicts and typed rows); the
# raw line text is not kept.
STAGED_COLUMNS = (["delivery_id", "object_name", "arrived_at", "line_no", "table_name", "blank"]
                  + [f"f{i + 1}" for i in range(MAX_COLUMNS)] + ["bad"])


def stage_batch(lines: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's parsed lines and per-delivery partial counts (replay-safe).

    The lines are parsed once, written, and read back for the partial counts;
    the written lines are returned.
    """
    path = f"{out}/lines/batch_id={batch_id}"
    staged = lines.select(*STAGED_COLUMNS, month(F.col("arrived_at")).alias("arrived_in"))
    staged.write.mode("overwrite").partitionBy("arrived_in").parquet(path)
    lines = lines.sparkSession.read.schema(staged.schema).parquet(path)
    partial = lines.groupBy("delivery_id").agg(
        F.any_value("object_name").alias("object_name"),
        F.any_value("table_name").alias("table_name"),
        F.count_if(~F.col("blank")).alias("nonblank"),
        F.count_if("bad").alias("bad"),
        F.collect_set("arrived_in").alias("months"),
    )
    partial.write.mode("overwrite").parquet(f"{out}/delivery_partials/batch_id={batch_id}")
    return lines


def start_delivery_load(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                        on_batch=None):
    """Start the streaming load; ``on_batch(spark, out, batch_id)`` runs after each staged batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = stage_batch(parse_lines(batch), out, batch_id)
        if on_batch is not None:
            on_batch(batch.sparkSession, out, batch_id, lines)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_hourly_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Count delivered lines per hour, object base name and delivery; lines are not parsed for that."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(
            F.window("arrived_at", "1 hour").start.alias("window_start"),
            base_name(F.col("object_name")).alias("base_name"), "delivery_id",
        ).agg(F.count(F.lit(1)).alias("lines"))
        hourly.write.mode("overwrite").parquet(f"{out}/hourly_partials/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


_EMPTY_LINES = (
    "delivery_id bigint, bucket string, object_name string, arrived_at timestamp, line_no int, line string"
)


def _empty(spark: SparkSession, name: str) -> DataFrame:
    """The shape of a stream output before any micro-batch has written it."""
    if name == "lines":
        return parse_lines(spark.createDataFrame([], _EMPTY_LINES)).select(
            *STAGED_COLUMNS, F.lit("").alias("arrived_in"), F.lit(0).alias("batch_id"))
    if name == "delivery_partials":
        return spark.createDataFrame([], "delivery_id bigint, object_name string, table_name string, "
                                         "nonblank bigint, bad bigint, months array<string>, batch_id int")
    return spark.createDataFrame([], "window_start timestamp, base_name string, delivery_id bigint, "
                                     "lines bigint, batch_id int")


def staged_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every parsed line the stream has staged, with the ``batch_id`` that brought it."""
    return _partials(spark, out, "lines")


def _partials(spark: SparkSession, out: str, name: str) -> DataFrame:
    path, empty = f"{out}/{name}", _empty(spark, name)
    return spark.read.schema(empty.schema).parquet(path) if path_exists(spark, path) else empty


def delivery_partials(spark: SparkSession, out: str) -> DataFrame:
    """What each micro-batch brought of each delivery: lines, bad lines and months."""
    return _partials(spark, out, "delivery_partials")


def delivery_months(spark: SparkSession, out: str) -> DataFrame:
    """The months in which each delivery has lines, per table and micro-batch."""
    partials = delivery_partials(spark, out)
    return partials.select("delivery_id", "table_name", F.explode("months").alias("arrived_in"), "batch_id")


def streamed_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """One verdict per delivery seen by the stream, judged on all its lines so far."""
    per = delivery_partials(spark, out).groupBy("delivery_id").agg(
        F.any_value("object_name").alias("object_name"),
        F.max("table_name").alias("table_name"),
        F.sum("nonblank").alias("_rows"),
        F.sum("bad").alias("_bad"),
    )
    status = F.when(F.col("table_name").isNull(), "ignored").when(F.col("_bad") > 0, "rejected").otherwise("loaded")
    return per.select(
        "delivery_id", "object_name", "table_name", status.alias("status"),
        F.when(status == "loaded", F.col("_rows")).otherwise(0).cast("bigint").alias("rows_loaded"),
    )


def streamed_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Typed rows the stream has loaded into one table (lines of loaded deliveries)."""
    lines = _partials(spark, out, "lines").where(~F.col("blank") & (F.col("table_name") == table))
    loaded = streamed_verdicts(spark, out).where(F.col("status") == "loaded").select("delivery_id")
    return typed_rows(lines.join(loaded, "delivery_id", "left_semi"), table).select(
        "delivery_id", "line_no", *registry.columns(table)
    )


def hourly_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines and distinct deliveries per hour of arrival and object base name."""
    parts = _partials(spark, out, "hourly_partials")
    return parts.groupBy("window_start", "base_name").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count_distinct("delivery_id").alias("deliveries")
    )


# -- jobs over a folder of stored tables ---------------------------------------------------


def load_stream(spark: SparkSession, folder: str, job: str) -> str:
    """Stream all of a folder's deliveries, and return the run's folder; what is staged lies in its ``out``."""
    root = run_folder(spark, job)
    query = start_delivery_load(delivery_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return root


def run_delivery_lines_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "delivery_lines_by_hour")
    start_hourly_counts(delivery_stream(spark, folder), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return hourly_lines(spark, f"{root}/out")
