"""The quarterly hires report, kept current while CSV deliveries stream in.

Running totals hold hires per (department_id, job_id) and quarter, and how
often each department and job row occurs. They start with the stored tables.
Each micro-batch writes the same counts for its own lines, by delivery, and
then the next totals: the last ones, plus what deliveries without a bad line
bring, less what a delivery brought earlier if a late line now rejects it.

So a micro-batch reads its own lines and the last totals, however many came
before it. Earlier counts are looked up only for deliveries that it adds to,
by a range of delivery ids, which Parquet's statistics turn into a few files
as long as ids rise over time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.hire_time import hire_time
from talentgrid.operators.aggregates import QUARTERS, quarter_flags, sum_quarters
from talentgrid.plans.reports import REPORT_YEAR, join_names
from talentgrid.session import run_folder
from talentgrid.sources.deliveries import typed_rows
from talentgrid.sources.tables import entry_names, path_exists, read_registered
from talentgrid.streaming.deliveries import delivery_partials, delivery_stream, start_delivery_load

KEYS = ["table_name", "department_id", "job_id", "label"]
COUNTS = ["rows", *QUARTERS]
TOTALS = ("table_name string, department_id bigint, job_id bigint, label string, "
          + ", ".join(f"{c} bigint" for c in COUNTS) + ", batch_id int")


def _counts(tables: dict[str, DataFrame], year: int, *others: str) -> DataFrame:
    """Rows of all tables, and the year's hires by quarter, per key; the other tables have no quarters."""
    no_id, no_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    hires = tables["hired_employees"].where(F.col("datetime").startswith(f"{year:04d}-"))
    dated = hires.withColumn("t", hire_time(F.col("datetime"), strict=False)).where(F.year("t") == year)
    frames = [dated.select(*others, F.lit("hired_employees").alias("table_name"), "department_id", "job_id",
                           no_text.alias("label"), F.quarter("t").alias("quarter"))]
    for table, key in (("departments", "department_id"), ("jobs", "job_id")):
        ids = [(F.col("id") if k == key else no_id).alias(k) for k in ("department_id", "job_id")]
        frames.append(tables[table].select(*others, F.lit(table).alias("table_name"), *ids,
                                           F.col(registry.label_column(table)).alias("label"),
                                           F.lit(None).cast("int").alias("quarter")))
    every = reduce(DataFrame.unionByName, frames)
    return every.groupBy(*others, *KEYS).agg(F.count(F.lit(1)).alias("rows"), *quarter_flags(F.col("quarter")))


def start_report_stream(spark: SparkSession, folder: str, stream: DataFrame, out: str, checkpoint: str,
                        year: int = REPORT_YEAR, available_now: bool = True):
    """Start loading deliveries and updating the report after each micro-batch."""
    stored = f"{out}/totals/batch_id=-1"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        _counts(read_registered(spark, folder), year).write.mode("overwrite").parquet(stored)

    def after_batch(session: SparkSession, out_dir: str, batch_id: int, lines: DataFrame) -> None:
        held = lines.where(~F.col("blank"))
        own = _counts({t: typed_rows(held, t) for t in registry.table_names()}, year, "delivery_id")
        own.write.mode("overwrite").parquet(f"{out_dir}/delivery_counts/batch_id={batch_id}")
        last = _totals(session, out_dir, batch_id - 1).unionByName(_changes(session, out_dir, batch_id))
        summed = last.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).where(F.col("rows") > 0)
        summed.write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}")
        report = current_report(session, out_dir, batch_id)
        report.write.mode("overwrite").parquet(f"{out_dir}/report/batch_id={batch_id}")

    return start_delivery_load(stream, out, checkpoint, available_now, on_batch=after_batch)


def _totals(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The running totals as a micro-batch left them (-1: of the stored tables alone)."""
    return spark.read.schema(TOTALS).parquet(f"{out}/totals/batch_id={batch_id}").drop("batch_id")


def _changes(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """What a micro-batch adds to the totals, and, negated, what it takes back from them."""
    counts = spark.read.schema(f"delivery_id bigint, {TOTALS}").parquet(f"{out}/delivery_counts")
    partials = delivery_partials(spark, out).select("delivery_id", "bad", "batch_id")
    new = partials.where(F.col("batch_id") == batch_id)
    ids = new.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    seen = partials.where((F.col("batch_id") < batch_id) & F.col("delivery_id").between(*ids))
    before = seen.groupBy("delivery_id").agg(F.sum("bad").alias("bad_before"))
    judged = new.join(before, "delivery_id", "left").where(F.coalesce("bad_before", F.lit(0)) == 0)
    good = judged.where(F.col("bad") == 0).select("delivery_id")
    added = counts.where(F.col("batch_id") == batch_id).join(good, "delivery_id", "left_semi").select(*KEYS, *COUNTS)
    turned = judged.where((F.col("bad") > 0) & F.col("bad_before").isNotNull()).select("delivery_id")
    ids = turned.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if ids[0] is None:
        return added
    earlier = counts.where((F.col("batch_id") < batch_id) & F.col("delivery_id").between(*ids))
    taken = earlier.join(turned, "delivery_id", "left_semi").select(*KEYS, *[(-F.col(c)).alias(c) for c in COUNTS])
    return added.unionByName(taken)


def current_report(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The report over stored rows plus every delivery loaded up to a micro-batch."""
    totals = _totals(spark, out, batch_id)
    dims = {}
    for table, key in (("departments", "department_id"), ("jobs", "job_id")):
        # A row that occurs several times joins several times, as it does in the stored tables.
        copies = F.explode(F.sequence(F.lit(1), F.col("rows")))
        dims[table] = totals.where(F.col("table_name") == table).select(
            F.col(key).alias("id"), F.col("label").alias(registry.label_column(table)), copies.alias("_copy")).drop("_copy")
    hires = totals.where(F.col("table_name") == "hired_employees").select("department_id", "job_id", *QUARTERS)
    named = join_names(hires, dims["departments"], dims["jobs"]).groupBy("department", "job").agg(*sum_quarters())
    return named.orderBy(F.col("department").asc_nulls_last(), F.col("job").asc_nulls_last())


def latest_report(spark: SparkSession, out: str) -> DataFrame:
    """The report as the newest micro-batch left it (over the stored rows alone, before any)."""
    done = [int(n.split("=")[1]) for n in entry_names(spark, f"{out}/totals")
            if n.startswith("batch_id=") and path_exists(spark, f"{out}/totals/{n}/_SUCCESS")]
    return current_report(spark, out, max(done))


def run_streaming_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streaming_hires_by_quarter")
    query = start_report_stream(spark, folder, delivery_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return latest_report(spark, f"{root}/out")
