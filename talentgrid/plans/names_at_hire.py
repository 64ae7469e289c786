"""Hires with the names their department and job had on the day, so that renames don't rewrite past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.hire_time import hire_time
from talentgrid.operators.next_mark import next_marks
from talentgrid.plans.csv_ingest import DeliveryLoad
from talentgrid.plans.history import dimension_history
from talentgrid.plans.requests import written_log
from talentgrid.session import run_folder
from talentgrid.sinks.tables import write_parquet
from talentgrid.sources.tables import read_table


def _labels_at(hires: DataFrame, periods: DataFrame, key: str, label: str) -> DataFrame:
    """The label of `key` at every distinct (`key`, `_at`) of the hires that lies in a period.

    The period's start is the last one up to the hire. That is the next mark when
    time runs backwards, so hires of a frequent id are never compared with all
    of its periods.
    """
    hired = hires.where(F.col(key).isNotNull() & F.col("_at").isNotNull())
    points = hired.select(F.col(key).alias("id"), (-F.col("_at") - 1).alias("_back"))
    starts = periods.select("id", (-F.unix_micros("valid_from")).alias("_back"))
    found = next_marks(points, starts, ["id"], "_back", "_start").where("_start is not null")
    held = periods.select("id", (-F.unix_micros("valid_from")).alias("_start"), "label", F.unix_micros("valid_to").alias("_to"))
    at = -F.col("_back") - 1
    return found.join(held, ["id", "_start"]).where(F.col("_to").isNull() | (at < F.col("_to"))).select(
        F.col("id").alias(key), at.alias("_at"), F.col("label").alias(label))


def hires_with_names_at_hire(hires: DataFrame, periods: DataFrame, folder: str | None = None) -> DataFrame:
    """Every hire, unchanged, with `department` and `job` as its ids were called at its time.

    `periods` are those of `dimension_history`. A name is null if the id had none
    then or the hire has no time. Times are taken as UTC; one that can't be read
    fails the job. If a folder is named, the hires are written there with their
    times, so that each is read from text once and not for every join.
    """
    written = F.concat(hire_time("datetime").cast("string"), F.lit("Z"))  # with a zone, the session's plays no part
    timed = hires.withColumn("_at", F.unix_micros(written.cast("timestamp")))
    if folder:
        timed = write_parquet(hires.sparkSession, timed, folder)
    named = timed
    for table, key in (("departments", "department_id"), ("jobs", "job_id")):
        known = periods.where(F.col("table_name") == table)
        label = registry.label_column(table)
        named = named.join(_labels_at(timed, known, key, label), [key, "_at"], "left")
    return named.select(*registry.columns("hired_employees"), "department", "job")


def run_hires_with_names_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's hires, named by what deliveries and insert requests called their ids at the time."""
    root = run_folder(spark, "hires_with_names_at_hire")
    load = DeliveryLoad(read_table(spark, folder, "csv_deliveries"), f"{root}/parsed_lines")
    periods = write_parquet(spark, dimension_history(load, written_log(spark, folder)), f"{root}/periods")
    return hires_with_names_at_hire(read_table(spark, folder, "hired_employees"), periods, f"{root}/timed_hires")
