"""Objects that are delivered again with corrections.

A plain load appends whatever arrives, so a corrected file leaves its wrong rows
in the tables. Here each object counts once: with its newest delivery that
loads. Rejected deliveries change nothing; their bad lines are quarantined.

What the objects hold now is kept as state beside the tables: one row per object
naming the delivery that counts, and that delivery's rows. A table is its own
rows, which no delivery touches, plus these. The state depends only on which
deliveries were seen, not on their order or on how often each was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.plans.csv_ingest import store_lines
from talentgrid.session import run_folder
from talentgrid.sinks.tables import borrowed_tables, replace_rows, table_rows, write_parquet
from talentgrid.sources.deliveries import as_one_shape, bad_lines, delivery_verdicts, loaded_lines, parse_lines, typed_rows
from talentgrid.sources.tables import read_table

COLUMNS = ["object_name", "delivery_id", "line_no", "table_name", "id", "label", "datetime", "department_id", "job_id"]


def newest_deliveries(heads: DataFrame) -> DataFrame:
    """The delivery that counts for each object: the latest to arrive, then the greatest id."""
    newest = F.max(F.struct("arrived_at", "delivery_id")).alias("_newest")
    return heads.groupBy("object_name").agg(newest).select("object_name", "_newest.arrived_at", "_newest.delivery_id")


def load_resent(spark: SparkSession, deliveries: DataFrame, root: str, before: str | None = None) -> DataFrame:
    """Take deliveries into the state and return the rows that all objects hold now.

    The new state goes to `root/objects` and `root/rows`, bad lines to
    `root/csv_quarantine`. `before` is the root of the run whose state this one
    continues.
    """
    lines = store_lines(parse_lines(deliveries), f"{root}/parsed_lines")
    bad_lines(lines).write.mode("errorifexists").parquet(f"{root}/csv_quarantine")
    verdicts = delivery_verdicts(lines)
    arrived = lines.groupBy("delivery_id").agg(F.max("arrived_at").alias("arrived_at"))
    heads = verdicts.where("status = 'loaded'").join(arrived, "delivery_id").select("object_name", "arrived_at", "delivery_id")
    known = spark.read.parquet(f"{before}/objects") if before else heads.limit(0)
    objects = write_parquet(spark, newest_deliveries(heads.unionByName(known)), f"{root}/objects")

    # A delivery that counted already keeps its rows and isn't taken in again.
    fresh = objects.join(known.select("delivery_id"), "delivery_id", "left_anti").select("delivery_id", "object_name")
    loaded = loaded_lines(lines, verdicts)
    shaped = [as_one_shape(typed_rows(loaded, table), table, "delivery_id", "line_no") for table in registry.table_names()]
    rows = reduce(DataFrame.unionByName, shaped).join(fresh, "delivery_id").select(*COLUMNS)
    if before:
        kept = spark.read.parquet(f"{before}/rows").join(objects.select("delivery_id"), "delivery_id", "left_semi")
        rows = rows.unionByName(kept)
    return write_parquet(spark, rows, f"{root}/rows")


def table_with_deliveries(own: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """A table's own rows and those that delivered objects hold now."""
    columns = registry.columns(table)
    delivered = rows.where(F.col("table_name") == table).withColumnRenamed("label", columns[1])
    return own.select(*columns).unionByName(delivered.select(*columns))


def run_load_resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's resent objects once each, replace the stored tables, and return the delivered rows."""
    root = run_folder(spark, "load_resent_deliveries")
    rows = load_resent(spark, read_table(spark, folder, "resent_deliveries"), root)
    with borrowed_tables(spark, folder, f"{root}/catalog") as database:
        for table in registry.table_names():
            own = table_rows(spark, f"{database}.{table}")
            replace_rows(spark, f"{database}.{table}", table_with_deliveries(own, rows, table), root)
    return rows
