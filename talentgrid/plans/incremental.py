"""Full backups turned into one full backup and the changes since.

Weekly full backups repeat nearly all of their rows. Here each backup is kept as
the rows whose number of copies differs from the backup before, so the first one
is whole and later ones are small. Adding up the changes to any backup gives its
rows again, repeated rows included.

Original backups are never removed. They are listed as replaceable once every
backup has been rebuilt from the changes and equals its original.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.snapshot_names import is_registered_snapshot, snapshot_table
from talentgrid.session import run_folder
from talentgrid.sinks.tables import write_parquet
from talentgrid.sources.deliveries import as_one_shape
from talentgrid.sources.tables import read_table

ROW = ["id", "label", "datetime", "department_id", "job_id"]


def backup_order(listing: DataFrame) -> DataFrame:
    """`table_name`, `snapshot_name` and `place` (from 1, by creation time, then name) of every registered table's backups."""
    name = F.col("name")
    backups = listing.where(is_registered_snapshot(name)).groupBy(
        snapshot_table(name).alias("table_name"), name.alias("snapshot_name")).agg(F.max("time_created").alias("_created"))
    order = Window.partitionBy("table_name").orderBy("_created", "snapshot_name")
    return backups.select("table_name", "snapshot_name", F.row_number().over(order).alias("place"))


def backup_rows(snapshots: dict[str, DataFrame]) -> DataFrame:
    """The rows of all backups in one shape, from each table's rows keyed by snapshot name."""
    return reduce(DataFrame.unionByName, [as_one_shape(rows, table, "snapshot_name") for table, rows in snapshots.items()])


def backup_changes(order: DataFrame, rows: DataFrame) -> DataFrame:
    """Per backup, the row values whose number of copies differs from the backup before, with `copies_change`.

    A row counts for its own backup and against the next one. What is left after
    adding up are the changes, so rows are shuffled once, counted beforehand.
    """
    following = F.lead("snapshot_name").over(Window.partitionBy("table_name").orderBy("place"))
    sides = F.array(F.struct(F.col("snapshot_name").alias("of"), F.lit(1).alias("copies")),
                    F.struct(following.alias("of"), F.lit(-1).alias("copies")))
    steps = order.select("table_name", "snapshot_name", sides.alias("_sides")).select(
        "table_name", "snapshot_name", F.inline("_sides")).where("of is not null")
    counted = rows.join(steps, ["table_name", "snapshot_name"]).groupBy("table_name", F.col("of").alias("snapshot_name"), *ROW)
    return counted.agg(F.sum("copies").alias("copies_change")).where("copies_change <> 0")


def rebuilt_backups(order: DataFrame, changes: DataFrame) -> DataFrame:
    """Every backup's row values and their `copies`, from the changes alone.

    A value's copies hold from one of its changes to the next, so a window has
    at most as many rows as there are backups.
    """
    last = order.groupBy("table_name").agg(F.max("place").alias("_last"))
    placed = changes.join(order, ["table_name", "snapshot_name"]).join(last, "table_name")
    value = Window.partitionBy("table_name", *ROW).orderBy("place")
    held = placed.select(
        "table_name", *ROW, "place", F.sum("copies_change").over(value).alias("copies"),
        (F.coalesce(F.lead("place").over(value), F.col("_last") + 1) - 1).alias("_until"),
    ).where("copies <> 0")
    each = held.select("table_name", *ROW, "copies", F.explode(F.sequence("place", "_until")).alias("place"))
    return each.join(order, ["table_name", "place"]).select("table_name", "snapshot_name", *ROW, "copies")


def rebuild_report(order: DataFrame, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Per backup, how many row values differ in number between the original and what the changes give (`differing`)."""
    key = ["table_name", "snapshot_name"]
    original = rows.join(order.select(*key), key).select(*key, *ROW, F.lit(1).cast("bigint").alias("copies"))
    rebuilt = rebuilt_backups(order, changes).withColumn("copies", -F.col("copies"))
    left = original.unionByName(rebuilt).groupBy(*key, *ROW).agg(F.sum("copies").alias("_left")).where("_left <> 0")
    wrong = left.groupBy(*key).agg(F.count("*").alias("differing"))
    return order.join(wrong, key, "left").select(*key, "place", F.coalesce("differing", F.lit(0)).alias("differing"))


def compact_backups(spark: SparkSession, listing: DataFrame, snapshots: dict[str, DataFrame], root: str) -> DataFrame:
    """Write all backups as changes to `root/changes`, rebuild and compare each, and return the changes.

    `root/rebuilds` tells how each comparison ended. `root/replaceable` names the
    originals that may go: all of them, or none if any comparison disagrees.
    """
    order = write_parquet(spark, backup_order(listing), f"{root}/order")
    rows = backup_rows(snapshots)
    # By range, so that a rebuild skips the files of later backups.
    changes = backup_changes(order, rows).repartitionByRange("table_name", "snapshot_name")
    changes = write_parquet(spark, changes, f"{root}/changes")
    report = write_parquet(spark, rebuild_report(order, rows, changes), f"{root}/rebuilds")
    agreed = report.where("differing > 0").isEmpty()
    write_parquet(spark, report.where(F.lit(agreed)).select("table_name", "snapshot_name"), f"{root}/replaceable")
    return changes


def run_incremental_backups(spark: SparkSession, folder: str) -> DataFrame:
    """All backups of the registered tables as one full backup each and the changes since."""
    kept = {"departments": "department_snapshots", "jobs": "job_snapshots", "hired_employees": "hire_snapshots"}
    snapshots = {table: read_table(spark, folder, kept[table]) for table in registry.table_names()}
    return compact_backups(spark, read_table(spark, folder, "snapshot_objects"), snapshots, run_folder(spark, "incremental_backups"))
