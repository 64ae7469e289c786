"""What stored tables don't keep: how rows changed between backups and arrivals, and a table rebuilt from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.snapshot_names import snapshot_table
from talentgrid.operators.next_mark import next_marks
from talentgrid.plans.csv_ingest import DeliveryLoad
from talentgrid.plans.requests import written_log
from talentgrid.plans.snapshots import latest_snapshots
from talentgrid.session import run_folder
from talentgrid.sinks.tables import borrowed_tables, replace_rows, table_rows
from talentgrid.sources.requests import accepted_rows, rows_to_write
from talentgrid.sources.tables import read_table

# Backups from this time on can't be used in the recovery job.
UNUSABLE_SINCE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def department_transfers(listing: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Employees whose department differs from the one in their previous backup that shows exactly one.

    Rows collapse to one per employee and backup before the window, so even a
    frequent id has at most as many rows as there are backups.
    """
    backups = listing.where(snapshot_table(F.col("name")) == "hired_employees").select(
        F.col("name").alias("snapshot_name"), "time_created")
    department = F.when(F.col("department_id") != registry.INT_SENTINEL, F.col("department_id"))
    known = snapshot_rows.where(F.col("id") != registry.INT_SENTINEL).groupBy("snapshot_name", "id").agg(
        F.min(department).alias("department"), F.max(department).alias("_other"),
    ).where(F.col("department") == F.col("_other")).join(backups, "snapshot_name")
    order = Window.partitionBy("id").orderBy("time_created", "snapshot_name")
    moves = known.select(
        "id", F.lag("department").over(order).alias("from_department_id"), F.col("department").alias("to_department_id"),
        F.lag("snapshot_name").over(order).alias("from_snapshot"), F.col("snapshot_name").alias("to_snapshot"),
    )
    return moves.where(F.col("from_department_id") != F.col("to_department_id"))


def _label_changes(load: DeliveryLoad, log: DataFrame, table: str) -> DataFrame:
    """Every row that names an id, with its place in the order of arrival (``key``)."""
    label = F.col(registry.label_column(table)).alias("label")

    def shaped(rows: DataFrame, at: str, kind: int, source: str, place: str) -> DataFrame:
        key = F.struct(F.unix_micros(at).alias("at"), F.lit(kind).alias("kind"),
                       F.col(source).alias("source"), F.col(place).cast("bigint").alias("place"))
        return rows.where(F.col("id").isNotNull()).select(F.lit(table).alias("table_name"), "id", label, key.alias("key"))

    delivered = shaped(load.rows(table), "arrived_at", 0, "delivery_id", "line_no")
    return delivered.unionByName(shaped(accepted_rows(log, table), "received_at", 1, "request_id", "row_pos"))


def dimension_history(load: DeliveryLoad, log: DataFrame) -> DataFrame:
    """Periods in which a department or job id carried one label, as deliveries and requests changed it.

    Only the last change of an id at an instant counts. A replace request ends
    every id that it doesn't bring, which shows as a replace before the id's
    next change.
    """
    changes = reduce(DataFrame.unionByName, [_label_changes(load, log, t) for t in ("departments", "jobs")])
    key = F.struct(F.unix_micros("received_at").alias("at"), F.lit(1).alias("kind"),
                   F.col("request_id").alias("source"), F.lit(-1).cast("bigint").alias("place"))
    replaces = log.where((F.col("verdict") == "accepted") & (F.col("mode") == "replace")).select("table_name", key.alias("key"))
    replaces = replaces.groupBy("table_name", F.col("key.at").alias("at")).agg(F.max("key").alias("_emptied"))
    last = changes.groupBy("table_name", "id", F.col("key.at").alias("at")).agg(
        F.max(F.struct("key", "label")).alias("_last"))
    # An id named before a replace at the same instant is gone when the instant ends.
    held = last.join(replaces, ["table_name", "at"], "left").where(
        F.col("_emptied").isNull() | (F.col("_last.key") > F.col("_emptied"))
    ).select("table_name", "id", "at", F.col("_last.label").alias("label"))
    held = held.join(next_marks(held, replaces, ["table_name"], "at", "_replaced"), ["table_name", "at"])

    order = Window.partitionBy("table_name", "id").orderBy("at")
    following = F.lead("at").over(order)
    ended = F.coalesce(F.col("_replaced") < following, F.col("_replaced").isNotNull())
    steps = held.select("table_name", "id", "at", "label", ended.alias("_ended"),
                        F.when(ended, F.col("_replaced")).otherwise(following).alias("_until"))
    goes_on = F.lag("label").over(order).eqNullSafe(F.col("label")) & ~F.lag("_ended", 1, True).over(order)
    steps = steps.withColumn("_starts", (~goes_on).cast("int")).withColumn("_period", F.sum("_starts").over(order))
    periods = steps.groupBy("table_name", "id", "_period").agg(
        F.first("label").alias("label"), F.min("at").alias("_from"), F.max_by("_until", "at").alias("_to"))
    return periods.select("table_name", "id", "label", F.timestamp_micros("_from").alias("valid_from"),
                          F.timestamp_micros("_to").alias("valid_to"))


def recovered_hires(listing: DataFrame, snapshot_rows: DataFrame, delivered: DataFrame, log: DataFrame,
                    unusable_since: dt.datetime) -> DataFrame:
    """hired_employees from its newest backup before a time, plus all that arrived after that backup.

    What a replace request removes is never read: only arrivals from the last
    one on are added. Raises when no usable backup exists.
    """
    table = "hired_employees"
    usable = latest_snapshots(listing.where(F.col("time_created") < F.lit(unusable_since)))
    chosen = usable.where(F.col("table_name") == table).select(
        "snapshot_name", F.unix_micros("time_created").alias("at")).take(1)
    if not chosen:
        raise LookupError(f"no snapshot of {table} before {unusable_since}")
    name, since = chosen[0]
    requested, emptied = rows_to_write(log.where(F.unix_micros("received_at") > since), table)
    since = max(since, emptied[0]) if emptied else since
    cols = registry.columns(table)
    rows = delivered.where(F.unix_micros("arrived_at") > since).select(*cols).unionByName(requested.select(*cols))
    return rows if emptied else snapshot_rows.where(F.col("snapshot_name") == name).select(*cols).unionByName(rows)


# -- jobs over a folder of stored tables ---------------------------------------------------


def _load(spark: SparkSession, folder: str, root: str) -> DeliveryLoad:
    return DeliveryLoad(read_table(spark, folder, "csv_deliveries"), f"{root}/parsed_lines")


def run_department_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return department_transfers(read_table(spark, folder, "snapshot_objects"), read_table(spark, folder, "hire_snapshots"))


def run_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "dimension_history")
    return dimension_history(_load(spark, folder, root), written_log(spark, folder))


def run_recover_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Replace hired_employees by its recovered rows in one switch, and return them."""
    root = run_folder(spark, "recover_hired_employees")
    with borrowed_tables(spark, folder, f"{root}/catalog") as database:
        rows = recovered_hires(
            read_table(spark, folder, "snapshot_objects"), read_table(spark, folder, "hire_snapshots"),
            _load(spark, folder, root).rows("hired_employees"), written_log(spark, folder), UNUSABLE_SINCE)
        replace_rows(spark, f"{database}.hired_employees", rows, root)
        return table_rows(spark, f"{database}.hired_employees")
