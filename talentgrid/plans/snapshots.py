"""Backups and restores.

A backup writes every row of a registered table to an Avro snapshot named
``backups/<table>_<yyyyMMdd_HHmmss>.avro``, replacing null integers with -1 and
null text with 'Null' (the snapshot's fields are required). All tables of one
run share one stamp, taken once. A restore picks a table's newest snapshot by
creation time (a tie goes to the greater name; the stamp in the name plays no
part) and swaps the table's content for its rows in one catalog switch.

Each table is one distributed read and write with no shuffle; only the chosen
snapshot name and per-table counts reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.snapshot_names import (
    is_registered_snapshot,
    snapshot_path,
    snapshot_stamp,
    snapshot_table,
)
from talentgrid.operators.aggregates import latest_by, multiset_difference
from talentgrid.plans.reports import departments_above_mean
from talentgrid.session import run_folder
from talentgrid.sinks.avro import AVRO_FORMAT, read_avro, write_avro
from talentgrid.sinks.tables import borrowed_tables, create_table, replace_rows, table_rows
from talentgrid.sources.tables import read_table

log = logging.getLogger(__name__)

MANIFEST = "backups/_manifest"


def fill_sentinels(df: DataFrame, table: str) -> DataFrame:
    """A table's rows with null integers as -1 and null text as 'Null' (integers as bigint)."""
    cols = []
    for column, kind in registry.REGISTRY[table]:
        if kind == registry.INT:
            cols.append(F.coalesce(F.col(column).cast("bigint"), F.lit(registry.INT_SENTINEL).cast("bigint")).alias(column))
        else:
            cols.append(F.coalesce(F.col(column).cast("string"), F.lit(registry.STR_SENTINEL)).alias(column))
    return df.select(*cols)


def run_stamp(run_time: _dt.datetime | None = None) -> str:
    """The run stamp ``yyyyMMdd_HHmmss``, taken once per backup run."""
    moment = run_time or _dt.datetime.now(_dt.timezone.utc)
    return moment.strftime("%Y%m%d_%H%M%S")


@dataclass
class BackupResult:
    table_name: str
    path: str
    rows: int
    int_nulls_filled: int
    text_nulls_filled: int


def backup_table(spark: SparkSession, df: DataFrame, table: str, root: str, stamp: str,
                 nulls: str = "sentinel") -> BackupResult:
    """Write one table's snapshot and append its manifest row.

    ``nulls="sentinel"`` fills nulls (the snapshot's fields are required);
    ``nulls="preserve"`` writes the rows unchanged with nullable fields.
    The counts are observed during the write, without a second pass.
    """
    result = _write_snapshot(df, table, root, stamp, nulls)
    _append_manifest(spark, root, [(table, stamp, result)])
    return result


def _write_snapshot(df: DataFrame, table: str, root: str, stamp: str, nulls: str) -> BackupResult:
    path = f"{root.rstrip('/')}/{snapshot_path(table, stamp)}"
    ints, texts = registry.int_columns(table), registry.str_columns(table)
    obs = Observation(f"backup_{table}_{stamp}")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(sum((F.col(c).isNull().cast("bigint") for c in ints), F.lit(0).cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("i"),
        F.coalesce(F.sum(sum((F.col(c).isNull().cast("bigint") for c in texts), F.lit(0).cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("s"),
    )
    if nulls == "sentinel":
        write_avro(fill_sentinels(observed, table), path, table)
    elif nulls == "preserve":
        observed.select(*registry.columns(table)).write.format(AVRO_FORMAT).save(path)
    else:
        raise ValueError(f"unknown null handling {nulls!r}")
    m = obs.get
    filled = nulls == "sentinel"
    return BackupResult(table, path, int(m["rows"]), int(m["i"]) if filled else 0, int(m["s"]) if filled else 0)


def _append_manifest(spark: SparkSession, root: str, entries: list[tuple[str, str, BackupResult]]) -> None:
    """Record finished snapshots (one manifest file per call), so a half-written one is never chosen."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(table, stamp, r.path, now, r.rows, r.int_nulls_filled, r.text_nulls_filled) for table, stamp, r in entries]
    schema = ("table_name string, stamp string, path string, created_at timestamp, rows bigint, "
              "int_nulls_filled bigint, text_nulls_filled bigint")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}")


def backup_all(spark: SparkSession, tables: dict[str, DataFrame | None], root: str,
               run_time: _dt.datetime | None = None, nulls: str = "sentinel") -> tuple[DataFrame, list[str]]:
    """Back up every registered table under one stamp; unregistered tables are skipped.

    ``tables`` maps every listed table to its rows (an unregistered table's
    rows are never read and may be None). Returns the per-table counts and the
    names of the skipped tables; the manifest gets all entries in one write.
    """
    stamp = run_stamp(run_time)
    results, skipped = [], []
    for name, df in tables.items():
        if name not in registry.REGISTRY:
            log.warning("backup skips unregistered table %s", name)
            skipped.append(name)
            continue
        results.append(_write_snapshot(df, name, root, stamp, nulls))
    if results:
        _append_manifest(spark, root, [(r.table_name, stamp, r) for r in results])
    rows = [(r.table_name, r.rows, r.int_nulls_filled, r.text_nulls_filled) for r in results]
    schema = "table_name string, rows bigint, int_nulls_filled bigint, text_nulls_filled bigint"
    return spark.createDataFrame(rows, schema), skipped


def snapshot_catalog(listing: DataFrame) -> DataFrame:
    """Every backup object with the table and stamp its name encodes, if any."""
    name = F.col("name")
    return listing.select(
        name,
        snapshot_table(name).alias("table_name"),
        snapshot_stamp(name).alias("stamp"),
        is_registered_snapshot(name).alias("registered"),
        F.col("time_created"),
    )


def latest_snapshots(listing: DataFrame) -> DataFrame:
    """The newest snapshot of each registered table (creation time, then greater name)."""
    catalog = snapshot_catalog(listing).where("registered")
    latest = latest_by(catalog, ["table_name"], ["time_created", "name"], ["name", "time_created"])
    return latest.select("table_name", F.col("name").alias("snapshot_name"), "time_created")


def chosen_snapshot(listing: DataFrame, table: str) -> str | None:
    """Name of a table's newest snapshot, or None when the listing holds none."""
    row = latest_snapshots(listing).where(F.col("table_name") == table).select("snapshot_name").take(1)
    return row[0]["snapshot_name"] if row else None


def chosen_snapshot_rows(listing: DataFrame, snapshot_rows: DataFrame, table: str) -> DataFrame:
    """Rows of the table's newest snapshot, from a table of snapshot rows keyed by snapshot name.

    The chosen name is one value, so it is fetched first and applied as a plain
    equality filter: the filter reaches the Parquet scan, and row groups of
    every other snapshot are skipped. With no snapshot for the table, raises.
    """
    name = chosen_snapshot(listing, table)
    if name is None:
        raise LookupError(f"no snapshot of {table} in the backup listing")
    return snapshot_rows.where(F.col("snapshot_name") == F.lit(name)).select(*registry.columns(table))


def restore_table(spark: SparkSession, table: str, listing: DataFrame, snapshot_rows: DataFrame,
                  catalog_table: str, root: str) -> DataFrame:
    """Replace a catalog table's rows with its newest snapshot's rows, in one switch.

    With no snapshot for the table, raises and leaves the table untouched.
    """
    name = chosen_snapshot(listing, table)
    if name is None:
        raise LookupError(f"no snapshot of {table} in the backup listing")
    rows = snapshot_rows.where(F.col("snapshot_name") == F.lit(name)).select(*registry.columns(table))
    return replace_rows(spark, catalog_table, rows, root)


def restore_from_backups(spark: SparkSession, table: str, root: str, catalog_table: str) -> DataFrame:
    """Restore a table from the newest of this library's own snapshots under ``root``.

    The manifest records every finished snapshot, so a half-written folder is never chosen.
    """
    manifest = spark.read.parquet(f"{root.rstrip('/')}/{MANIFEST}").where(F.col("table_name") == table)
    best = manifest.agg(F.max_by("path", F.struct("created_at", "path")).alias("path")).first()["path"]
    if best is None:
        raise LookupError(f"no snapshot of {table} under {root}")
    return replace_rows(spark, catalog_table, read_avro(spark, best), root)


def snapshot_row_counts(listing: DataFrame, snapshot_rows: DataFrame,
                        table: str = "hired_employees") -> DataFrame:
    """Rows and distinct ids (other than -1) of every snapshot of one table."""
    names = snapshot_catalog(listing).where(F.col("table_name") == table).select(
        F.col("name").alias("snapshot_name"), "time_created"
    )
    counts = snapshot_rows.groupBy("snapshot_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("id") != registry.INT_SENTINEL, F.col("id"))).alias("distinct_ids"),
    )
    joined = names.join(counts, "snapshot_name", "left")
    return joined.select(
        "snapshot_name", "time_created",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )


def snapshot_vs_current_diff(listing: DataFrame, snapshot_rows: DataFrame, current: DataFrame,
                             table: str = "hired_employees") -> DataFrame:
    """Whole-row multiset differences between the newest snapshot and the table as a backup writes it."""
    snap = chosen_snapshot_rows(listing, snapshot_rows, table)
    now = fill_sentinels(current, table)
    return multiset_difference(snap, now, registry.columns(table), "in_snapshot", "in_current")


# -- jobs over a folder of stored tables ---------------------------------------------------


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_objects")


def run_snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_catalog(_listing(spark, folder))


def run_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshots(_listing(spark, folder))


def run_snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_row_counts(_listing(spark, folder), read_table(spark, folder, "hire_snapshots"))


def run_snapshot_vs_current_diff(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_vs_current_diff(
        _listing(spark, folder), read_table(spark, folder, "hire_snapshots"),
        read_table(spark, folder, "hired_employees"),
    )


def run_departments_above_mean_after_restore(spark: SparkSession, folder: str) -> DataFrame:
    restored = chosen_snapshot_rows(_listing(spark, folder), read_table(spark, folder, "hire_snapshots"),
                                    "hired_employees")
    return departments_above_mean(restored, read_table(spark, folder, "departments"))


def _run_database(spark: SparkSession, root: str) -> str:
    import uuid

    db = f"talentgrid_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/catalog'")
    return db


def run_restore_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Restore hired_employees from its newest snapshot in one switch, and return its rows."""
    root = run_folder(spark, "restore_hired_employees")
    with borrowed_tables(spark, folder, f"{root}/catalog") as database:
        table = f"{database}.hired_employees"
        restore_table(spark, "hired_employees", _listing(spark, folder), read_table(spark, folder, "hire_snapshots"),
                      table, root)
        return table_rows(spark, table)


def run_backup_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sentinel-filled snapshot of hired_employees and return the rows it holds."""
    root = run_folder(spark, "backup_hired_employees")
    result = backup_table(spark, read_table(spark, folder, "hired_employees"), "hired_employees",
                          root, run_stamp())
    return read_avro(spark, result.path)


def run_backup_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Back up every table of a folder under one stamp; unregistered tables are skipped."""
    from talentgrid.sources.tables import list_tables

    root = run_folder(spark, "backup_all_tables")
    tables = {
        name: read_table(spark, folder, name) if name in registry.REGISTRY else None
        for name in list_tables(spark, folder)
    }
    counts, _ = backup_all(spark, tables, root)
    return counts


def snapshot_restore_check(spark: SparkSession, listing: DataFrame, manifest: DataFrame,
                           snapshot_rows: dict[str, DataFrame], root: str) -> DataFrame:
    """Restore drill: whether each registered table's newest snapshot restores to the rows its manifest claims.

    Every snapshot is restored into a scratch database, which is dropped again;
    stored tables are not touched. A table without a snapshot gets nulls and
    does not match. Only one count per table reaches the driver.
    """
    database = _run_database(spark, root)
    found = []
    try:
        for table in registry.table_names():
            name = chosen_snapshot(listing, table)
            if name is None:
                found.append((table, None, None, None, False))
                continue
            rows = chosen_snapshot_rows(listing, snapshot_rows[table], table)
            restored = create_table(spark, f"{database}.{table}", rows, f"{root}/{table}").count()
            claimed = manifest.where(F.col("snapshot_name") == name).agg(F.sum("rows")).first()[0] or 0
            found.append((table, name, claimed, restored, claimed == restored))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.createDataFrame(
        found, "table_name string, snapshot_name string, manifest_rows bigint, restored_rows bigint, matches boolean")


def run_snapshot_restore_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run the restore drill over the folder's backup listing, manifest and snapshot rows."""
    tables = {"departments": "department_snapshots", "jobs": "job_snapshots", "hired_employees": "hire_snapshots"}
    return snapshot_restore_check(
        spark, _listing(spark, folder), read_table(spark, folder, "snapshot_manifest"),
        {table: read_table(spark, folder, stored) for table, stored in tables.items()},
        run_folder(spark, "snapshot_restore_check"),
    )


def snapshot_gaps(listing: DataFrame, cadence_days: int = 7) -> DataFrame:
    """Intervals between consecutive snapshots of a registered table in which a backup was missed.

    Snapshots are ordered by the stamp in their names; ``missed`` is how many
    scheduled backups the interval skipped, to the nearest whole number, so that
    a slightly late backup counts as made. The window runs per table over the
    listing, one row per snapshot.
    """
    from pyspark.sql import Window

    catalog = snapshot_catalog(listing).where(F.col("registered") & F.col("stamp").isNotNull())
    w = Window.partitionBy("table_name").orderBy("stamp", "name")
    previous = catalog.select(
        "table_name", "name", "stamp",
        F.lag("stamp").over(w).alias("previous_stamp"), F.lag("name").over(w).alias("previous_name"),
    )
    # Stamps have no zone; their difference must not depend on the session's.
    days = F.expr("timestampdiff(MICROSECOND, previous_stamp, stamp)") / 86_400_000_000
    gaps = previous.where(F.col("previous_stamp").isNotNull()).withColumn("days", days)
    return gaps.where(F.round(F.col("days") / cadence_days) > 1).select(
        "table_name", "previous_name", "name", F.col("days").cast("double").alias("days"),
        (F.round(F.col("days") / cadence_days) - 1).cast("bigint").alias("missed"),
    )


def run_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_gaps(_listing(spark, folder))
