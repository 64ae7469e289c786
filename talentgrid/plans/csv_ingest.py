"""Loading delivered CSV objects into the registered tables.

A load routes every delivery by its object's base name, judges it on all its
lines, appends the typed rows of loaded deliveries to their tables, and
writes one verdict per delivery. A rejected delivery writes no row; the lines
that reject it go to a quarantine table with the reason. An object name that
arrives again is loaded again, as the source system does; the redelivery
report shows where that happens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.hire_time import is_unreadable
from talentgrid.plans.reports import hires_by_quarter
from talentgrid.session import run_folder
from talentgrid.sinks.live_tables import LiveTables
from talentgrid.sinks.tables import write_mode, write_parquet
from talentgrid.sources.deliveries import (
    MAX_COLUMNS,
    as_one_shape,
    bad_lines,
    delivery_verdicts,
    loaded_lines,
    parse_files,
    parse_lines,
    typed_rows,
)
from talentgrid.sources.tables import read_table


class DeliveryLoad:
    """The parsed lines, verdicts and loaded rows of one set of deliveries.

    All of it is lazy, unless a folder is named: the parsed lines are then
    written there, and whatever is asked for reads them from it.
    """

    def __init__(self, deliveries: DataFrame, folder: str | None = None):
        self.lines = parse_lines(deliveries)
        if folder:
            self.lines = store_lines(self.lines, folder)
        self.verdicts = delivery_verdicts(self.lines)
        self.loaded = loaded_lines(self.lines, self.verdicts)

    def rows(self, table: str) -> DataFrame:
        """Typed rows a load appends to one table, with delivery_id, line_no and arrived_at."""
        return typed_rows(self.loaded, table)

    def hire_rows(self) -> DataFrame:
        return self.rows("hired_employees").drop("arrived_at")

    def dimension_rows(self) -> DataFrame:
        frames = []
        for table in ("departments", "jobs"):
            label = registry.label_column(table)
            frames.append(
                self.rows(table).select(
                    "delivery_id", "line_no", F.lit(table).alias("table_name"), "id", F.col(label).alias("label")
                )
            )
        return frames[0].unionByName(frames[1])

    def bad_lines(self) -> DataFrame:
        return bad_lines(self.lines)


# What a load keeps of each parsed line; the text only of lines that go to the quarantine.
STORED_COLUMNS = ["delivery_id", "object_name", "line_no", "table_name", "blank",
                  *[f"f{i + 1}" for i in range(MAX_COLUMNS)], "extra_field", "bad_integer", "bad"]


def store_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write parsed lines once, in a folder per table, and return them as written.

    Verdicts, each table's rows and the quarantine are then column-pruned scans,
    and raw text is read and parsed a single time.
    """
    kept = [c for c in (*STORED_COLUMNS, "arrived_at", "unclosed_quote") if c in lines.columns]
    stored = lines.select(*kept, F.when(F.col("bad"), F.col("line")).alias("line"))
    stored.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return lines.sparkSession.read.schema(stored.schema).parquet(path)


def ingest_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, database: str | None = None,
                      live: LiveTables | None = None, load: str | None = None) -> DataFrame:
    """Load deliveries into the registered tables and return the verdict table (see :func:`load_lines`)."""
    return load_lines(spark, parse_lines(deliveries), root, database, live, load)


def load_lines(spark: SparkSession, parsed: DataFrame, root: str, database: str | None = None,
               live: LiveTables | None = None, load: str | None = None) -> DataFrame:
    """Load parsed lines into the registered tables and return the verdict table.

    Loaded rows are appended to the catalog tables of ``database`` when one is
    named (a missing table is created), else written to Parquet folders
    ``root/<table>``. Live tables take those folders in, all at once, as the
    load named ``load`` (else ``root``): a load that is repeated under its
    name, in whatever folder, adds nothing. Verdicts go to
    ``root/delivery_verdicts`` and rejecting lines to ``root/csv_quarantine``.
    """
    if database and live:
        raise ValueError("name either a database or live tables")
    lines = store_lines(parsed, f"{root}/parsed_lines")
    verdicts = write_parquet(spark, delivery_verdicts(lines), f"{root}/delivery_verdicts")
    loaded = loaded_lines(lines, verdicts)
    for table in registry.table_names():
        rows = typed_rows(loaded, table).select(*registry.columns(table))
        if database:
            write_mode(spark, f"{database}.{table}", rows, "append", root)
        else:
            rows.write.mode("append").parquet(f"{root}/{table}")
    bad_lines(lines).write.mode("errorifexists").parquet(f"{root}/csv_quarantine")
    if live:
        live.attach(load or root, {t: f"{root}/{t}" for t in registry.table_names()})
    return verdicts


def salvage_files(spark: SparkSession, files: DataFrame, root: str,
                  live: LiveTables | None = None, load: str | None = None) -> DataFrame:
    """Rescue the sound records of rejected CSV files, each given as one value (see :func:`salvage_records`)."""
    return salvage_records(spark, parse_files(files), root, live, load)


def salvage_records(spark: SparkSession, parsed: DataFrame, root: str,
                    live: LiveTables | None = None, load: str | None = None) -> DataFrame:
    """Rescue the sound ones of the parsed records of rejected CSV files and return them.

    Rescued rows are written to Parquet folders ``root/<table>``, which live
    tables take in as in :func:`load_lines`; the bad records go to
    ``root/csv_quarantine`` with file, position and reason. Together they are
    all records of the rejected files.
    """
    lines = store_lines(parsed, f"{root}/parsed_lines")
    rejected = lines.where("bad").select("delivery_id").distinct()
    sound = lines.where(~F.col("bad") & ~F.col("blank")).join(rejected, "delivery_id", "left_semi")
    frames = []
    for table in registry.table_names():
        rows = typed_rows(sound, table)
        rows.select(*registry.columns(table)).write.mode("append").parquet(f"{root}/{table}")
        frames.append(as_one_shape(rows, table, "delivery_id", "line_no"))
    bad_lines(lines).write.mode("errorifexists").parquet(f"{root}/csv_quarantine")
    if live:
        live.attach(load or root, {t: f"{root}/{t}" for t in registry.table_names()})
    rescued = reduce(DataFrame.unionByName, frames)
    return rescued.withColumnsRenamed({"delivery_id": "file_id", "line_no": "record_no"})


def redelivered_objects(deliveries: DataFrame) -> DataFrame:
    """Object names delivered more than once, and whether every delivery had the same lines.

    Content is compared exactly: each (line_no, line) pair of an object must occur
    in every one of its deliveries (a delivery holds each line number once).
    """
    per_object = deliveries.groupBy("object_name").agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).where(F.col("deliveries") >= 2)
    repeated = deliveries.join(per_object.select("object_name"), "object_name", "left_semi")
    pairs = repeated.groupBy("object_name", "line_no", "line").agg(F.count(F.lit(1)).alias("_copies"))
    with_k = pairs.join(per_object.select("object_name", "deliveries"), "object_name")
    same = with_k.groupBy("object_name").agg(F.bool_and(F.col("_copies") == F.col("deliveries")).alias("same_content"))
    return per_object.join(same, "object_name").select(
        "object_name", "deliveries", "first_arrived_at", "last_arrived_at", "same_content"
    )


def unparsable_hire_times(stored_hires: DataFrame, delivered_hires: DataFrame) -> DataFrame:
    """Hire rows, stored or delivered, whose time text would break the reports."""
    stored = stored_hires.select(
        F.lit("table").alias("source"), F.lit(None).cast("bigint").alias("delivery_id"),
        F.lit(None).cast("int").alias("line_no"), "id", "datetime",
    )
    delivered = delivered_hires.select(F.lit("delivery").alias("source"), "delivery_id", "line_no", "id", "datetime")
    both = stored.unionByName(delivered)
    return both.where(is_unreadable(F.col("datetime")))


# -- jobs over a folder of stored tables ---------------------------------------------------


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_deliveries")


def run_ingest_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's deliveries into live tables that start with its stored rows, and return the verdicts."""
    root = run_folder(spark, "ingest_csv_deliveries")
    return ingest_deliveries(spark, _deliveries(spark, folder), root, live=LiveTables(spark, f"{root}/live").start(folder))


def run_csv_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    return DeliveryLoad(_deliveries(spark, folder)).hire_rows()


def run_csv_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    stored = f"{run_folder(spark, 'csv_dimension_rows')}/parsed_lines"
    return DeliveryLoad(_deliveries(spark, folder), stored).dimension_rows()


def run_csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of rejecting lines and return it as written."""
    found = bad_lines(parse_lines(_deliveries(spark, folder)))
    return write_parquet(spark, found, f"{run_folder(spark, 'csv_bad_lines')}/csv_quarantine")


def run_redelivered_objects(spark: SparkSession, folder: str) -> DataFrame:
    return redelivered_objects(_deliveries(spark, folder))


def run_hires_by_quarter_after_csv_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries, quarantine unreadable hire times, then report over stored plus loaded rows."""
    root = run_folder(spark, "hires_by_quarter_after_csv_loads")
    live = LiveTables(spark, f"{root}/live").start(folder)
    ingest_deliveries(spark, _deliveries(spark, folder), root, live=live)
    tables = live.tables()
    hires = tables["hired_employees"]
    hires.where(is_unreadable(F.col("datetime"))).write.parquet(f"{root}/hire_time_quarantine")
    return hires_by_quarter(hires, tables["departments"], tables["jobs"], strict=False)


def run_unparsable_hire_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of unreadable hire times and return it as written."""
    out = unparsable_hire_times(
        read_table(spark, folder, "hired_employees"), DeliveryLoad(_deliveries(spark, folder)).hire_rows()
    )
    target = f"{run_folder(spark, 'unparsable_hire_times')}/hire_time_quarantine"
    out.write.parquet(target)
    return spark.read.parquet(target)


def delivered_hire_id_overlap(stored_hires: DataFrame, delivered_hires: DataFrame) -> DataFrame:
    """Delivered hire ids that the stored table already holds, and whether a stored row is identical.

    One row per (delivery_id, line_no) whose id is stored: ``stored_rows`` is
    how many stored rows carry the id and ``same_row`` whether one of them
    equals the delivered row in all five columns (nulls equal to nulls).
    """
    cols = registry.columns("hired_employees")
    stored = stored_hires.where(F.col("id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = stored.groupBy("id").agg(F.sum("_n").alias("stored_rows"))
    delivered = delivered_hires.where(F.col("id").isNotNull())
    hit = delivered.join(per_id, "id")
    same = hit.join(
        stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols]),
        [hit[c].eqNullSafe(F.col(f"_s_{c}")) for c in cols],
        "left_semi",
    ).select("delivery_id", "line_no", F.lit(True).alias("same_row"))
    out = hit.join(same, ["delivery_id", "line_no"], "left")
    return out.select(
        "delivery_id", "line_no", "id", F.col("stored_rows").cast("bigint"),
        F.coalesce("same_row", F.lit(False)).alias("same_row"),
    )


def run_delivered_hire_id_overlap(spark: SparkSession, folder: str) -> DataFrame:
    stored = f"{run_folder(spark, 'delivered_hire_id_overlap')}/parsed_lines"
    return delivered_hire_id_overlap(
        read_table(spark, folder, "hired_employees"), DeliveryLoad(_deliveries(spark, folder), stored).hire_rows()
    )


def merged_hires(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored hires with delivered ones merged in by employee id.

    The last delivered row of an id takes the place of all stored rows with
    it. Delivered rows without an id are added once each, unless an equal row
    is stored. Merging the same deliveries again changes nothing.
    """
    cols = registry.columns("hired_employees")
    stored = stored.select(*cols)
    newest = delivered.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("arrived_at", "delivery_id", "line_no")).alias("_row")).select("_row.*")
    nameless = delivered.where(F.col("id").isNull()).select(*cols).distinct()
    held = stored.where(F.col("id").isNull()).select(*[F.col(c).alias(f"_{c}") for c in cols])
    added = nameless.join(held, [nameless[c].eqNullSafe(held[f"_{c}"]) for c in cols[1:]], "left_anti")
    return stored.join(newest.select("id"), "id", "left_anti").select(*cols).unionByName(newest).unionByName(added)


def run_upsert_csv_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged table and return it."""
    root = run_folder(spark, "upsert_csv_hires")
    delivered = DeliveryLoad(_deliveries(spark, folder), f"{root}/parsed_lines").rows("hired_employees")
    merged = merged_hires(read_table(spark, folder, "hired_employees"), delivered)
    return write_parquet(spark, merged, f"{root}/hired_employees")
