"""Data-quality checks over the registered tables.

Nothing in the stored tables is unique: dimension ids repeat, whole hire rows
repeat, one employee id can carry different rows, and hires point at ids no
dimension holds. These jobs make each of those visible before backups and
reports run. Each is one or two aggregations; the partial (map-side)
aggregation collapses repeated keys before the shuffle, so a key holding a
large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.operators.aggregates import group_copies
from talentgrid.sinks.tables import write_parquet
from talentgrid.sources.tables import read_registered, read_table

HIRE_COLUMNS = registry.columns("hired_employees")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_hire_keys(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Non-null department and job ids on hires that no dimension row holds, with their hire rows."""
    frames = []
    for kind, key, dim in (("department", "department_id", departments), ("job", "job_id", jobs)):
        per_key = hires.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("hires")
        )
        known = dim.where(F.col("id").isNotNull()).select(F.col("id").alias("key_value"))
        orphans = per_key.join(known, "key_value", "left_anti")
        frames.append(orphans.select(F.lit(kind).alias("kind"), "key_value", "hires"))
    return _union_all(frames)


def duplicate_dimension_ids(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension ids on two or more rows, with the number of distinct labels they carry."""
    frames = []
    for table, dim in (("departments", departments), ("jobs", jobs)):
        label = registry.label_column(table)
        grouped = dim.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(label)).alias("labels")
        )
        frames.append(grouped.where(F.col("rows") >= 2).select(F.lit(table).alias("table_name"), "id", "rows", "labels"))
    return _union_all(frames)


def duplicate_hire_rows(hires: DataFrame) -> DataFrame:
    """Whole hire rows stored more than once, with their number of copies."""
    return group_copies(hires, HIRE_COLUMNS).where(F.col("copies") >= 2)


def hire_id_conflicts(hires: DataFrame) -> DataFrame:
    """Employee ids carrying two or more distinct hire rows."""
    distinct_rows = group_copies(hires.where(F.col("id").isNotNull()), HIRE_COLUMNS)
    per_id = distinct_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows")
    )
    return per_id.where(F.col("variants") >= 2)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per registered table and column: rows, nulls, and sentinel values (-1 or 'Null')."""
    frames = []
    for table in registry.table_names():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for column, kind in registry.REGISTRY[table]:
            sentinel = registry.INT_SENTINEL if kind == registry.INT else registry.STR_SENTINEL
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"n__{column}"))
            aggs.append(F.count_if(F.col(column) == F.lit(sentinel)).alias(f"s__{column}"))
        one_row = df.agg(*aggs)
        stacked = ", ".join(
            f"'{c}', n__{c}, s__{c}" for c in registry.columns(table)
        )
        n = len(registry.columns(table))
        frames.append(
            one_row.selectExpr(
                f"'{table}' AS table_name", "rows",
                f"stack({n}, {stacked}) AS (column_name, nulls, sentinels)",
            ).select("table_name", "column_name", "rows", "nulls", "sentinels")
        )
    return _union_all(frames)


def shared_labels(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Department names and job titles held by two or more distinct ids."""
    frames = []
    for table, dim in (("departments", departments), ("jobs", jobs)):
        label = registry.label_column(table)
        kept = dim.where(F.col("id").isNotNull() & F.col(label).isNotNull())
        grouped = kept.groupBy(F.col(label).alias("label")).agg(F.count_distinct("id").alias("ids"))
        frames.append(grouped.where(F.col("ids") >= 2).select(F.lit(table).alias("table_name"), "label", "ids"))
    return _union_all(frames)


def dedupe_hired_employees(hires: DataFrame) -> DataFrame:
    """One row per distinct hire row (all five columns, nulls equal to nulls)."""
    return hires.select(*HIRE_COLUMNS).distinct()


def registered_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct non-null ids and null ids of each registered table."""
    frames = [
        tables[t].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
        ).select(F.lit(t).alias("table_name"), "rows", "distinct_ids", "null_ids")
        for t in registry.table_names()
    ]
    return _union_all(frames)


# -- jobs over a folder of stored tables ---------------------------------------------------


def run_orphan_hire_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_registered(spark, folder)
    return orphan_hire_keys(t["hired_employees"], t["departments"], t["jobs"])


def run_duplicate_dimension_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = read_registered(spark, folder)
    return duplicate_dimension_ids(t["departments"], t["jobs"])


def run_duplicate_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_hire_rows(read_table(spark, folder, "hired_employees"))


def run_hire_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return hire_id_conflicts(read_table(spark, folder, "hired_employees"))


def run_column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_profile(read_registered(spark, folder))


def run_shared_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = read_registered(spark, folder)
    return shared_labels(t["departments"], t["jobs"])


def run_registered_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return registered_table_counts(read_registered(spark, folder))


def run_dedupe_hired_employees(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated hires table and return it as written."""
    from talentgrid.session import run_folder

    deduped = dedupe_hired_employees(read_table(spark, folder, "hired_employees"))
    target = output or f"{run_folder(spark, 'dedupe_hired_employees')}/hired_employees"
    return write_parquet(spark, deduped, target)


def hire_time_formats(hires: DataFrame) -> DataFrame:
    """Hire-time text shapes (digits shown as 9) with their row counts and how many rows are unreadable."""
    from talentgrid.functions.hire_time import is_unreadable

    shape = F.regexp_replace(F.col("datetime"), r"\d", "9")
    return hires.groupBy(shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_unreadable(F.col("datetime"))).alias("unreadable"),
        F.min("datetime").alias("example"),
    )


def run_hire_time_formats(spark: SparkSession, folder: str) -> DataFrame:
    return hire_time_formats(read_table(spark, folder, "hired_employees"))
