"""Running a caller's SQL over the registered tables.

The registered tables of a folder become temporary views under their own
names, and the text runs through Spark SQL, so Catalyst plans it like any
other job (pruning, pushdown, join choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid import registry
from talentgrid.plans import reference_sql
from talentgrid.sources.tables import read_table


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Expose the registered tables of a folder as temporary views; returns their names."""
    for table in registry.table_names():
        read_table(spark, folder, table).createOrReplaceTempView(table)
    return registry.table_names()


def run_sql(spark: SparkSession, folder: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text (with optional named parameters) over the registered tables of a folder."""
    register_views(spark, folder)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def run_registered_sql(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Run a caller's SQL; without one, the stored statement of hires per department and year."""
    return run_sql(spark, folder, sql or reference_sql("run_registered_sql"))
