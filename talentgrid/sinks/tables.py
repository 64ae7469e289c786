"""Writing tables.

Three write modes exist for a stored table: ``append`` adds rows, ``replace``
swaps in a new content, and ``fail`` refuses when the table exists. A replace
never writes over the live data: the new rows go to a fresh folder, are
checked, and only then does the catalog entry switch to it, so a failed write
leaves the old rows in place.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.sources.tables import path_exists, table_path


def write_parquet(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and return the written rows read back."""
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def write_json_lines(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row (null fields kept) and return the rows read back as text."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return spark.read.text(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(spark: SparkSession, table: str, df: DataFrame, location: str) -> DataFrame:
    """Write rows to ``location`` and register them as catalog table ``table``."""
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{location}'")
    return spark.table(table)


@contextlib.contextmanager
def borrowed_tables(spark: SparkSession, folder: str, location: str) -> Iterator[str]:
    """A database, dropped again at the end, whose registered tables are a folder's datasets where they lie.

    Nothing is copied, and dropping the database leaves all files in place.
    Rows of these tables can be read and replaced, but not appended to.
    """
    database = f"talentgrid_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        for table in registry.table_names():
            if not path_exists(spark, table_path(folder, table)):
                continue
            fields = registry.spark_schema(table).toDDL()
            spark.sql(f"CREATE TABLE {database}.{table} ({fields}) USING parquet LOCATION '{table_path(folder, table)}'")
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """The files a catalog table holds now, readable also after the table is dropped from the catalog."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where(F.col("col_name") == "Location").first()
    return spark.read.schema(spark.table(table).schema).parquet(about["data_type"])


def append_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows to a catalog table, matching columns by name."""
    target = spark.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=False)


def replace_rows(spark: SparkSession, table: str, df: DataFrame, root: str) -> DataFrame:
    """Swap a table's content in one catalog switch; the old rows stay until it succeeds.

    The new rows are written under ``root`` in a folder of their own. If the
    table does not exist yet, it is created there.
    """
    location = f"{root.rstrip('/')}/{table}/v_{uuid.uuid4().hex}"
    if not table_exists(spark, table):
        return create_table(spark, table, df, location)
    columns = spark.table(table).columns
    df.select(*columns).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_quote(table)}")
    return spark.table(table)


def write_if_absent(spark: SparkSession, table: str, df: DataFrame, root: str) -> DataFrame:
    """Create a table from rows, refusing when it already exists."""
    if table_exists(spark, table):
        raise FileExistsError(f"table {table} already exists")
    return create_table(spark, table, df, f"{root.rstrip('/')}/{table}/v_{uuid.uuid4().hex}")


def write_mode(spark: SparkSession, table: str, df: DataFrame, mode: str, root: str) -> None:
    """Write rows in one of the three table write modes."""
    if mode == "append":
        if table_exists(spark, table):
            append_rows(spark, table, df)
        else:
            create_table(spark, table, df, f"{root.rstrip('/')}/{table}/v_{uuid.uuid4().hex}")
    elif mode == "replace":
        replace_rows(spark, table, df, root)
    elif mode == "fail":
        write_if_absent(spark, table, df, root)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str]) -> None:
    """Write rows to a database table over JDBC.

    ``replace`` keeps the table's definition by truncating instead of dropping.
    """
    writer = df.write.options(**properties)
    if mode == "replace":
        writer.option("truncate", "true").jdbc(url, table, mode="overwrite")
    elif mode == "fail":
        writer.jdbc(url, table, mode="errorifexists")
    else:
        writer.jdbc(url, table, mode="append")
