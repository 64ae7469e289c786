"""Reading stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Registered tables are read with the
registry's schema, so a folder that stores ``int`` columns narrower than 64
bits still yields ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of a folder; registered tables come back in registry order and types."""
    df = spark.read.parquet(table_path(folder, table))
    if table in registry.REGISTRY:
        df = df.select(
            [F.col(c).cast(registry.spark_schema(table)[c].dataType).alias(c) for c in registry.columns(table)]
        )
    return df


def read_registered(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All registered tables of a folder, by name."""
    return {t: read_table(spark, folder, t) for t in registry.table_names()}


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A whole table from the session catalog (the stored-table form of a read)."""
    return spark.table(table)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """A whole database table over JDBC, split into ranges of a numeric column when given."""
    reader = spark.read.options(**properties)
    if partition_column:
        return reader.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions)
    return reader.jdbc(url, table)


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the Parquet tables stored in a folder (``<name>.parquet`` entries)."""
    return [n.removesuffix(".parquet") for n in entry_names(spark, folder) if n.endswith(".parquet")]


def list_catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of a catalog database's tables, leaving out temporary views."""
    return [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# A backlog is read in micro-batches of at most so many files.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a table's Parquet files, oldest first, at most ``files_per_batch`` in a micro-batch.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams the table folder filtered to that file's name.
    """
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
