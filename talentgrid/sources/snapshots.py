"""The backup listing: object names with their creation times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects under a backup folder as ``(name, time_created)`` rows.

    Only file metadata is read; the file contents are never loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )
    prefix = folder.rstrip("/") + "/"
    name = F.regexp_replace(F.col("path"), r"^file:", "")
    # A snapshot written by Spark is a folder of part files; it is one object.
    entry = F.substring_index(F.substring_index(name, prefix, -1), "/", 1)
    return files.groupBy(F.concat(F.lit("backups/"), entry).alias("name")).agg(
        F.max("modificationTime").alias("time_created")
    )
