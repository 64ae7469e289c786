"""Writing intermediate tables to shared storage, so lost executors never lose finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from talentgrid.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the cluster's shared folder and return a scan of what was written.

    The lineage ends at the written files: later steps that run again after an
    executor is lost read them instead of repeating the work before.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
