"""Avro snapshot files.

Spark's built-in Avro source is addressed by its class name here, so it works
whether or not the short name ``avro`` is registered in the deployment.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from talentgrid import registry

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, table: str) -> None:
    """Write rows as an Avro record named after the table, with required fields from the registry."""
    (
        df.select(*registry.columns(table))
        .write.format(AVRO_FORMAT)
        .option("avroSchema", json.dumps(registry.avro_schema(table)))
        .mode("errorifexists")
        .save(path)
    )


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an Avro container (or a folder of them), with the file's own schema."""
    return spark.read.format(AVRO_FORMAT).load(path)
