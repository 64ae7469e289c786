"""Session settings and run folders.

Jobs that write (snapshots, loaded rows, verdict and quarantine tables,
stream checkpoints) need a shared folder every executor can reach. It is taken
from the session's ``spark.checkpoint.dir``; on a cluster that setting names
shared storage. Each run gets its own sub-folder, so runs never overwrite each
other.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; name a shared folder for job outputs"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{shared_folder(spark)}/talentgrid/{job}/{stamp}_{uuid.uuid4().hex[:8]}"


@contextlib.contextmanager
def duplicate_json_keys_allowed(spark: SparkSession):
    """Let JSON parsing into variants keep the last value of a repeated key.

    The setting is read when a plan is built, so it only needs to hold while
    the DataFrame is defined.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def recommended_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings these jobs are planned for on a large cluster.

    Adaptive execution re-plans joins from measured sizes (broadcasting only a
    side that turned out small), splits skewed partitions of a join (a hot
    department or delivery), and coalesces small shuffle partitions. The
    shuffle partition count is a starting point sized for terabytes; adaptive
    execution shrinks it for small stages.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
