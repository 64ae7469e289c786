"""Snapshot object names: ``backups/<table>_<yyyyMMdd>_<HHmmss>.avro``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentgrid import registry

SNAPSHOT_FOLDER = "backups"
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Table part is lower-case letters and underscores; the stamp is 8 + 6 digits.
SNAPSHOT_PATTERN = r"^backups/([a-z_]+)_(\d{8})_(\d{6})\.avro\z"


def snapshot_table(name: Column) -> Column:
    """The table a snapshot name encodes, or NULL for any other object."""
    return F.when(name.rlike(SNAPSHOT_PATTERN), F.regexp_extract(name, SNAPSHOT_PATTERN, 1))


def snapshot_stamp(name: Column) -> Column:
    """The run stamp a snapshot name encodes, as ``timestamp_ntz`` (no zone)."""
    day = F.regexp_extract(name, SNAPSHOT_PATTERN, 2)
    clock = F.regexp_extract(name, SNAPSHOT_PATTERN, 3)
    wall = F.format_string(
        "%s-%s-%s %s:%s:%s",
        F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2),
        F.substring(clock, 1, 2), F.substring(clock, 3, 2), F.substring(clock, 5, 2),
    )
    return F.when(name.rlike(SNAPSHOT_PATTERN), wall.try_cast("timestamp_ntz"))


def is_registered_snapshot(name: Column) -> Column:
    return F.coalesce(snapshot_table(name).isin(*registry.table_names()), F.lit(False))


def snapshot_path(table: str, stamp: str) -> str:
    """Object name of a table's snapshot for one run stamp."""
    return f"{SNAPSHOT_FOLDER}/{table}_{stamp}.avro"


def strip_prefix(name: Column, prefix: str) -> Column:
    """The object name without a leading folder prefix, when it has one."""
    return F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
