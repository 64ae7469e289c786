"""Placing documents on shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard ranks all slots in an order
of its own and the shards take turns: each claims the first slot in its order
that is still free, until none is. All shards so hold equally many slots, give
or take one, and adding or removing a shard moves few slots between the others.

The table is a constant of the plan: its size is a setting, at most
`MAX_SLOTS`, whatever the data. A document's slot is a hash of its id, so one
broadcast lookup places it, without a shuffle.

Null ids share one slot. Repeated rows get the same shard. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.sources.tables import read_table

SHARDS = 64
SLOTS = 6553
MAX_SLOTS = 1_000_003


def preference_order(name: str, slots: int) -> Iterator[int]:
    """All slots in a shard's own order: a step that is coprime to their prime number visits each once."""
    digest = hashlib.sha256(name.encode()).digest()
    start, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1
    for k in range(slots):
        yield (start + step * k) % slots


def fill_table(names: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the index of the shard that claims it."""
    if not len(names) <= slots <= MAX_SLOTS:
        raise ValueError(f"{len(names)} shards need between {len(names)} and {MAX_SLOTS} slots, not {slots}")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"The number of slots must be prime, not {slots}")
    orders = [preference_order(name, slots) for name in names]
    owner: list[int | None] = [None] * slots
    for turn in range(slots):
        shard = turn % len(names)
        owner[next(slot for slot in orders[shard] if owner[slot] is None)] = shard
    return owner


def lookup_table(spark: SparkSession, names: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows of `slot` and `shard`."""
    owners = F.split(F.lit(",".join(map(str, fill_table(names, slots)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.col("owner").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """All columns of `docs` and its `shard`; a column of that name is replaced."""
    table = lookup_table(docs.sparkSession, [f"shard-{i}" for i in range(shards)], slots)
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    placed = docs.select(F.struct("*").alias("document"), slot.alias("slot")).join(F.broadcast(table), "slot")
    columns = [F.col("document").getField(c).alias(c) for c in docs.columns if c.lower() != "shard"]
    return placed.select(*columns, "shard")


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document in the folder's `documents` table."""
    return shard_documents(read_table(spark, folder, "documents").select("doc_id"))
