"""Mixing sources to target weights.

A document's size is its number of words. Every source gets a share of all
words by its weight, at most `max_repeats` times its own words; what a source
cannot take is shared out again among the others by weight.

The words to take are cut into equal blocks, and the blocks are given to sources
by the highest quotients of Sainte-Laguë (weight / 1, / 3, / 5 ...), so every
source gets a whole number of blocks. Documents are dealt to shards by a hash of
their id. A source's words are handed to its shards by running totals, so what
rounding takes from one shard goes to the next, and a source meets its target
however many shards there are. Its words in a shard lie on a ring in a seeded
order; they are taken from a seeded starting point onwards, going round again
where it must give more than it has.

Everything runs on column functions. No step needs all documents of a source
in one task: running totals are kept per source and shard.

Null and empty texts have size 0 and are never taken. A null source is a source
of its own, last in order. Repeated ids are separate documents. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.llm.staging import staged
from talentgrid.sources.tables import read_table

BLOCK_WORDS = 1
SHARD_WORDS = 250_000
MAX_REPEATS = 3
SEED = 20

_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none. Each word shrinks to one letter, which are then counted."""
    letters = F.regexp_replace(F.btrim(text, F.lit(_SPACES)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`source`, `source_size` and `target` for each source of a table with `source` and `size`.

    Sources take the weights in turn, in code-point order. The targets add up
    to all words. With sources ordered by limit over weight, the words per unit
    of weight that would be left if all earlier sources stood at their limit
    peak exactly where the limits stop binding; that peak is the common level.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    level = (
        F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit")
    ) / F.sum("weight").over(onwards)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def block_quotas(cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole numbers of blocks for each source in each shard, by the highest quotients.

    `cells` has `shard`, `source` and `share`, the words wanted of a source in a
    shard. Only quotients near the deciding one are compared: for S sources and
    H blocks, a source surely gets what rounding gives it at H - S/2 blocks in
    all, and never more than rounding gives it at H + S/2.
    """
    shard = Window.partitionBy("shard")
    blocks, sources, total = F.col("blocks"), F.col("sources"), F.col("total")
    sure = F.greatest(F.lit(0), F.floor(F.col("share") * (blocks - sources / 2) / total + 0.5))
    most = F.floor(F.col("share") * (blocks + sources / 2) / total + 0.5) + 1
    ranked = (
        cells.where("share > 0")
        .withColumn("total", F.sum("share").over(shard))
        .withColumn("blocks", F.round(total / block_words).cast("long"))
        .withColumn("sources", F.count("*").over(shard))
        .withColumn("sure", sure)
        .withColumn("open", blocks - F.sum("sure").over(shard))
        .withColumn("seat", F.explode(F.sequence(F.col("sure"), F.greatest(F.col("sure"), most))))
        .withColumn("quotient", F.col("share") / (2 * F.col("seat") + 1))
        .withColumn("place", F.row_number().over(shard.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "seat")))
    )
    return ranked.groupBy("shard", "source").agg(
        (F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("quota")
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document with the words the mix takes of it.

    `docs` needs `doc_id`, `text` and `source`. Returns `doc_id`, `size`, its
    source's `source_size` and `target`, `taken` (words, repeats counted), and
    `copies`: how often the whole document belongs to the mix, counting a
    document where its first word is taken.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shards = max(1, round(words / shard_words))
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))

    targets = source_targets(sized, weights, max_repeats)
    blocks = block_quotas(targets.select(F.lit(0).alias("shard"), "source", F.col("target").alias("share")), block_words)
    granted = F.least(F.coalesce("quota", F.lit(0)) * block_words, max_repeats * F.col("source_size"))
    targets = targets.join(blocks.select(F.col("source").alias("of"), "quota"), F.col("source").eqNullSafe(F.col("of")), "left")
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", granted.alias("granted"))
    same_cell = (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("of"))
    held, wanted = F.col("held"), F.col("wanted")
    up_to = "cast(granted as decimal(18, 0)) * cast({} as decimal(18, 0)) div greatest(source_size, 1)"
    cells = (
        placed.groupBy("shard", "source").agg(F.sum("size").alias("held"))
        .withColumn("running", F.sum("held").over(Window.partitionBy("source").orderBy("shard")))
        .join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("wanted", F.expr(up_to.format("running")) - F.expr(up_to.format("running - held")))
        .withColumn("rounds", F.when(held > 0, F.floor(wanted / held)).otherwise(0))
        .withColumn("rest", wanted - F.col("rounds") * held)
        .withColumn("from", F.when(held > 0, F.pmod(F.xxhash64("shard", "source", F.lit(seed)), held)).otherwise(0))
        .select(F.col("shard").alias("in_shard"), F.col("source").alias("of"), "source_size", "target", "held", "rounds",
                "rest", "from")
    )

    ring = Window.partitionBy("shard", "source").orderBy("order", "doc_id", "size")
    begin, size = F.col("begin"), F.col("size")
    end, stop = begin + size, F.col("from") + F.col("rest")

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(end, high) - F.greatest(begin, low))

    part = overlap(F.col("from"), F.least(stop, held)) + overlap(F.lit(0), stop - held)
    starts_inside = ((begin >= F.col("from")) & (begin < stop)) | (begin < stop - held)
    return (
        placed.withColumn("begin", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)) - size)
        .join(cells, same_cell)
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("rounds") * size + part).cast("long").alias("taken"),
            F.when(size > 0, F.col("rounds") + starts_inside.cast("int")).otherwise(0).cast("int").alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix repeats it."""
    copies = mix_documents(docs, **settings).where("copies > 0").select(F.col("doc_id").alias("id"), "copies").distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("document"))
    return rows.join(copies, "id").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the folder's `documents` table."""
    return mix_documents(read_table(spark, folder, "documents"))
