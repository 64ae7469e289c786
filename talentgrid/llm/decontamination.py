"""Finding benchmark items inside training documents.

Runs of four words of the benchmark items are looked up in every document.
Where some occur, the passage around them is kept as word hashes. Items and
passages that share a run are then paired, so a copy of an item is found
wherever one run survived. Smith-Waterman alignment of the words scores each
pair, which finds copies with words changed, added or left out.

A stock phrase, a run that many items hold, would pair each of them with every
passage that holds it. There, the passage must also hold one of the item's
telling words. These are its rarest words, so many that a passage without any
of them has too few of the item's words to reach the wanted similarity. No copy
is lost by that.

Only two bitmaps of bounded size are sent to all executors; the benchmark may
have any size. Case doesn't matter. Null and empty texts and items shorter than
four words match nothing. Repeated rows give one result row per document and
item. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.llm.bitmaps import maybe_in, value_bitmap
from talentgrid.llm.staging import staged
from talentgrid.llm.words import shingles, slices, words_of
from talentgrid.sources.tables import read_table

RUN_WORDS = 4
STOCK_ITEMS = 8
SIMILARITY = 0.5
UPPER_HALF = np.uint64(32)


def short_hashes(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to tell the words of two short texts apart."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def item_runs(items: DataFrame) -> DataFrame:
    """`item_id`, its `item_words` as hashes, and its `runs` of words in order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(pc.utf8_lower(batch.column("text")))
            hashes = words.hashes()
            runs, at = shingles(hashes, words.first, RUN_WORDS)
            yield pa.record_batch({
                "item_id": batch.column("item_id"),
                "item_words": pa.ListArray.from_arrays(words.first.astype(np.int32), short_hashes(hashes)),
                "runs": pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), runs.view(np.int64)),
            })

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        hashed, "item_id long, item_words array<int>, runs array<long>")


def passages(docs: DataFrame, flags: np.ndarray, reach: int, upper_flags: np.ndarray) -> DataFrame:
    """Stretches of documents around flagged runs, with `reach` more words on both sides.

    Flagged runs at most `reach` words apart share a passage. `first_word` is
    the place of its first word in the document. Most flags in long texts are
    set by chance, so a passage is kept only if `upper_flags`, made from the
    upper halves of the items' runs, has one of its runs too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(pc.utf8_lower(part.column("text")))
                hashes = words.hashes()
                runs, at = shingles(hashes, words.first, RUN_WORDS)
                hit = maybe_in(flags, runs)
                runs, at = runs[hit], at[hit]
                if not len(at):
                    continue
                owner = np.searchsorted(words.first, at, "right") - 1
                opens = np.flatnonzero(np.append(True, (np.diff(at) > reach) | (np.diff(owner) > 0)))
                closes = np.append(opens[1:], len(at))
                known = maybe_in(upper_flags, runs >> UPPER_HALF)
                held = np.logical_or.reduceat(known, opens)
                if not held.any():
                    continue
                opens, closes = opens[held], closes[held]
                text, short = owner[opens], short_hashes(hashes)
                low = np.maximum(at[opens] - reach, words.first[text])
                high = np.minimum(at[closes - 1] + RUN_WORDS + reach, words.first[text + 1])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(text)),
                    "first_word": low - words.first[text],
                    "words": pa.array([short[a:b] for a, b in zip(low, high)], pa.list_(pa.int32())),
                    "runs": pa.array([np.unique(runs[a:b][known[a:b]]).view(np.int64) for a, b in zip(opens, closes)], pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, first_word long, words array<int>, runs array<long>")


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score (match 2, mismatch and gap -1) and the place after its last passage word."""
    place = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + place) - place
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def aligned(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of at least the given similarity; those with too few words in common for it aren't aligned."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, scores, ends = [], [], []
            for place, (item, passage) in enumerate(zip(batch.column("item_words"), batch.column("words"))):
                item, passage = item.values.to_numpy(), passage.values.to_numpy()
                if np.isin(item, passage).sum() / len(item) < similarity:
                    continue
                score, end = alignment(item, passage)
                kept.append(place)
                scores.append(score / (2 * len(item)))
                ends.append(end)
            part = batch.take(pa.array(kept, pa.int64()))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "item_id": part.column("item_id"),
                                   "similarity": pa.array(scores, pa.float64()),
                                   "end_word": pc.add(part.column("first_word"), pa.array(ends, pa.int64()))})

    scored = pairs.mapInArrow(align, "doc_id long, item_id long, similarity double, end_word long")
    return scored.where(F.col("similarity") >= similarity)


def telling_words(items: DataFrame, similarity: float) -> DataFrame:
    """`item_id` and `word`: the rarest words of each item, of which every passage similar enough holds one.

    A similarity of s takes at least s times the item's words, so a passage
    can lack all but that many, less one.
    """
    length = F.size("item_words")
    words = items.select("item_id", (length - F.ceil(similarity * length - 1e-6) + 1).alias("telling"),
                         F.posexplode("item_words").alias("place", "word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("held_by"))
    rarest = Window.partitionBy("item_id").orderBy("held_by", "place")
    ranked = words.join(frequency, "word").withColumn("rank", F.row_number().over(rarest))
    return ranked.where("rank <= telling").select("item_id", "word").distinct()


def shared_runs(found: DataFrame, items: DataFrame, similarity: float, stock_items: int = STOCK_ITEMS) -> DataFrame:
    """`doc_id`, `first_word` and `item_id` of passages and items with a common run that can be similar enough."""
    item_run = items.select("item_id", F.explode("runs").alias("run")).distinct()
    stock = item_run.groupBy("run").agg(F.count("*").alias("held_by")).where(F.col("held_by") > stock_items).select("run")
    held = found.select("doc_id", "first_word", "words", F.explode("runs").alias("run"))
    plain = held.join(item_run.join(stock, "run", "left_anti"), "run")

    stock_run = item_run.join(stock, "run")
    telling = stock_run.join(telling_words(items.join(stock_run, "item_id", "left_semi"), similarity), "item_id")
    worded = held.join(stock, "run").select("doc_id", "first_word", "run", F.explode(F.array_distinct("words")).alias("word"))
    pair = ["doc_id", "first_word", "item_id"]
    return plain.select(*pair).unionAll(worded.join(telling, ["run", "word"]).select(*pair)).distinct()


def contaminated_documents(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id`, `item_id`, `similarity` and `end_word` for every benchmark item that a document holds.

    The similarity is the alignment's score over that of an exact copy. `docs`
    needs `doc_id` and `text`, `items` needs `item_id` and `text`.
    """
    known = staged(item_runs(items).where("size(runs) > 0"), "benchmark_runs")
    reach = known.agg(F.max(F.size("item_words"))).first()[0] or 0
    runs = known.select(F.explode("runs").alias("run"))
    upper = runs.select(F.shiftrightunsigned("run", int(UPPER_HALF)).alias("upper"))
    found = staged(passages(docs, value_bitmap(runs), reach, value_bitmap(upper, bits_per_value=256)), "benchmark_passages")

    pairs = shared_runs(found, known, similarity)
    texts = pairs.join(found.select("doc_id", "first_word", "words"), ["doc_id", "first_word"])
    scored = aligned(texts.join(known.select("item_id", "item_words"), "item_id"), similarity)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", "best.end_word")


def clean_documents(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = contaminated_documents(docs, items, similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def run_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of the folder's `benchmark` table inside its `documents`."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
