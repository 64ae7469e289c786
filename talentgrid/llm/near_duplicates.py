"""Near-duplicate documents by consistent weighted sampling.

A text is the multiset of its runs of five words. A run weighs less the more
documents hold it (TF-IDF); the weight stays between `LEAST_WEIGHT` and 1, so
that a large group of copies, which makes its own phrases common, still counts
as alike. Document frequencies are counted over all documents in a table of
fixed size that runs are hashed into.

Improved consistent weighted sampling draws samples that two texts share with a
probability equal to their weighted Jaccard similarity. Samples are banded;
texts that share a band are compared exactly, and those at or above the
threshold are linked. Links join documents into classes.

In each bucket, texts are first compared with its smallest and its largest id,
which is every pair in a bucket of three. Larger buckets whose texts aren't all
in one class by then are open. Of two open texts that are alike, the rarest runs
hold a common one. For each such run, a text is compared with the
`NEIGHBOURS` texts that were changed least, by the weight of their rarer runs: all
texts for most runs, and the closest to the common origin in a large group of
copies. That joins large groups without pairing all their texts. What is still
open then is compared in full: all texts of different classes that share a more
frequent run and can reach the threshold. So no link is lost, and texts that only
share a long passage aren't compared with each other.

Equal texts are one text throughout, so copies cost nothing extra. Texts
without words are alike to none; texts shorter than a run are alike only to
equal texts. Null ids form no class unless an equal text has one. Rows that
repeat an id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.llm.bitmaps import maybe_in, value_bitmap
from talentgrid.llm.components import linked_classes
from talentgrid.llm.staging import staged
from talentgrid.llm.words import mixed, range_hashes, shingles, slices, words_of
from talentgrid.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
BAND_SAMPLES = 4
LEAST_WEIGHT = 0.9
NEIGHBOURS = 16
RECENT_RUNS = 16
BLOCK = 512
COUNTERS = 1 << 16

_SLICE_BYTES = 1 << 18


def text_elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word runs of each text, its second, third ... copy of a run counting as another element.

    Returns the elements as 32-bit values, the bounds of each text's elements,
    and a hash of each text's bytes.
    """
    words = words_of(pc.utf8_lower(texts))
    runs, at = shingles(words.hashes(), words.first, RUN_WORDS)
    owner = words.owner[at]
    whole = range_hashes(words.data, words.offsets[:-1], words.offsets[1:])
    short = np.flatnonzero((words.counts > 0) & (words.counts < RUN_WORDS))
    runs, owner = np.concatenate([runs, whole[short]]), np.concatenate([owner, short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    place = np.arange(len(runs))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))
    elements = (mixed(runs + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    return elements, np.searchsorted(owner, np.arange(len(texts) + 1)), whole


def element_weights(docs: DataFrame, counters: int = COUNTERS) -> np.ndarray:
    """The weight of an element by its value modulo `counters`, from its frequency over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(counters, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                elements, _, _ = text_elements(part.column("text"))
                seen += np.bincount(elements % counters, minlength=counters)
        yield pa.record_batch({"seen": pa.array([seen], pa.list_(pa.int64()))})

    counted = docs.select("text").mapInArrow(count, "seen array<long>")
    rows = counted.select(F.posexplode("seen").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(counters, np.float64)
    for row in rows:
        seen[row.at] = row.n
    texts = max(docs.count(), 2)
    frequency = np.clip(seen - np.median(seen), 1, texts)  # other elements in the same counter are about the median
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * (1 - np.log(frequency) / np.log(texts))).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """n evenly spaced quantiles of the Gamma(2, 1) distribution, whose distribution function is 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


class Sampler:
    """Draws the banded samples of weighted element sets."""

    def __init__(self, weights: np.ndarray, bands: int = BANDS, band_samples: int = BAND_SAMPLES):
        self.log_weights = np.log(weights)
        self.bands, self.band_samples = bands, band_samples
        self.r = _gamma_quantiles(1 << 12).astype(np.float32)
        self.log_c = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)
        self.factors = mixed(np.arange(1, bands * band_samples + 1, dtype=np.uint64)) | np.uint64(1)

    def bands_of(self, elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for every set between neighbouring bounds; no set may be empty."""
        log_w = self.log_weights[elements % len(self.log_weights)]
        keys = mixed(elements.astype(np.uint64))
        samples = np.empty((len(self.factors), len(bounds) - 1), np.uint64)
        for j, factor in enumerate(self.factors):
            z = keys * factor
            z ^= z >> np.uint64(32)
            r = self.r[z & np.uint64(0xFFF)]
            beta = ((z >> np.uint64(12)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
            step = np.floor(log_w / r + beta)
            log_a = self.log_c[(z >> np.uint64(36)) & np.uint64(0xFFFF)] - r * (step - beta + 1) + np.float32(64)
            drawn = (elements + step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)).astype(np.uint64)
            ranked = (log_a.view(np.uint32).astype(np.uint64) << np.uint64(32)) | drawn
            samples[j] = np.minimum.reduceat(ranked, bounds[:-1]) & np.uint64(0xFFFFFFFF)
        grouped = samples.reshape(self.bands, self.band_samples, -1)
        out = mixed(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None] + np.zeros_like(grouped[:, 0])
        for k in range(self.band_samples):
            out = mixed(out + grouped[:, k])
        return out.T


def band_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`doc_id`, two hashes of the text (`copy`, `copy2`), and its `bands`; a text without words has no bands."""
    sampler = Sampler(weights)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                elements, bounds, whole = text_elements(part.column("text"))
                filled = np.diff(bounds) > 0
                keys = sampler.bands_of(elements, np.append(bounds[:-1][filled], len(elements)))
                per_text = np.concatenate([[0], np.cumsum(filled * sampler.bands)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "copy": part.column("copy"), "copy2": whole.view(np.int64),
                    "bands": pa.ListArray.from_arrays(per_text, keys.ravel().view(np.int64)),
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.lower("text")).alias("copy"), "text")
    return rows.mapInArrow(band, "doc_id long, copy long, copy2 long, bands array<long>")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs `a` > `b` of ids that share a band, each text with the ends of its buckets."""
    members = texts.select("doc_id", F.explode("bands").alias("bucket"))
    ends = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    pairs = members.join(ends, "bucket").select("doc_id", F.explode(F.array("low", "high")).alias("other"))
    return pairs.where("doc_id <> other").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def run_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`id` and `elements` of the texts with the given ids.

    Other texts are passed over by a bitmap of the ids, so only these move.
    """
    wanted = value_bitmap(ids)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted, batch.column("doc_id").to_numpy())))
            for part in slices(batch, "text"):
                elements, bounds, _ = text_elements(part.column("text"))
                offsets = pa.py_buffer((bounds * 4).astype(np.int32))
                sets = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, pa.py_buffer(elements)])
                yield pa.record_batch({"id": part.column("doc_id"), "elements": sets})

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return staged(texts.mapInArrow(split, "id long, elements binary").dropDuplicates(["id"]), "word_runs")


def compare_pairs(sets: DataFrame, pairs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs with the weighted Jaccard `similarity` of their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                both = []
                for side in ("elements_a", "elements_b"):
                    sets = part.column(side).to_pylist()
                    values = np.frombuffer(b"".join(sets), np.uint32)
                    pair = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) // 4 for s in sets])
                    both.append((pair << np.uint64(32)) | values)
                keys = np.sort(np.concatenate(both))
                weight = weights[(keys & np.uint64(0xFFFFFFFF)) % np.uint64(len(weights))].astype(np.float64)
                pair = (keys >> np.uint64(32)).astype(np.int64)
                total = np.bincount(pair, weight, minlength=len(part))
                twice = np.flatnonzero(keys[1:] == keys[:-1])
                shared = np.bincount(pair[twice], weight[twice], minlength=len(part))
                yield pa.record_batch({"a": part.column("a"), "b": part.column("b"),
                                       "similarity": shared / np.maximum(total - shared, 1e-9)})

    joined = pairs.join(sets.toDF("a", "elements_a"), "a").join(sets.toDF("b", "elements_b"), "b")
    return joined.select("a", "b", "elements_a", "elements_b").mapInArrow(compare, "a long, b long, similarity double")


def open_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """`doc_id`, `class_id` and `bands` of the texts in buckets of more than three that aren't all in one class.

    Only the bands of such buckets are returned.
    """
    classes = linked_classes(links)
    classed = texts.select("doc_id", "bands").join(classes, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.explode("bands").alias("bucket"))
    unsettled = classed.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("class_id").alias("low"), F.max("class_id").alias("high")
    ).where("members > 3 and low < high").select("bucket")
    members = classed.join(unsettled, "bucket")
    return staged(members.groupBy("doc_id", "class_id").agg(F.collect_set("bucket").alias("bands")), "open_texts")


def rarest_runs(sets: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """`id`, `element`, and the text's weight in all (`whole`) and from this element on (`rest`), rare elements first.

    Elements are left out once less than the similarity's share is left. Of two
    texts at or above the similarity, the first common element is among these in both.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rest, whole = [np.zeros(0, np.uint32)], [np.zeros(0)], []
            for held in batch.column("elements"):
                elements = np.frombuffer(held.as_py(), np.uint32)
                weight = weights[elements % len(weights)].astype(np.float64)
                order = np.lexsort((mixed(elements.astype(np.uint64)), -weight))
                left = weight.sum() - np.cumsum(weight[order]) + weight[order]
                early = left >= similarity * weight.sum() - 1e-6
                found.append(elements[order[early]])
                rest.append(left[early])
                whole.append(weight.sum())
            owner = np.repeat(np.arange(batch.num_rows), [len(rare) for rare in found[1:]])
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(owner)), "element": pa.array(np.concatenate(found).astype(np.int64)),
                "whole": pa.array(np.array(whole)[owner] if len(owner) else np.zeros(0)), "rest": pa.array(np.concatenate(rest))})

    return sets.mapInArrow(first, "id long, element long, whole double, rest double")


def recent_runs(sets: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The rarest runs, each with the text's `RECENT_RUNS` runs before it (`recent`)."""
    before = Window.partitionBy("id").orderBy(F.col("rest").desc()).rowsBetween(-RECENT_RUNS, -1)
    return staged(rarest_runs(sets, weights, similarity).withColumn("recent", F.collect_list("element").over(before)), "rarest_runs")


def _within_reach(similarity: float) -> Column:
    """Whether two texts can reach the similarity if they have no rarer run in common."""
    return F.least("rest", "other_rest") * (1 + similarity) >= (F.col("whole") + F.col("other_whole")) * similarity - 1e-6


def neighbour_pairs(texts: DataFrame, runs: DataFrame, similarity: float, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Pairs `a` > `b` of different classes that share a rare run and can reach the similarity.

    Every text is paired with the `neighbours` texts that hold the least besides
    the run and what is more common, which is all of them for most runs;
    `crowded_pairs` has the others. Copies of one text that are alike are also like
    the copy that was changed least. Texts that are alike share many runs. A pair is
    passed over where one of the text's recent runs has brought it up already.
    """
    rare_first = Window.partitionBy("id").orderBy(F.col("rest").desc())
    runs = runs.join(texts.select(F.col("doc_id").alias("id"), "class_id"), "id")
    least_changed = Window.partitionBy("element").orderBy((F.col("rest") / F.col("whole")).desc(), "id")
    near = runs.withColumn("place", F.row_number().over(least_changed)).where(F.col("place") <= neighbours).select(
        "element", F.col("id").alias("other"), F.col("class_id").alias("of"), F.col("whole").alias("other_whole"), F.col("rest").alias("other_rest"),
        F.lag("element", 1, -1).over(rare_first).alias("last_near"))
    new = ~F.array_contains("recent", F.col("last_near"))
    pairs = runs.join(near, "element").where((F.col("class_id") != F.col("of")) & _within_reach(similarity) & new)
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def crowded_pairs(texts: DataFrame, runs: DataFrame, similarity: float, neighbours: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """All pairs `a` > `b` of different classes that can reach the similarity and share a run of more than `neighbours` texts.

    `runs` are those that `neighbour_pairs` was given. The holders of a run are dealt
    into blocks of about `block` texts, and every two blocks meet on their own, so
    that a frequent run is the work of many tasks.
    """
    crowded = runs.groupBy("element").agg(F.count("*").alias("holders")).where(F.col("holders") > neighbours).select("element")
    held = runs.join(texts.select(F.col("doc_id").alias("id"), "class_id"), "id").join(crowded, "element", "left_semi")
    mixed_runs = held.groupBy("element").agg(
        F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.min("class_id").alias("low"), F.max("class_id").alias("high")
    ).where("low < high").select("element", "blocks")
    held = held.join(mixed_runs, "element").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    one = held.select("element", "id", "class_id", "whole", "rest", "recent", F.col("own").alias("row"), F.explode(every).alias("column"))
    other = held.select("element", F.col("id").alias("other"), F.col("class_id").alias("of"), F.col("whole").alias("other_whole"),
                        F.col("rest").alias("other_rest"), F.col("recent").alias("other_recent"), F.explode(every).alias("row"), F.col("own").alias("column"))
    new = ~F.arrays_overlap("recent", "other_recent")
    pairs = one.join(other, ["element", "row", "column"]).where(
        (F.col("id") > F.col("other")) & (F.col("class_id") != F.col("of")) & _within_reach(similarity) & new)
    return pairs.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()


def similar_pairs(docs: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links `a`, `b` that join all texts which share a band and reach the similarity, directly or through others."""

    def linked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
        return staged(compare_pairs(sets, pairs, weights).where(F.col("similarity") >= similarity).select("a", "b"), "similar_pairs")

    pairs = staged(candidate_pairs(texts), "candidate_pairs")
    links = linked(run_sets(docs, pairs.select(F.explode(F.array("a", "b")))), pairs)
    unsettled = open_texts(texts, links)
    if unsettled.isEmpty():
        return links
    sets = run_sets(docs, unsettled.select("doc_id"))
    runs = recent_runs(sets, weights, similarity)
    links = links.unionAll(linked(sets, staged(neighbour_pairs(unsettled, runs, similarity), "candidate_pairs")))
    unsettled = open_texts(texts, links)
    if unsettled.isEmpty():
        return links
    return links.unionAll(linked(sets, staged(crowded_pairs(unsettled, runs, similarity), "candidate_pairs")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id`, `class_id` (the smallest id of its class) and `kept` (whether it is that one), for every document."""
    weights = element_weights(docs)
    banded = staged(band_documents(docs, weights), "text_bands")
    texts = banded.where("size(bands) > 0").groupBy("copy", "copy2", "bands").agg(F.min("doc_id").alias("doc_id"))
    texts = staged(texts.where("doc_id is not null"), "distinct_texts")
    classes = linked_classes(similar_pairs(docs, texts, weights, similarity))
    named = texts.join(classes, texts.doc_id == classes.member, "left").select(
        "copy", "copy2", F.coalesce("class_id", "doc_id").alias("class_id"))
    found = banded.select("doc_id", "copy", "copy2").join(named, ["copy", "copy2"], "left")
    class_id = F.coalesce("class_id", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), F.coalesce(class_id == F.col("doc_id"), class_id.isNull()).alias("kept"))


def distinct_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of every class, with all its columns."""
    dropped = near_duplicate_classes(docs, similarity).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the folder's `documents` table."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
