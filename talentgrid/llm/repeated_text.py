"""Removing long passages that occur more than once in a corpus, by suffix sorting.

Every byte that lies in a string of `length` bytes occurring at two places or
more is removed. Texts are compared as UTF-8 bytes and matches end with their
text.

A corpus-wide suffix array would need all text in one order. Equal strings
instead meet by an anchor: of all runs of half their length inside them, the one
with the smallest hash. Only strings whose anchor occurs twice can repeat, so
most text never moves. What shares an anchor is sorted together: suffixes that
are long enough, as deep as `length` bytes.

Equal segments count as one, however many documents hold them. If the distinct
segments of one anchor exceed `MAX_GROUP_BYTES`, their strings are spread out and
counted by a 128-bit hash instead, with the same result.

Null texts are empty; a text shorter than `length` keeps everything. Repeated
rows are copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.bitmaps import maybe_in, value_bitmap
from talentgrid.llm.staging import staged
from talentgrid.llm.suffixes import repeated_starts
from talentgrid.llm.words import range_hashes, slices, text_bytes
from talentgrid.sources.tables import read_table

LENGTH = 400
MAX_GROUP_BYTES = 4 << 20

_BUFFER_BYTES = 1 << 19
_RANGES = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every `span` neighbouring values, from running minima of blocks of that size."""
    n = len(values) - span + 1
    blocks = np.concatenate([values, np.full(-len(values) % span, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[span - 1 : span - 1 + n])


def anchors_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the strings of `length` bytes by anchor: anchor hash, first start, last start and text of each group.

    The anchor is the leftmost of the smallest hashes, so equal strings have it at the same distance.
    """
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    places = np.arange(len(data) - half + 1)
    hashes = range_hashes(data, places, places + half)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    anchor = (_lowest((hashes & ~low) | places.astype(np.uint64), length - half + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    anchor, text = anchor[starts], text[starts]
    opens = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))) if len(starts) else starts
    closes = np.append(opens[1:], len(starts)) - 1 if len(starts) else starts
    return hashes[anchor[opens]], starts[opens], starts[closes], text[opens]


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Hashes of the anchors that occur at two places or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"anchor": anchors_of(*text_bytes(part.column("text")), length)[0].view(np.int64)})

    found = docs.select("text").mapInArrow(find, "anchor long")
    return found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")


def segments(docs: DataFrame, anchors: np.ndarray, length: int) -> DataFrame:
    """The stretch of text around each anchor that may repeat, with its place: `row`, `start`, `anchor`, `key`, `segment`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                anchor, first, last, text = anchors_of(data, offsets, length)
                maybe = np.flatnonzero(maybe_in(anchors, anchor))
                anchor, first, last, text = anchor[maybe], first[maybe], last[maybe] + length, text[maybe]
                yield pa.record_batch({
                    "row": part.column("row").take(pa.array(text)), "start": first - offsets[text],
                    "anchor": anchor.view(np.int64), "key": range_hashes(data, first, last).view(np.int64),
                    "segment": pa.array([data[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                })

    return docs.mapInArrow(cut, "row long, start long, anchor long, key long, segment binary")


def _as_ranges(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"from": int(a), "to": int(b)} for a, b in edges.reshape(-1, 2)]


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` bytes lie in any of the ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def repeats_in(texts: list[bytes], length: int) -> np.ndarray:
    """Places, in the joined texts, where a repeated string of `length` bytes starts that lies within one text."""
    sizes = np.array([len(t) for t in texts])
    starts = np.maximum(sizes - length + 1, 0)
    ahead = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(starts) - starts), starts)
    return repeated_starts(np.frombuffer(b"".join(texts), np.uint8), np.arange(len(ahead)) + ahead, length)


def _sorted_repeats(length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def result() -> pa.RecordBatch:
            texts = [row[3] for row in held]
            places = repeats_in(texts, length)
            begins = np.cumsum([0] + [len(t) for t in texts])
            bounds = np.searchsorted(places, begins)
            ranges = []
            for i, (_, _, copies, text) in enumerate(held):
                at = places[bounds[i] : bounds[i + 1]] - begins[i]
                ranges.append([{"from": 0, "to": len(text)}] if copies > 1 else _as_ranges(cover(at, at + length, len(text))))
            return pa.record_batch({"anchor": pa.array([r[0] for r in held], pa.int64()),
                                    "key": pa.array([r[1] for r in held], pa.int64()), "ranges": pa.array(ranges, _RANGES)})

        size, last = 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "copies", "segment"))):
                if size > _BUFFER_BYTES and row[0] != last:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), row[0]
        if held:
            yield result()

    return search


def _spread_strings(length: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, key, copies, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "copies", "segment"))):
                starts = range(len(text) - length + 1)
                hashes = [hashlib.blake2b(text[i : i + length], digest_size=16).digest() for i in starts]
                yield pa.record_batch({"anchor": pa.array([anchor] * len(starts), pa.int64()),
                                       "key": pa.array([key] * len(starts), pa.int64()),
                                       "copies": pa.array([copies] * len(starts), pa.int64()),
                                       "from": pa.array(starts, pa.int64()), "hash": pa.array(hashes, pa.binary())})

    return spread


def repeated_ranges(found: DataFrame, length: int, max_group_bytes: int = MAX_GROUP_BYTES) -> DataFrame:
    """`anchor`, `key` and the repeated byte `ranges` of each distinct segment."""
    distinct = staged(found.groupBy("anchor", "key", "segment").agg(F.count("*").alias("copies")), "distinct_segments")
    large = distinct.groupBy("anchor").agg(F.sum(F.length("segment")).alias("bytes")).where(F.col("bytes") > max_group_bytes)
    large = staged(large.select("anchor"), "large_anchors")
    columns = ["anchor", "key", "copies", "segment"]
    together = distinct.join(large, "anchor", "left_anti").select(columns).repartition("anchor").sortWithinPartitions("anchor")
    by_sorting = together.mapInArrow(_sorted_repeats(length), "anchor long, key long, ranges array<struct<from: long, to: long>>")

    strings = distinct.join(large, "anchor", "left_semi").select(columns).mapInArrow(
        _spread_strings(length), "anchor long, key long, copies long, from long, hash binary")
    twice = strings.groupBy("hash").agg(F.sum("copies").alias("times")).where("times > 1").select("hash")
    span = F.struct(F.col("from").alias("from"), (F.col("from") + length).alias("to"))
    by_counting = strings.join(twice, "hash", "left_semi").groupBy("anchor", "key").agg(F.collect_list(span).alias("ranges"))
    return by_sorting.where("size(ranges) > 0").unionByName(by_counting)


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, max_group_bytes: int = MAX_GROUP_BYTES) -> DataFrame:
    """`doc_id`, `kept` (the bytes left), `n_bytes`, `n_removed` and `n_spans` (removed stretches) of every document."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    anchors = value_bitmap(staged(repeated_anchors(docs, length), "repeated_anchors"))
    found = staged(segments(texts.select("row", "text"), anchors, length), "segments")
    span = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("start")).alias("from"), (r["to"] + F.col("start")).alias("to")))
    places = found.select("row", "start", "anchor", "key").join(repeated_ranges(found, length, max_group_bytes), ["anchor", "key"])
    removed = staged(places.groupBy("row").agg(F.flatten(F.collect_set(span)).alias("ranges")), "removed_ranges")
    touched = value_bitmap(removed.select("row"))

    def part_of(is_touched: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(maybe_in(touched, batch.column("row").to_numpy()) == is_touched))

        return choose

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                kept, gone, spans = [], [], []
                for i, ranges in enumerate(part.column("ranges")):
                    own = data[offsets[i] : offsets[i + 1]]
                    if ranges.is_valid:
                        starts, ends = (ranges.values.field(side).to_numpy() for side in ("from", "to"))
                        out = cover(starts, ends, len(own))
                        gone.append(int(out.sum()))
                        spans.append(int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)))
                        own = own[~out]
                    else:
                        gone.append(0)
                        spans.append(0)
                    kept.append(own.tobytes())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(offsets),
                                       "n_removed": pa.array(gone, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    schema = "doc_id long, row long, text string"
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    whole = texts.mapInArrow(part_of(False), schema).select(
        "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    cut = texts.mapInArrow(part_of(True), schema).join(removed, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        strip, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return whole.unionByName(cut)


def run_remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in the folder's `documents` table, as counts and a digest."""
    left = remove_repeated_text(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
