"""Quality rules as a short-circuit cascade.

Every text is measured once (words, symbols, repeated lines, repeated phrases)
and passes two base limits. Texts that pass go through further rules, one after
the other; a text that one rule rejects is never shown to the next. The order
comes from a sample: the rule that rejects most texts per second runs first.
The order changes the running time only. A text is kept when no rule rejects
it, so the verdicts are the same in any order.

Null and empty texts have no words and fail the base limits. Repeated rows get
equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.words import SPACES, Words, mixed, range_hashes, shingles, slices, sum_by_text, text_bytes, words_of
from talentgrid.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 500

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_SMALL = np.isin(np.arange(256), list(range(97, 123)))
_LETTERS = _CAPITALS | _SMALL | (np.arange(256) >= 0xC3)


@dataclass(frozen=True)
class Rule:
    """A named test; `rejects` gives one flag for each text of a column."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return any_copy | later, later


def characters_in_words(words: Words) -> np.ndarray:
    data = words.data
    return sum_by_text(~SPACES[data] & ((data & 0xC0) != 0x80), words.offsets)


def repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: lines that hold a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.concatenate([words.offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, words.offsets[1:]])
    starts.sort()
    ends.sort()
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(words.offsets, starts, "right") - 1
    _, later = repeats(range_hashes(words.data, starts, ends) ^ mixed(owner.astype(np.uint64)))
    n = len(words.offsets) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[later], minlength=n)


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """For each text: words inside a run of `size` words that the text holds more than once."""
    runs, at = shingles(words.hashes(), words.first, size)
    again, _ = repeats(runs ^ mixed(words.owner[at].astype(np.uint64)))
    covered = np.zeros(len(words.starts), bool)
    for k in range(size):
        covered[at[again] + k] = True
    return sum_by_text(covered, words.first)


def _symbol_heavy(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    return 10 * sum_by_text(SYMBOLS[words.data], words.offsets) > words.counts


def _shouting(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return sum_by_text(_CAPITALS[data], offsets) > sum_by_text(_SMALL[data], offsets)


def _odd_word_length(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    mean = characters_in_words(words) / np.maximum(words.counts, 1)
    return (mean < 2.5) | (mean > 15)


def _few_letters(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    letters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_LETTERS[words.data], out=letters[1:])
    return 10 * sum_by_text(letters[words.ends] > letters[words.starts], words.first) < 7 * words.counts


def _repeats_lines(texts: pa.Array) -> np.ndarray:
    lines, later = repeated_lines(words_of(texts))
    return 2 * later > lines


RULES = (
    Rule("symbol_heavy", _symbol_heavy),
    Rule("shouting", _shouting),
    Rule("odd_word_length", _odd_word_length),
    Rule("few_letters", _few_letters),
    Rule("repeats_lines", _repeats_lines),
)


def estimate_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                   sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """Seconds per text and share of texts rejected, by rule name, on the first `sample_rows` texts found."""
    texts = pa.array([row.text for row in docs.select("text").where(F.col("text").isNotNull()).take(sample_rows)], pa.string())
    found = {}
    for rule in rules:
        began = time.thread_time()
        rejected = int(rule.rejects(texts).sum())
        found[rule.name] = (time.thread_time() - began) / max(len(texts), 1), rejected / max(len(texts), 1)
    return found


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second of work on the sample, highest first."""
    found = estimate_rules(docs, rules, sample_rows)
    return tuple(sorted(rules, key=lambda rule: -found[rule.name][1] / max(found[rule.name][0], 1e-9)))


def cascade(texts: pa.Array, rules: tuple[Rule, ...], alive: np.ndarray) -> list[str | None]:
    """The first rule that rejects each text for which `alive` is set; None where none does."""
    verdict: list[str | None] = [None] * len(texts)
    left = np.flatnonzero(alive)
    for rule in rules:
        if not len(left):
            break
        rejected = rule.rejects(texts if len(left) == len(texts) else texts.take(pa.array(left)))
        for i in left[rejected]:
            verdict[i] = rule.name
        left = left[~rejected]
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: its measures, `base_failed`, `kept`, and the rule that rejected it.

    `docs` needs `doc_id` and `text`; other columns are ignored.
    """
    ordered = order_rules(docs, rules, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                words = words_of(texts)
                repeated = repeated_words(words)
                failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words.counts)
                rejected_by = pa.array(cascade(texts, ordered, ~failed), pa.string())
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_words": words.counts,
                    "word_chars": characters_in_words(words),
                    "n_symbols": sum_by_text(SYMBOLS[words.data], words.offsets),
                    "n_dup_lines": repeated_lines(words)[1],
                    "n_repeat_words": repeated,
                    "base_failed": failed,
                    "kept": ~failed & rejected_by.is_null().to_numpy(zero_copy_only=False),
                    "rejected_by": rejected_by,
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, rejected_by string",
    )


def kept_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with all their columns, in one pass over the texts."""
    ordered = order_rules(docs, rules, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                words = words_of(texts)
                passed = (words.counts >= MIN_WORDS) & (100 * repeated_words(words) <= MAX_REPEAT_PERCENT * words.counts)
                verdict = cascade(texts, ordered, passed)
                yield part.filter(pa.array(passed & np.array([v is None for v in verdict], bool)))

    return docs.mapInArrow(keep, docs.schema)


def run_judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder's `documents` table."""
    return judge_documents(read_table(spark, folder, "documents"))
