"""Token counts of a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a text. For every place
the best score of any segmentation up to it is carried along with its number of
pieces. Ties go to the longer last piece, a character that no piece covers costs
ten less than the worst piece, and neighbouring unknown characters are one
token: the rules of the public unigram tokenizers, so counts equal theirs.

A blank is written as U+2581, and one stands before the text. No piece may go
on with that mark after another character; then texts can be cut before each
mark, and each distinct word is segmented once.

Null and empty texts have no tokens. Repeated rows get equal counts. An empty
table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.words import slices
from talentgrid.sources.tables import read_table

MARK = "▁"
UNKNOWN_COST = 10.0
MODEL_FILE = "piece_bpe_32k.model"

_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_KNOWN_WORDS = 500_000


def load_pieces(model_file: str) -> list[tuple[str, float]]:
    """Ordinary pieces and their scores from a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


class PieceCounter:
    """Counts the pieces of texts."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if re.search(f"[^{MARK}]{MARK}", piece):
                raise ValueError(f"The piece {piece!r} goes on into another word")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_COST
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces in the best segmentation of one word."""
        size, unknown = len(word), self.unknown
        scores, counts, open_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        done = 0

        def skip(end: int) -> None:  # no piece ends here
            scores[end] = scores[end - 1] + unknown
            counts[end] = counts[end - 1] + (not open_unknown[end - 1])
            open_unknown[end] = True

        best, single = None, False
        for last, (length, score) in self.automaton.iter(word):
            end = last + 1
            if end != done:
                if best is not None and not single and scores[done - 1] + unknown > best:
                    skip(done)
                for place in range(done + 1, end):
                    skip(place)
                done, best, single = end, None, False
            single |= length == 1
            total = scores[end - length] + score
            if best is None or total > best:  # longer pieces come first
                best = scores[end] = total
                counts[end], open_unknown[end] = counts[end - length] + 1, False
        if best is not None and not single and scores[done - 1] + unknown > best:
            skip(done)
        for place in range(done + 1, size + 1):
            skip(place)
        return counts[size]

    def count(self, text: str | None) -> int:
        """Tokens of a text."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in _WORD.findall(MARK + text.replace(" ", MARK)):
            found = known.get(word)
            if found is None:
                if len(known) >= _KNOWN_WORDS:
                    known.clear()
                found = self.count_word(word)
                if len(word) < 100:
                    known[word] = found
            total += found
        return total


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """`doc_id` and `n_tokens` of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [counter.count(text.as_py()) for text in part.column("text")]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": pa.array(counts, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def run_count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the folder's `documents`, with the vocabulary in `tokenizers` or the folder TOKENIZER_DIR names."""
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, folder, "documents"), load_pieces(model_file))
