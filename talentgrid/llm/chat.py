"""Turning chat records of any known layout into one text with a loss mask.

A record's layout is recognised by a fingerprint: a hash of its nested field
paths, leaving out fields that no layout uses. The fingerprint selects a
declarative mapping to turns of role and text. The turns are written with
markers; control strings inside them get a backslash after their first
character, so no text can open or close a turn, and reading takes it out again.

Null texts and roles are empty. Turns are ordered by number, nulls first, then by
role and text; repeated rows are repeated turns. A record of an unknown layout
is an error that names its fields. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_ESCAPE = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURN = re.compile(f"{re.escape(TURN)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: in a list, or in one field for each turn."""

    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), "messages", "role", "content"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Layout(("prompt", "response"), fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("system", "instruction", "output"), fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields that hold no further fields; list items share a path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) if value else {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """A hash of the paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_KNOWN_PATHS = {path for layout in LAYOUTS for path in layout.paths}
_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def canonical_turns(record: dict) -> list[tuple[str, str]]:
    """Role and text of each turn of a record."""
    paths = field_paths(record)
    layout = _BY_FINGERPRINT.get(fingerprint(paths & _KNOWN_PATHS))
    if layout is None:
        raise ValueError(f"No layout has the fields {sorted(paths)}")
    if layout.fields:
        return [(role, record[field] or "") for role, field in layout.fields]
    turns = [(turn.get(layout.role) or "", turn.get(layout.text) or "") for turn in record[layout.turns]]
    return [(_ROLES.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The marked-up text, and the character spans in it that a model is trained on."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head = f"{TURN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"from": size + len(head), "to": size + len(head) + len(body)})
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a marked-up text was made from."""
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, text in _TURN.findall(formatted)]


def records_of_turns(turns: DataFrame) -> DataFrame:
    """One JSON `record` per `conv_id` from a table with one row per turn."""
    said = F.array_sort(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    messages = F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages")), {"ignoreNullFields": "false"}).alias("record"))


def format_records(records: DataFrame) -> DataFrame:
    """`conv_id`, the `formatted` text and its `loss` spans for every JSON record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns(canonical_turns(json.loads(r.as_py()))) for r in batch.column("record")]
            spans = pa.array([m[1] for m in made], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": pa.array([m[0] for m in made], pa.string()), "loss": spans})

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        write, "conv_id long, formatted string, loss array<struct<from: long, to: long>>")


def summarize_formatted(chats: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, read back from formatted chats."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["from"] : span["to"]]) for span in loss)
                rows.append({
                    "conv_id": conv_id, "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(text),
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return chats.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation of a table of turns and summarise what was written."""
    return summarize_formatted(format_records(records_of_turns(turns)))
