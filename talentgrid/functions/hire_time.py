"""Hire-time parsing.

Hire times are stored as text. A time is read as an ISO-8601 date or
date-time; a trailing ``Z`` or ``+hh:mm``/``-hh:mm`` offset is ignored, so the
date and clock are taken exactly as written (``timestamp_ntz``) and no session
time zone can move a hire into another year. The exact text ``'Null'`` and SQL
NULL mean "no time".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional 'T' or space then hh:mm with optional :ss and fraction, then an
# optional 'Z' or +-hh:mm offset. Group 1 is the date and clock as written.
READABLE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)(?:Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_no_time(text: Column | str) -> Column:
    """True for NULL and for the exact word 'Null'."""
    t = _col(text)
    return t.isNull() | (t == F.lit("Null"))


def local_time(text: Column | str) -> Column:
    """The written date and clock as ``timestamp_ntz``; NULL when not readable.

    A text that has the right shape but names no real date or clock
    (``2021-02-30``, ``24:00``) is not readable.
    """
    # One regex pass: a text that does not match extracts '' and casts to NULL.
    return F.regexp_extract(_col(text), READABLE_PATTERN, 1).try_cast("timestamp_ntz")


def is_unreadable(text: Column | str) -> Column:
    """True when the text is a time value that cannot be read (would break the reports)."""
    t = _col(text)
    return ~is_no_time(t) & local_time(t).isNull()


def hire_time(text: Column | str, strict: bool = True) -> Column:
    """Parse a hire-time text.

    ``strict=True`` makes the query fail on the first unreadable text, as the
    reports require; ``strict=False`` yields NULL for it instead.
    """
    t = _col(text)
    parsed = local_time(t)
    if not strict:
        return F.when(is_no_time(t), F.lit(None).cast("timestamp_ntz")).otherwise(parsed)
    failure = F.raise_error(F.concat(F.lit("unreadable hire time: "), t))
    return F.when(is_no_time(t), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, failure.cast("timestamp_ntz"))
    )


def written_date(text: Column | str) -> Column:
    """The calendar date as written in a readable hire-time text."""
    return F.to_date(local_time(text))
