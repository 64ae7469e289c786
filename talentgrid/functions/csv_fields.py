"""CSV line handling as column expressions.

A delivered line is split into fields on commas; a field wrapped in double
quotes may hold commas and writes a quote as ``""``. Null tokens become NULL,
while ``'Null'`` and any other text stay exactly as written. An integer field
is an optional sign and digits, optionally followed by '.' and zeros only, and
must fit in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentgrid import registry

# One field per match, each match starting at the comma before it (the line
# gets a leading comma). A quoted field must end at a comma or the line's end;
# otherwise the text is taken literally up to the next comma. Possessive
# quantifiers keep the Java regex engine from recursing on long fields.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'
# In a whole file a quoted field runs to its closing quote, over commas and line
# breaks; text after that quote joins the field. The last one may never close.
FILE_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|[^,\r\n]*+)'
FILE_RECORD = rf"(?:\r\n|\r|\n)({FILE_FIELD}(?:,{FILE_FIELD})*+)"
CLOSED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'
UNCLOSED_PATTERN = r'^"(?:[^"]++|"")*+\z'
# A physical line of such a file that ends inside a quoted field, if it starts outside of one.
LINE_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r]*+|[^",\r][^,\r]*+|)'
OPEN_LINE = rf'^(?:{LINE_FIELD}[,\r])*+"(?:[^"]++|"")*+\z'
INTEGER_PATTERN = r"^([+-]?\d+)(?:\.0*)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return (lines of CRLF files)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """array<string> of the raw fields (quotes still on) of one CSV line.

    A line without a double quote splits on every comma; only lines with
    quotes go through the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble its quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def file_records(content: Column) -> Column:
    """array<string> of the non-empty records of a whole CSV file, line breaks inside quotes kept."""
    records = F.regexp_extract_all(F.concat(F.lit("\n"), content), F.lit(FILE_RECORD), 1)
    return F.filter(records, lambda record: record != "")


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Whether a physical line of a whole file ends inside a quoted field, given how it starts."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), text.rlike(OPEN_LINE)).otherwise(F.lit(starts_inside))


def record_fields(record: Column) -> Column:
    """array<string> of the raw fields (quotes still on) of one record of a whole file."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FILE_FIELD})"), 1)


def is_unclosed(field: Column) -> Column:
    """Whether a raw field of a whole file starts with a quote that nothing closes."""
    return F.coalesce(field.rlike(UNCLOSED_PATTERN), F.lit(False))


def record_field_value(raw_fields: Column, position: int) -> Column:
    """The value of one field (0-based) of a record of a whole file; null tokens and missing fields are NULL."""
    field = F.get(raw_fields, position)
    inside = F.replace(F.regexp_extract(field, CLOSED_PATTERN, 1), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, CLOSED_PATTERN, 2)))
    return null_token_to_null(text.otherwise(field))


def null_token_to_null(field: Column) -> Column:
    """NULL for the null tokens; every other text unchanged."""
    return F.when(field.isin(*registry.CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(field)


def field_value(raw_fields: Column, position: int) -> Column:
    """The value of one field (0-based) of a split line: unquoted, null tokens as NULL, NULL if missing."""
    return null_token_to_null(unquote(F.get(raw_fields, position)))


def _digits(value: Column) -> Column:
    """The sign and digits of an integer field ('' when the text is not one)."""
    return F.regexp_extract(value, INTEGER_PATTERN, 1)


def is_integer_field(value: Column) -> Column:
    """NULL fields pass; other text must be an integer that fits in 64 bits."""
    return value.isNull() | _digits(value).try_cast("bigint").isNotNull()


def integer_value(value: Column) -> Column:
    """The bigint of an integer field ('7.0' gives 7); NULL for NULL or bad text."""
    return _digits(value).try_cast("bigint")


def base_name(path: Column) -> Column:
    """The object name after its last '/'."""
    return F.substring_index(path, "/", -1)


def routed_table(path: Column) -> Column:
    """Registered table selected by the exact base name of an object, else NULL."""
    name = base_name(path)
    expr = F.lit(None).cast("string")
    for file_name, table in registry.ROUTES.items():
        expr = F.when(name == F.lit(file_name), F.lit(table)).otherwise(expr)
    return expr
