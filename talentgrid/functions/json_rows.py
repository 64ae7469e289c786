"""Strict checks of JSON row batches, as SQL expressions.

A request body is ``{"table": ..., "values": [{column: value}, ...], "mode": ...}``.
Values are checked without coercion: an ``int`` column needs a JSON integer
(no fraction, no exponent) that fits in 64 bits, a ``str`` column needs a JSON
string; null, booleans and everything else fail. Two parses of the body work
together:

* a variant parse gives every value's JSON type (``schema_of_variant``),
  keeping the last value of a repeated key;
* a parse of ``values`` as ``array<string>`` gives each row's raw text, whose
  ``json_object_keys`` list the row's keys in their own order, so the first
  failing column is found in the order the caller wrote them.
"""

from __future__ import annotations

from talentgrid import registry

STRUCTURE_MESSAGE = "Data structure doesn't match the target table."
TYPE_MESSAGE = "Invalid data type for '{column}'. Expected {type}."
ACCEPTED_MESSAGE = "Data inserted successfully"
WRITE_FAILED_MESSAGE = "Error inserting data"
ENVELOPE_MESSAGE = "Request must be an object with table, values and mode."

_VARIANT_TYPE = {registry.INT: "BIGINT", registry.STR: "STRING"}


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _array(values) -> str:
    return "array(" + ", ".join(_sql_str(v) for v in values) + ")"


def value_type(element: str, column: str) -> str:
    """JSON type of one column's value in a row variant; NULL when the key is absent."""
    return f"schema_of_variant(variant_get({element}, '$.{column}'))"


def wrong_type(element: str, column: str, kind: str) -> str:
    """True when the key is present and its value is not of the declared JSON type."""
    return f"coalesce({value_type(element, column)} <> '{_VARIANT_TYPE[kind]}', false)"


def row_keys(raw: str) -> str:
    """A row's distinct keys in first-appearance order (NULL for a non-object row)."""
    return f"array_distinct(json_object_keys({raw}))"


def is_object(element: str) -> str:
    return f"coalesce(startswith(schema_of_variant({element}), 'OBJECT'), false)"


def structure_ok(element: str, raw: str, table: str) -> str:
    expected = _array(sorted(registry.columns(table)))
    return f"({is_object(element)} AND array_sort({row_keys(raw)}) = {expected})"


def row_checks(element: str, raw: str, table: str, pos: str) -> str:
    """struct(pos, ok, col) for one row: whether its structure is right, and its first wrongly typed column.

    The row's keys and its per-column type flags are bound once (a one-element
    ``transform`` acts as a let), so neither is recomputed per key.
    """
    flags = ", ".join(f"{_sql_str(c)}, {wrong_type(element, c, k)}" for c, k in registry.REGISTRY[table])
    expected = _array(sorted(registry.columns(table)))
    bound = f"named_struct('keys', {row_keys(raw)}, 'bad', map({flags}))"
    return (
        f"transform(array({bound}), b -> named_struct('pos', {pos}, "
        f"'ok', {is_object(element)} AND coalesce(array_sort(b.keys) = {expected}, false), "
        "'col', get(filter(b.keys, k -> coalesce(element_at(b.bad, k), false)), 0)))[0]"
    )


def first_row_failure(elements: str, raws: str, table: str) -> str:
    """struct(pos, kind, col) of the first failing row of a batch (NULL when every row passes).

    ``kind`` is 'structure' or 'type'; ``col`` is the failing column of a type
    error. The two arrays are zipped before the lambda, so each is computed
    once per request rather than once per element.
    """
    checks = row_checks(f"x.{elements}", f"x.{raws}", table, "i")
    first = (
        f"get(filter(transform(arrays_zip({elements}, {raws}), (x, i) -> {checks}), "
        "r -> NOT r.ok OR r.col IS NOT NULL), 0)"
    )
    return (
        f"transform(array({first}), f -> IF(f IS NULL, NULL, named_struct('pos', f.pos, "
        "'kind', IF(f.ok, 'type', 'structure'), 'col', IF(f.ok, f.col, NULL))))[0]"
    )
