"""JSON insert requests: parsing and validating row batches.

Each request is judged on its own: the envelope first (an object with
``table`` one of the registered tables, ``values`` a list and ``mode`` one of
append, replace or fail), then its rows in list order, the first failure
deciding. A row fails on structure when it is not an object or its key set
differs from the table's columns (keys are case-sensitive; a repeated key
counts once, with its last value), and then on type, in the row's own key
order. Verdicts are ``accepted``, ``envelope``, ``structure``, ``type`` and
``write_failed`` (a valid ``fail`` request: the table exists).

All of it is evaluated per request row with built-in JSON, variant and
higher-order array functions: no explode, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions import json_rows as J
from talentgrid.session import duplicate_json_keys_allowed


def _in(col: Column, values) -> Column:
    return F.coalesce(col.isin(*values), F.lit(False))


def _string_member(variant: str, path: str) -> Column:
    """A top-level member's text when it is a JSON string, else NULL."""
    v = f"variant_get({variant}, '{path}')"
    return F.expr(f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({variant}, '{path}', 'string') END")


def parse_requests(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Requests with their envelope fields, row arrays and verdict.

    Adds ``table_name``, ``mode`` (the envelope's strings, NULL otherwise),
    ``_rows`` (array<variant>), ``_raw`` (array<string>), ``n_rows``,
    ``verdict``, ``error_row``, ``error_column`` and ``message``.
    """
    with duplicate_json_keys_allowed(spark):
        parsed = requests.select(
            "*",
            F.expr("try_parse_json(body)").alias("_v"),
            F.from_json(F.col("body"), "struct<values: array<string>>").getField("values").alias("_raw"),
        )
        # A parse stops at the end of the object, so text after it shows only in what the body is put into.
        alone = F.size(F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$', 'array<variant>')")) == 1
        closed = F.expr("try_variant_get(try_parse_json(concat('{\"b\":', body, ',\"end\":1}')), '$.end', 'int')") == 1
        parsed = parsed.select(
            "*",
            F.coalesce(alone & closed, F.lit(False)).alias("_whole"),
            _string_member("_v", "$.table").alias("table_name"),
            _string_member("_v", "$.mode").alias("mode"),
            F.expr("try_variant_get(_v, '$.values', 'array<variant>')").alias("_rows"),
        )
        envelope_ok = (
            F.col("_whole")
            & _in(F.col("table_name"), registry.table_names())
            & _in(F.col("mode"), registry.WRITE_MODES)
            & F.col("_rows").isNotNull()
            & F.col("_raw").isNotNull()
            & (F.size("_rows") == F.size("_raw"))
        )
        failure = F.lit(None)
        for table in registry.table_names():
            failure = F.when(
                F.col("table_name") == table, F.expr(J.first_row_failure("_rows", "_raw", table))
            ).otherwise(failure)
        parsed = parsed.select("*", envelope_ok.alias("_envelope_ok"), failure.alias("_failure")).drop("_v", "_whole")

    declared = _declared_types()
    column = F.col("_failure.col")
    verdict = (
        F.when(~F.col("_envelope_ok"), "envelope")
        .when(F.col("_failure.kind").isNotNull(), F.col("_failure.kind"))
        .when(F.col("mode") == "fail", "write_failed")
        .otherwise("accepted")
    )
    message = (
        F.when(verdict == "structure", J.STRUCTURE_MESSAGE)
        .when(verdict == "type", F.format_string("Invalid data type for '%s'. Expected %s.", column,
                                                 F.element_at(declared, column)))
        .when(verdict == "envelope", J.ENVELOPE_MESSAGE)
        .when(verdict == "write_failed", J.WRITE_FAILED_MESSAGE)
        .otherwise(J.ACCEPTED_MESSAGE)
    )
    return parsed.select(
        "*",
        F.when(F.col("_rows").isNotNull(), F.size("_rows").cast("bigint")).alias("n_rows"),
        verdict.alias("verdict"),
        F.when(verdict.isin("structure", "type"), F.col("_failure.pos")).alias("error_row"),
        F.when(verdict == "type", column).alias("error_column"),
        message.alias("message"),
    ).drop("_failure", "_envelope_ok")


def _declared_types() -> Column:
    pairs: dict[str, str] = {}
    for table in registry.table_names():
        for column, kind in registry.REGISTRY[table]:
            pairs[column] = kind
    return F.create_map(*[x for c, k in pairs.items() for x in (F.lit(c), F.lit(k))])


VERDICT_COLUMNS = ["request_id", "table_name", "mode", "verdict", "error_column", "message", "n_rows"]

# Every registered column, once, in registry order: the row type of the request log.
LOG_ROW_COLUMNS: list[tuple[str, str]] = list(
    dict((c, k) for t in registry.table_names() for c, k in registry.REGISTRY[t]).items()
)
_SQL_TYPES = {registry.INT: "bigint", registry.STR: "string"}


def verdicts(parsed: DataFrame) -> DataFrame:
    return parsed.select(*VERDICT_COLUMNS)


def request_log(parsed: DataFrame) -> DataFrame:
    """One row per request: its verdict, arrival, and (when accepted) its rows typed.

    ``rows`` is an array of structs holding every registered column (for every
    valid request); a table's rows fill its own columns. This is what an
    ingestion run stores, so verdicts and every table write read one parse.
    """
    fields = ", ".join(
        f"'{c}', variant_get(e, '$.{c}', '{_SQL_TYPES[k]}')" for c, k in LOG_ROW_COLUMNS
    )
    valid = F.col("verdict").isin("accepted", "write_failed")
    typed = F.when(valid, F.expr(f"transform(_rows, e -> named_struct({fields}))"))
    return parsed.select("request_id", "received_at", *VERDICT_COLUMNS[1:], typed.alias("rows"))


def accepted_rows(log: DataFrame, table: str) -> DataFrame:
    """The typed rows of accepted append/replace requests to one table, one per list element.

    Takes a request log (or parsed requests) and adds ``request_id``,
    ``received_at``, ``mode`` and ``row_pos`` (from 0).
    """
    if "rows" not in log.columns:
        log = request_log(log)
    accepted = log.where((F.col("verdict") == "accepted") & (F.col("table_name") == table))
    exploded = accepted.select("request_id", "received_at", "mode", F.posexplode("rows").alias("row_pos", "_e"))
    cols = [F.col(f"_e.{c}").alias(c) for c in registry.columns(table)]
    return exploded.select("request_id", "received_at", "mode", F.col("row_pos").cast("int"), *cols)


def arrival_key() -> Column:
    """Arrival order of requests, independent of the session time zone."""
    return F.struct(F.unix_micros("received_at").alias("at"), F.col("request_id").alias("id"))


def last_replaces(log: DataFrame) -> dict[str, tuple[int, int]]:
    """Each table's last accepted replace, as (received_at in microseconds, request_id)."""
    replaces = log.where((F.col("verdict") == "accepted") & (F.col("mode") == "replace"))
    found = replaces.groupBy("table_name").agg(F.max(arrival_key()).alias("k")).collect()  # one row per table
    return {r["table_name"]: (r["k"]["at"], r["k"]["id"]) for r in found}


def since(rows: DataFrame, cut: tuple[int, int] | None) -> DataFrame:
    """The rows that requests from a replace on write; all if there was no replace."""
    if cut is None:
        return rows
    return rows.where(arrival_key() >= F.struct(F.lit(cut[0]).alias("at"), F.lit(cut[1]).alias("id")))


def rows_to_write(log: DataFrame, table: str) -> tuple[DataFrame, tuple[int, int] | None]:
    """The rows accepted requests write to a table, and the last replace request (see :func:`last_replaces`)."""
    cut = last_replaces(log.where(F.col("table_name") == table)).get(table)
    return since(accepted_rows(log, table), cut), cut


def row_problems(parsed: DataFrame) -> DataFrame:
    """Every problem of every row of requests with a valid envelope, not only the first.

    One row per problem: ``structure`` (column NULL) for a non-object row or a
    differing key set, and ``type`` for each registered column holding a wrongly
    typed value, even when the structure failed.
    """
    valid = parsed.where(F.col("verdict") != "envelope")
    exploded = valid.select(
        "request_id", "table_name", F.expr("posexplode(arrays_zip(_rows, _raw))").alias("row_pos", "_x")
    )
    problems = F.lit(None)
    for table in registry.table_names():
        checks = [f"IF(NOT {J.structure_ok('_x._rows', '_x._raw', table)}, named_struct('kind', 'structure', 'column_name', CAST(NULL AS STRING)), NULL)"]
        checks += [
            f"IF({J.is_object('_x._rows')} AND {J.wrong_type('_x._rows', c, k)}, named_struct('kind', 'type', 'column_name', '{c}'), NULL)"
            for c, k in registry.REGISTRY[table]
        ]
        arr = "filter(array(" + ", ".join(checks) + "), p -> p IS NOT NULL)"
        problems = F.when(F.col("table_name") == table, F.expr(arr)).otherwise(problems)
    out = exploded.select("request_id", F.col("row_pos").cast("int"), F.explode(problems).alias("_p"))
    return out.select("request_id", "row_pos", F.col("_p.kind").alias("kind"), F.col("_p.column_name").alias("column_name"))
