"""Delivered CSV objects, one row per physical line.

A delivery is one arrival of one headerless CSV object. The object's base
name routes it to a registered table (``departments.csv``, ``jobs.csv``,
``hired_employees.csv``, case-sensitive); other objects are ignored. Fields
bind to the table's columns by position. A delivery loads only if every
non-blank line is good: a line with more fields than the table has columns,
or an integer field that is not an integer within 64 bits, rejects the whole
delivery. Missing trailing fields are NULL.

Everything here is per-line column arithmetic (no UDF); the only shuffle is
the per-delivery verdict aggregation, whose partial aggregation collapses a
large delivery to one row per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid import registry
from talentgrid.functions.csv_fields import (
    base_name,
    field_value,
    file_records,
    integer_value,
    is_integer_field,
    is_unclosed,
    record_field_value,
    record_fields,
    routed_table,
    split_fields,
    strip_carriage_return,
)

MAX_COLUMNS = max(len(cols) for cols in registry.REGISTRY.values())


def _per_table(values: dict[str, Column], default: Column) -> Column:
    expr = default
    for table, value in values.items():
        expr = F.when(F.col("table_name") == table, value).otherwise(expr)
    return expr


def parse_lines(deliveries: DataFrame) -> DataFrame:
    """Every delivered line with its route, its fields and whether it rejects its delivery.

    Adds ``table_name``, ``base_name``, ``blank``, ``f1``..``f5`` (field texts,
    NULL for null tokens and missing fields), ``extra_field``, ``bad_integer``
    and ``bad``.
    """
    text = strip_carriage_return(F.col("line"))
    # The split array is produced by a one-row explode: a filter on anything
    # derived from it (bad lines, a table's lines) cannot be pushed below that
    # step, so the split runs once per line instead of once per reference.
    lines = deliveries.select(
        "delivery_id", "bucket", "object_name", "arrived_at", "line_no", "line",
        routed_table(F.col("object_name")).alias("table_name"),
        base_name(F.col("object_name")).alias("base_name"),
        (text == "").alias("blank"),
        F.explode(F.array(F.when(text != "", split_fields(text)))).alias("_fields"),
    )
    # Per-position expressions (compiled) on one split of the line.
    field_cols = [field_value(F.col("_fields"), i).alias(f"f{i + 1}") for i in range(MAX_COLUMNS)]
    return _judged(lines.select("*", F.size("_fields").alias("_n"), *field_cols).drop("_fields"))


def parse_files(files: DataFrame) -> DataFrame:
    """Every record of whole CSV files, shaped like :func:`parse_lines`, with fields that may span lines.

    Takes ``file_id``, ``object_name`` and ``content``. ``delivery_id`` is the
    file's id, ``line_no`` the record's position among the file's records and
    ``line`` its text. A quote that nothing closes makes its record bad
    (``unclosed_quote``). A file without records, or one that no table takes,
    gives one blank row, so that it still gets a verdict.
    """
    table = routed_table(F.col("object_name"))
    return parse_records(files.select(
        F.col("file_id").alias("delivery_id"), "object_name",
        F.posexplode_outer(F.when(table.isNotNull(), file_records(F.col("content")))).alias("_pos", "line"),
    ).withColumn("line_no", (F.col("_pos") + 1).cast("bigint")))


def parse_records(records: DataFrame) -> DataFrame:
    """Records of whole CSV files (``delivery_id``, ``object_name``, ``line_no``, ``line``), shaped like :func:`parse_lines`.

    A null ``line`` is blank: it stands for its file and isn't a record.
    """
    own = [c for c in ("delivery_id", "object_name", "arrived_at", "line_no", "line") if c in records.columns]
    fields = records.select(
        *own, routed_table(F.col("object_name")).alias("table_name"), F.col("line").isNull().alias("blank"),
        F.explode(F.array(F.when(F.col("line").isNotNull(), record_fields(F.col("line"))))).alias("_fields"),
    )
    values = [record_field_value(F.col("_fields"), i).alias(f"f{i + 1}") for i in range(MAX_COLUMNS)]
    unclosed = is_unclosed(F.try_element_at("_fields", F.lit(-1)))
    return _judged(
        fields.select("*", F.size("_fields").alias("_n"), unclosed.alias("unclosed_quote"), *values).drop("_fields")
    )


def _judged(lines: DataFrame) -> DataFrame:
    """Adds whether a line, by its number of fields (``_n``), its integers or an open quote, rejects its delivery."""
    width = _per_table({t: F.lit(len(c)) for t, c in registry.REGISTRY.items()}, F.lit(None))
    int_ok = _per_table(
        {
            t: _all(is_integer_field(F.col(f"f{i + 1}")) for i, (_, kind) in enumerate(cols) if kind == registry.INT)
            for t, cols in registry.REGISTRY.items()
        },
        F.lit(True),
    )
    routed_line = F.col("table_name").isNotNull() & ~F.col("blank")
    extra = routed_line & (F.col("_n") > width)
    bad_int = routed_line & ~extra & ~int_ok
    unclosed = F.col("unclosed_quote") if "unclosed_quote" in lines.columns else F.lit(False)
    return (
        lines.withColumn("extra_field", extra)
        .withColumn("bad_integer", bad_int)
        .withColumn("bad", extra | bad_int | unclosed)
        .drop("_n")
    )


def _all(conditions) -> Column:
    expr = F.lit(True)
    for c in conditions:
        expr = expr & c
    return expr


def delivery_verdicts(lines: DataFrame) -> DataFrame:
    """One verdict per delivery: 'loaded', 'rejected' or 'ignored', with rows loaded."""
    per = lines.groupBy("delivery_id").agg(
        F.any_value("object_name").alias("object_name"),
        F.any_value("table_name").alias("table_name"),
        F.count_if(~F.col("blank")).alias("_rows"),
        F.count_if("bad").alias("_bad"),
    )
    status = (
        F.when(F.col("table_name").isNull(), "ignored").when(F.col("_bad") > 0, "rejected").otherwise("loaded")
    )
    return per.select(
        "delivery_id", "object_name", "table_name", status.alias("status"),
        F.when(status == "loaded", F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def loaded_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Non-blank lines of loaded deliveries.

    A semi join on the verdicts; adaptive execution broadcasts the verdict side
    when its measured size allows and splits a skewed delivery otherwise.
    """
    loaded = verdicts.where(F.col("status") == "loaded").select("delivery_id")
    return lines.where(~F.col("blank") & F.col("table_name").isNotNull()).join(loaded, "delivery_id", "left_semi")


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Lines of one table as typed rows: integers as bigint, text unchanged."""
    cols = []
    for i, (column, kind) in enumerate(registry.REGISTRY[table]):
        field = F.col(f"f{i + 1}")
        cols.append((integer_value(field) if kind == registry.INT else field).alias(column))
    place = [c for c in ("delivery_id", "line_no", "arrived_at") if c in lines.columns]
    return lines.where(F.col("table_name") == table).select(*place, *cols)


def as_one_shape(rows: DataFrame, table: str, *others: str) -> DataFrame:
    """Rows of any registered table in one shape: ``label`` is the department, job or employee name."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    hires = table == "hired_employees"
    return rows.select(
        *others, F.lit(table).alias("table_name"), "id", F.col(registry.columns(table)[1]).alias("label"),
        (F.col("datetime") if hires else text).alias("datetime"),
        (F.col("department_id") if hires else number).alias("department_id"),
        (F.col("job_id") if hires else number).alias("job_id"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that by themselves reject their routed delivery, with the reason."""
    reason = F.when(F.col("extra_field"), "extra_field").when(F.col("bad_integer"), "bad_integer")
    reason = reason.otherwise("unclosed_quote")
    return lines.where("bad").select("delivery_id", "line_no", "object_name", reason.alias("reason"), "line")
