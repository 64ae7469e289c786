"""The schema registry: which tables exist, their columns in CSV order, and routes.

Column order matters: CSV fields bind by position. Only two declared types
exist, ``int`` (stored as 64-bit ``bigint``) and ``str``.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = "int"
STR = "str"

# Registered tables and their columns in CSV order, with declared types.
REGISTRY: dict[str, tuple[tuple[str, str], ...]] = {
    "departments": (("id", INT), ("department", STR)),
    "jobs": (("id", INT), ("job", STR)),
    "hired_employees": (
        ("id", INT),
        ("name", STR),
        ("datetime", STR),
        ("department_id", INT),
        ("job_id", INT),
    ),
}

# Exact file base names that route a delivered CSV object to a table.
ROUTES: dict[str, str] = {
    "departments.csv": "departments",
    "jobs.csv": "jobs",
    "hired_employees.csv": "hired_employees",
}

# CSV field texts that load as null ('Null' is not among them and stays text).
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA",
)

# Values a backup writes in place of nulls: -1 for integers, 'Null' for text.
INT_SENTINEL = -1
STR_SENTINEL = "Null"

# The three write modes a row batch may request.
WRITE_MODES: tuple[str, ...] = ("append", "replace", "fail")

_SPARK_TYPES = {INT: T.LongType(), STR: T.StringType()}


def table_names() -> list[str]:
    return list(REGISTRY)


def columns(table: str) -> list[str]:
    return [c for c, _ in REGISTRY[table]]


def int_columns(table: str) -> list[str]:
    return [c for c, t in REGISTRY[table] if t == INT]


def str_columns(table: str) -> list[str]:
    return [c for c, t in REGISTRY[table] if t == STR]


def spark_schema(table: str) -> T.StructType:
    """Nullable Spark schema of a registered table (integers are 64-bit)."""
    return T.StructType([T.StructField(c, _SPARK_TYPES[t], True) for c, t in REGISTRY[table]])


def avro_schema(table: str) -> dict:
    """Avro record schema for a sentinel-filled snapshot: every field required.

    Integer fields are ``long`` because employee ids exceed 32 bits.
    """
    avro_type = {INT: "long", STR: "string"}
    return {
        "type": "record",
        "name": table,
        "fields": [{"name": c, "type": avro_type[t]} for c, t in REGISTRY[table]],
    }


def label_column(table: str) -> str:
    """The name column of a dimension table (department name or job title)."""
    return {"departments": "department", "jobs": "job"}[table]
