"""Jobs: reports, data-quality checks, CSV and JSON ingestion, backups and restores."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of a DuckDB statement kept beside the jobs, stating what a job returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
