"""Data-quality checks against the reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from talentgrid.plans import quality, reference_sql

JOBS = [
    "orphan_hire_keys", "duplicate_dimension_ids", "duplicate_hire_rows", "hire_id_conflicts",
    "column_null_profile", "shared_labels", "registered_table_counts", "dedupe_hired_employees",
    "hire_time_formats",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(quality, f"run_{name}")(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""
