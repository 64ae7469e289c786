"""The command-line runner."""

from __future__ import annotations

from talentgrid.__main__ import jobs, main
from talentgrid.plans import reports


def test_jobs_are_the_folder_functions():
    found = jobs()
    assert "hires_by_quarter" in found and "stream_csv_deliveries" in found
    assert not {"folder", "stamp", "sql"} & set(found)


def test_runs_a_job_into_parquet(spark, small, scratch):
    assert main(["departments_above_mean", small, "--output", f"{scratch}/out"]) == 0
    written = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert written == sorted(map(tuple, reports.run_departments_above_mean(spark, small).collect()))
