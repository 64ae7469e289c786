"""Plan shapes that matter at scale: pruned scans, partial aggregation, no Python, no pairs."""

from __future__ import annotations

import contextlib
import io

import pytest

from talentgrid.plans import approximate, csv_ingest, quality, registered_sql, reports, requests, snapshots


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    reports.run_hires_by_quarter, reports.run_departments_above_mean, reports.run_department_hires_vs_mean,
    reports.run_hires_by_year_quarter, reports.run_departments_above_mean_by_year,
    reports.run_hires_by_quarter_by_ids, reports.run_hire_times_parsed, reports.run_top_jobs_per_department,
    reports.run_monthly_hires_by_department, reports.run_quarter_over_quarter_change,
    quality.run_orphan_hire_keys, quality.run_duplicate_dimension_ids, quality.run_duplicate_hire_rows,
    quality.run_hire_id_conflicts, quality.run_column_null_profile, quality.run_shared_labels,
    quality.run_registered_table_counts,
    snapshots.run_snapshot_catalog, snapshots.run_latest_snapshots, snapshots.run_snapshot_row_counts,
    snapshots.run_snapshot_vs_current_diff, snapshots.run_departments_above_mean_after_restore,
    csv_ingest.run_csv_hire_rows, csv_ingest.run_csv_dimension_rows, csv_ingest.run_redelivered_objects,
    csv_ingest.run_delivered_hire_id_overlap,
    requests.run_insert_request_errors, requests.run_request_hire_rows, requests.run_retried_requests,
    requests.run_request_outcomes_by_client,
    approximate.run_approx_distinct_hires_by_department, approximate.run_approx_delivery_lag_quantiles,
    approximate.run_approx_top_jobs, approximate.run_forecast_department_hires,
    registered_sql.run_registered_sql,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_pair_joins(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_report_reads_only_three_columns_and_aggregates_before_shuffle(spark, small):
    text = plan_text(reports.run_hires_by_quarter(spark, small))
    assert "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in text
    # Partial counts are taken before the first shuffle of hire rows.
    assert "partial_count" in text
    assert text.index("partial_count") < text.index("hashpartitioning(department_id")


def test_restore_filters_the_chosen_snapshot_at_the_scan(spark, small):
    text = plan_text(snapshots.run_departments_above_mean_after_restore(spark, small))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "snapshot_name" in line]
    assert scan and "EqualTo(snapshot_name" in scan[0]


def test_name_groups_join_pre_aggregated_hires(spark, small):
    text = plan_text(reports.run_hires_by_quarter(spark, small))
    join = text.index("BroadcastHashJoin") if "BroadcastHashJoin" in text else text.index("SortMergeJoin")
    assert "HashAggregate" in text[join:]
