"""Approximate summaries held to their error bounds, and the forecast against a direct fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentgrid.functions.hire_time import hire_time
from talentgrid.plans import approximate
from talentgrid.plans.csv_ingest import DeliveryLoad
from talentgrid.sources.tables import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    hires = read_table(spark, folder, "hired_employees")
    est = {(r["year"], r["department_id"]): r["employees"]
           for r in approximate.approx_distinct_hires_by_department(hires).collect()}
    dated = hires.withColumn("t", hire_time(F.col("datetime"))).where(F.col("t").isNotNull() & F.col("id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in dated.groupBy(F.year("t"), "department_id")
             .agg(F.count_distinct("id")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_lag_quantiles_within_one_percent_of_rank(spark, small):
    rows = DeliveryLoad(read_table(spark, small, "csv_deliveries")).rows("hired_employees")
    out = {r["arrival_year"]: r for r in approximate.approx_delivery_lag_quantiles(rows).collect()}
    pdf = rows.toPandas()
    from talentgrid.functions.hire_time import READABLE_PATTERN

    pdf = pdf[pdf["datetime"].notna() & pdf["datetime"].str.match(READABLE_PATTERN.replace(r"\z", r"\Z"))].copy()
    pdf["hire_date"] = pdf["datetime"].str.slice(0, 10).astype("datetime64[ns]")
    arrived = pdf["arrived_at"].dt.tz_localize(None) if pdf["arrived_at"].dt.tz is not None else pdf["arrived_at"]
    pdf["arrival"] = arrived.dt.floor("D")
    pdf["lag"] = (pdf["arrival"] - pdf["hire_date"]).dt.days
    pdf["year"] = pdf["arrival"].dt.year
    for year, group in pdf.groupby("year"):
        lags = np.sort(group["lag"].to_numpy())
        n = len(lags)
        assert out[year]["lines"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = out[year][col]
            lo = np.searchsorted(lags, value, side="left")
            hi = np.searchsorted(lags, value, side="right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (year, col)


def test_top_jobs_bounds(spark, small):
    hires = read_table(spark, small, "hired_employees")
    got = {r["job_id"]: r["hires"] for r in approximate.approx_top_jobs(hires).collect()}
    counts = {r[0]: r[1] for r in hires.where(F.col("job_id").isNotNull()).groupBy("job_id").count().collect()}
    n = sum(counts.values())
    for job, c in counts.items():
        if c >= 0.015 * n:
            assert job in got
        if c < 0.005 * n:
            assert job not in got
    for job, c in got.items():
        assert abs(c - counts[job]) <= 0.005 * n


def test_forecast_matches_least_squares(spark):
    # made-up quarterly hires: department 1 grows by 2 a quarter, department 2 has a gap
    rows = []
    for q in range(8):
        year, quarter = 2022 + q // 4, q % 4
        month = quarter * 3 + 1
        for k in range(10 + 2 * q):
            rows.append((k, "x", f"{year}-{month:02d}-15", 1, 1))
        if q not in (2, 3):
            rows.append((k, "y", f"{year}-{month:02d}-20", 2, 1))
    hires = spark.createDataFrame(rows, "id bigint, name string, datetime string, department_id bigint, job_id bigint")
    out = {r["department_id"]: r for r in approximate.forecast_department_hires(hires, until=dt.date(2023, 12, 31)).collect()}
    assert (out[1]["year"], out[1]["quarter"]) == (2024, 1)
    for dep, series in ((1, [10 + 2 * q for q in range(8)]), (2, [0 if q in (2, 3) else 1 for q in range(8)])):
        slope, intercept = np.polyfit(np.arange(-7, 1, dtype=float), np.array(series, dtype=float), 1)
        assert out[dep]["forecast_hires"] == pytest.approx(max(0.0, intercept + slope), rel=1e-9, abs=1e-9)
        assert out[dep]["last_quarter_hires"] == series[-1]
        assert out[dep]["same_quarter_last_year"] == series[-4]


def test_forecast_uses_a_long_history_by_default(spark):
    # made-up hires: thirty years with as many hires in every quarter, plus one stray hire on New Year's Day
    rows = [(f"{year}-{month:02d}-28", 1) for year in range(1994, 2024) for month in (3, 6, 9, 12) for _ in range(2)]
    rows += [("2023-12-31", 1), ("2024-01-01", 1)]
    hires = spark.createDataFrame(rows, "datetime string, department_id bigint")
    (found,) = approximate.forecast_department_hires(hires).collect()
    series = [2.0] * 119 + [3.0]
    slope, intercept = np.polyfit(np.arange(-119, 1, dtype=float), series, 1)
    assert (found["year"], found["quarter"], found["quarters_used"]) == (2024, 1, 120)
    assert found["forecast_hires"] == pytest.approx(intercept + slope)
