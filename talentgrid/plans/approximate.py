"""Approximate and predictive summaries of the hires.

Sketch-based aggregates (HyperLogLog for distinct counts, the Greenwald-
Khanna sketch behind ``percentile_approx`` for quantiles) keep memory per
group fixed however many rows a group holds, and they merge across tasks, so
a hot department or a huge delivery year costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.functions.hire_time import hire_time, is_no_time, is_unreadable, written_date
from talentgrid.plans.csv_ingest import DeliveryLoad
from talentgrid.sources.tables import read_table

DISTINCT_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_hires_by_department(hires: DataFrame, rsd: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """Estimated distinct employee ids per hire year and recorded department id."""
    dated = hires.withColumn("t", hire_time(F.col("datetime"))).where(F.col("t").isNotNull())
    # Null ids are not counted; a group holding only null ids is dropped after
    # the aggregation, so every row's time is still read.
    grouped = dated.groupBy(F.year("t").alias("year"), "department_id").agg(
        F.approx_count_distinct("id", rsd).alias("employees"), F.count("id").alias("_ids")
    )
    return grouped.where(F.col("_ids") > 0).drop("_ids")


def _utc_date(ts: str):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def approx_delivery_lag_quantiles(delivered_hires: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Days from the written hire date to the UTC arrival date, with approximate quantiles per arrival year.

    Takes delivered hire rows with their delivery's ``arrived_at``; rows whose
    time text is missing or unreadable are left out.
    """
    readable = delivered_hires.where(~is_no_time(F.col("datetime")) & ~is_unreadable(F.col("datetime")))
    arrival = _utc_date("arrived_at")
    lagged = readable.select(
        F.year(arrival).alias("arrival_year"),
        F.datediff(arrival, written_date(F.col("datetime"))).alias("lag_days"),
    )
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    out = lagged.groupBy("arrival_year").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select(
        "arrival_year", "lines",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_jobs(hires: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Job ids holding at least ``share`` of all hire rows that name a job, with their row counts.

    Counting is exact and the counts are combined map-side. The total is one
    number, counted first, so no step needs all job ids together.
    """
    counts = hires.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count(F.lit(1)).alias("hires"))
    total = hires.agg(F.count("job_id")).first()[0]
    return counts.where(F.col("hires") >= share * total)


def forecast_department_hires(hires: DataFrame, history: int | None = None, until: dt.date | None = None) -> DataFrame:
    """Next quarter's hires per department from a linear trend over its quarters.

    The last quarter used is the latest one that had ended by the day after
    ``until`` (the day of the newest hire if not given), so a quarter that is
    still running does not pull the trend down. Quarterly counts per department
    id are laid on a gap-free grid (a quarter without hires counts 0) ending at
    that quarter, a least-squares line through them (through the last
    ``history``, if given) is extended one quarter ahead and floored at zero.
    The last quarter and the same quarter a year before are returned beside it
    for comparison.
    """
    dated = hires.withColumn("t", hire_time(F.col("datetime"))).where(F.col("t").isNotNull())
    until = until or dated.agg(F.max("t").cast("date")).first()[0] or dt.date(1970, 1, 1)
    after = until + dt.timedelta(days=1)
    last = after.year * 4 + (after.month - 1) // 3 - 1
    index = (F.year("t") * 4 + F.quarter("t") - 1).alias("qi")
    counts = dated.groupBy("department_id", index).agg(
        F.count(F.lit(1)).alias("hires"), F.max(F.col("department_id").isNotNull()).alias("_known")
    ).where("_known").drop("_known")
    counts = counts.where(F.col("qi") <= last).withColumn("last_qi", F.lit(last))
    span = counts.groupBy("department_id", "last_qi").agg(F.min("qi").alias("first_qi"))
    first = F.greatest("first_qi", F.lit(last - history + 1)) if history else F.col("first_qi")
    grid = span.select(
        "department_id", "last_qi",
        F.explode(F.sequence(first, F.col("last_qi"))).alias("qi"),
    )
    filled = grid.join(counts.drop("last_qi"), ["department_id", "qi"], "left").fillna(0, ["hires"])
    x = (F.col("qi") - F.col("last_qi")).cast("double")
    y = F.col("hires").cast("double")
    fit = filled.groupBy("department_id", "last_qi").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("quarters_used"),
        F.max(F.when(F.col("qi") == F.col("last_qi"), F.col("hires"))).alias("last_quarter_hires"),
        F.avg(y).alias("_mean"),
    )
    same_q = counts.select("department_id", (F.col("qi") + 4).alias("_target"), F.col("hires").alias("same_quarter_last_year"))
    trend = F.coalesce(F.col("slope"), F.lit(0.0))
    level = F.coalesce(F.col("intercept"), F.col("_mean"))
    target = F.col("last_qi") + 1
    out = fit.select(
        "department_id",
        (target / 4).cast("int").alias("year"),
        (target % 4 + 1).cast("int").alias("quarter"),
        F.greatest(F.lit(0.0), level + trend).alias("forecast_hires"),
        "last_quarter_hires",
        trend.alias("trend_per_quarter"),
        "quarters_used",
        target.alias("_target"),
    )
    joined = out.join(same_q, ["department_id", "_target"], "left").fillna(0, ["same_quarter_last_year"])
    return joined.drop("_target")


# -- jobs over a folder of stored tables ---------------------------------------------------


def run_approx_distinct_hires_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_hires_by_department(read_table(spark, folder, "hired_employees"))


def run_approx_delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    load = DeliveryLoad(read_table(spark, folder, "csv_deliveries"))
    return approx_delivery_lag_quantiles(load.rows("hired_employees"))


def run_approx_top_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_jobs(read_table(spark, folder, "hired_employees"))


def run_forecast_department_hires(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_department_hires(read_table(spark, folder, "hired_employees"))
