"""Hiring reports.

The two original reports are hires per department name and job title by
calendar quarter, and the departments whose yearly hire count exceeds the mean
per department. The others are variations a reporting team asks for: every
year, raw ids instead of names, JSON rows, top jobs, monthly running totals,
quarter-over-quarter change.

Plan shape: the hires fact table is aggregated on its own keys first
(``department_id``, ``job_id``, period), so the partial aggregation collapses
the fact before any exchange and the dimension joins see one row per key
rather than one per hire. Conditions on those keys (a department must be
known, ids must be present) are applied to the aggregated rows, as conditions
on aggregate values: Spark cannot move them below the aggregation, so every
hire row's time is read and an unreadable one fails the job. The dimensions are small, fixed-size tables; Spark
broadcasts them only when their measured size is under the broadcast
threshold (and adaptive execution re-checks it at run time), otherwise it
falls back to a shuffle join. Windows only ever run over those per-key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.functions.hire_time import hire_time
from talentgrid.operators.aggregates import (
    mean_over,
    quarter_flags,
    sum_quarters,
    top_k_per_group,
)
from talentgrid.sources.tables import read_table

REPORT_YEAR = 2021


def with_hire_time(hires: DataFrame, strict: bool = True) -> DataFrame:
    """Hires with ``t``, the zone-less hire time (NULL when there is none).

    ``t`` comes out of a one-row explode, so a filter on it (the report year)
    reads the computed value instead of parsing the text a second time.
    """
    return hires.select("*", F.explode(F.array(hire_time(F.col("datetime"), strict))).alias("t"))


def _name_order(*cols: str, collation: str | None = None):
    """Ascending names, nulls last; binary (code point) order unless a collation is named."""
    keys = [F.collate(F.col(c), collation) if collation else F.col(c) for c in cols]
    return [k.asc_nulls_last() for k in keys]


def join_names(per_key: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left-join department names and job titles onto per-key counts.

    Every matching dimension row joins (repeated ids multiply counts); a key with
    no match, or a NULL key, keeps a NULL name.
    """
    d = departments.select(F.col("id").alias("_dep_key"), F.col("department"))
    j = jobs.select(F.col("id").alias("_job_key"), F.col("job"))
    return per_key.join(d, per_key["department_id"] == d["_dep_key"], "left").join(
        j, per_key["job_id"] == j["_job_key"], "left"
    )


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = REPORT_YEAR, strict: bool = True, collation: str | None = None) -> DataFrame:
    """Hires of one year per department name and job title, one count per quarter.

    Names are grouped exactly as stored; NULL names form their own group. Rows
    are ordered by department, then job, nulls last, by code point unless a
    ``collation`` (such as ``UNICODE`` for dictionary order) is named; grouping
    stays exact either way. With ``strict`` an unreadable hire time fails the
    job; otherwise such rows are left out.
    """
    if not strict:
        # A time in the year is written starting with the year, so when rows
        # with unreadable times are only skipped, this prefilter is exact and
        # reaches the Parquet scan (row groups of other years are skipped).
        hires = hires.where(F.col("datetime").startswith(f"{year:04d}-"))
    dated = with_hire_time(hires, strict).where(F.year("t") == year)
    per_key = dated.groupBy("department_id", "job_id").agg(*quarter_flags(F.quarter("t")))
    named = join_names(per_key, departments, jobs)
    out = named.groupBy("department", "job").agg(*sum_quarters())
    return out.orderBy(*_name_order("department", "job", collation=collation))


def hires_by_year_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """As :func:`hires_by_quarter`, for every year, with the year as a grouping column."""
    dated = with_hire_time(hires).where(F.col("t").isNotNull()).withColumn("year", F.year("t"))
    per_key = dated.groupBy("year", "department_id", "job_id").agg(*quarter_flags(F.quarter("t")))
    named = join_names(per_key, departments, jobs)
    out = named.groupBy("year", "department", "job").agg(*sum_quarters())
    return out.orderBy(F.col("year"), *_name_order("department", "job"))


def hires_by_quarter_by_ids(hires: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Hire rows of one year per recorded department id and job id, per quarter (no join)."""
    dated = with_hire_time(hires).where(F.year("t") == year)
    return dated.groupBy("department_id", "job_id").agg(*quarter_flags(F.quarter("t")))


def report_as_json(report: DataFrame, key_columns: list[str]) -> DataFrame:
    """Each report row beside its compact JSON object (keys in column order, nulls kept)."""
    body = F.to_json(F.struct(*[F.col(c) for c in report.columns]), {"ignoreNullFields": "false"})
    return report.select(*key_columns, body.alias("json"))


def hires_by_quarter_json(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                          year: int = REPORT_YEAR) -> DataFrame:
    report = hires_by_quarter(hires, departments, jobs, year)
    return report_as_json(report, ["department", "job"])


def department_counts(hires: DataFrame, departments: DataFrame, by_year: bool = False,
                      year: int | None = REPORT_YEAR) -> DataFrame:
    """Hire count per (department id, department name) reached by an inner join.

    ``hired`` counts joined rows with a non-null hire id, repeats included.
    With ``by_year`` every year is counted separately; otherwise only ``year``.
    """
    dated = with_hire_time(hires)
    period: list[str] = []
    if by_year:
        dated = dated.where(F.col("t").isNotNull()).withColumn("year", F.year("t"))
        period = ["year"]
    else:
        dated = dated.where(F.year("t") == year)
    per_key = dated.groupBy(*period, "department_id").agg(F.count("id").alias("hired"))
    d = departments.select(F.col("id").alias("_dep_key"), F.col("department"))
    # Left join, keeping only groups that matched: the same rows as an inner
    # join, without letting "department_id IS NOT NULL" reach the scan.
    joined = per_key.join(d, per_key["department_id"] == d["_dep_key"], "left")
    grouped = joined.groupBy(*period, F.col("_dep_key").alias("id"), "department").agg(
        F.sum("hired").alias("hired"), F.max(F.col("_dep_key").isNotNull()).alias("_matched")
    )
    return grouped.where("_matched").drop("_matched")


def department_hires_vs_mean(hires: DataFrame, departments: DataFrame,
                             year: int = REPORT_YEAR) -> DataFrame:
    """Every reached department's hire count, the mean per department, and whether it is above."""
    counts = department_counts(hires, departments, year=year)
    with_mean = counts.withColumn("mean_hires", mean_over("hired").cast("double"))
    return with_mean.withColumn("above", F.col("hired") > F.col("mean_hires"))


def departments_above_mean(hires: DataFrame, departments: DataFrame,
                           year: int = REPORT_YEAR) -> DataFrame:
    """Departments whose hire count is strictly above the mean, most hires first."""
    compared = department_hires_vs_mean(hires, departments, year)
    return (
        compared.where("above")
        .select("id", "department", "hired")
        .orderBy(F.col("hired").desc(), F.col("id"), F.col("department"))
    )


def departments_above_mean_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For every year, the departments above that year's own mean."""
    counts = department_counts(hires, departments, by_year=True)
    with_mean = counts.withColumn("mean_hires", mean_over("hired", ["year"]))
    return (
        with_mean.where(F.col("hired") > F.col("mean_hires"))
        .select("year", "id", "department", "hired")
        .orderBy("year", F.col("hired").desc(), "id")
    )


def hire_times_parsed(hires: DataFrame) -> DataFrame:
    """Every hire row with its zone-less hire time, year and quarter."""
    dated = with_hire_time(hires)
    return dated.select(
        "id", "datetime", F.col("t").alias("hire_time"),
        F.year("t").alias("year"), F.quarter("t").alias("quarter"),
    )


def top_jobs_per_department(hires: DataFrame, year: int = REPORT_YEAR, k: int = 3) -> DataFrame:
    """The ``k`` job ids with most hire rows of one year per department id."""
    dated = with_hire_time(hires).where(F.year("t") == year)
    both_ids = F.col("department_id").isNotNull() & F.col("job_id").isNotNull()
    counts = dated.groupBy("department_id", "job_id").agg(
        F.count(F.lit(1)).alias("hires"), F.max(both_ids).alias("_ids")
    ).where("_ids")
    ranked = top_k_per_group(counts, "department_id", "hires", "job_id", k)
    return ranked.select("department_id", "rank", "job_id", "hires")


def monthly_hires_by_department(hires: DataFrame) -> DataFrame:
    """Hire rows per department id and month, with the year-to-date running total."""
    dated = with_hire_time(hires).where(F.col("t").isNotNull())
    monthly = dated.groupBy(
        "department_id", F.year("t").alias("year"), F.month("t").alias("month")
    ).agg(F.count(F.lit(1)).alias("hires"))
    ytd = Window.partitionBy("department_id", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("year_to_date", F.sum("hires").over(ytd))


def quarter_over_quarter_change(hires: DataFrame) -> DataFrame:
    """Hire rows per department id and quarter beside the previous calendar quarter's."""
    dated = with_hire_time(hires).where(F.col("t").isNotNull())
    quarterly = dated.groupBy(
        "department_id", F.year("t").alias("year"), F.quarter("t").alias("quarter")
    ).agg(
        F.count(F.lit(1)).alias("hires"), F.max(F.col("department_id").isNotNull()).alias("_known")
    ).where("_known").drop("_known")
    index = F.col("year") * 4 + F.col("quarter") - 1
    w = Window.partitionBy("department_id").orderBy(index)
    prev_index = F.lag(index).over(w)
    prev_hires = F.lag("hires").over(w)
    previous = F.when(prev_index == index - 1, prev_hires).otherwise(F.lit(0)).cast("bigint")
    out = quarterly.withColumn("previous_hires", previous)
    return out.withColumn("change", F.col("hires") - F.col("previous_hires"))


# -- jobs over a folder of stored tables ---------------------------------------------------


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return hires_by_quarter(*_tables(spark, folder, "hired_employees", "departments", "jobs"))


def run_hires_by_year_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return hires_by_year_quarter(*_tables(spark, folder, "hired_employees", "departments", "jobs"))


def run_hires_by_quarter_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    return hires_by_quarter_by_ids(read_table(spark, folder, "hired_employees"))


def run_departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return departments_above_mean(*_tables(spark, folder, "hired_employees", "departments"))


def run_department_hires_vs_mean(spark: SparkSession, folder: str) -> DataFrame:
    return department_hires_vs_mean(*_tables(spark, folder, "hired_employees", "departments"))


def run_departments_above_mean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return departments_above_mean_by_year(*_tables(spark, folder, "hired_employees", "departments"))


def run_hire_times_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return hire_times_parsed(read_table(spark, folder, "hired_employees"))


def run_top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return top_jobs_per_department(read_table(spark, folder, "hired_employees"))


def run_monthly_hires_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hires_by_department(read_table(spark, folder, "hired_employees"))


def run_quarter_over_quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    return quarter_over_quarter_change(read_table(spark, folder, "hired_employees"))



def run_hires_by_quarter_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarterly report as JSON Lines and return each row beside its JSON text."""
    from talentgrid.session import run_folder

    rows = hires_by_quarter_json(*_tables(spark, folder, "hired_employees", "departments", "jobs"))
    target = f"{run_folder(spark, 'hires_by_quarter_json')}/hires_by_quarter.jsonl"
    rows.write.parquet(f"{target}.rows")
    # Rows come back in the order of files; the report's order has to be made again.
    written = spark.read.parquet(f"{target}.rows").orderBy(*_name_order("department", "job"))
    written.select("json").write.text(target)
    return written
