"""Run one job over a folder of tables: ``python -m talentgrid <job> <folder> [--output PATH]``.

With ``--output`` the result is written as Parquet (or JSON Lines with
``--format json``); otherwise its first rows are shown. Submit it with
``spark-submit`` to run on a cluster; the session's settings come from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from talentgrid.plans import approximate, csv_ingest, history, quality, registered_sql, reports, requests, snapshots
from talentgrid.streaming import deliveries as delivery_streams
from talentgrid.streaming import live_tables
from talentgrid.streaming import reports as report_streams
from talentgrid.streaming import requests as request_streams

MODULES = (reports, quality, snapshots, csv_ingest, history, requests, approximate, registered_sql,
           delivery_streams, request_streams, live_tables, report_streams)


def _is_job(fn) -> bool:
    """A job takes (spark, folder) and nothing else that is required."""
    params = list(inspect.signature(fn).parameters.values())
    required = [p.name for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in params[:2]] == ["spark", "folder"] and required == ["spark", "folder"]


def jobs() -> dict[str, object]:
    """Every ``run_<job>(spark, folder)`` function of the job modules, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and inspect.isfunction(fn) and fn.__module__ == module.__name__ and _is_job(fn):
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="talentgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"talentgrid-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        (writer.json(args.output) if args.format == "json" else writer.parquet(args.output))
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
