"""Command line: ``python -m tiermart <job> <source_dir> [options]``.

Runs one job of :mod:`tiermart.commands` over the raw tables in
``source_dir`` and shows its result or writes it as Parquet. ``refresh``
runs the gated daily refresh from CSV feeds into ``--warehouse``; its run
date defaults to today.
"""

from __future__ import annotations

import argparse
import inspect

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiermart import commands
from tiermart.plans import jobs as warehouse_jobs
from tiermart.sources import Warehouse


def _jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(commands).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == commands.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="tiermart", description=__doc__)
    parser.add_argument("job", choices=sorted([*jobs, "refresh"]))
    parser.add_argument(
        "source_dir",
        help="folder with the raw feed tables as <name>.parquet; for refresh, the folder of <name>.csv feeds",
    )
    parser.add_argument("--warehouse", help="refresh only: warehouse root folder")
    parser.add_argument("--set-aside-faulty", action="store_true", help="refresh only: publish gold without faulty order lines instead of stopping")
    parser.add_argument("--as-of", help="run date (ISO), default 2026-01-01")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tiermart-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("spark.tiermart.as_of", args.as_of)
    if args.job == "refresh":
        if not args.warehouse:
            parser.error("refresh needs --warehouse")
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
        run = warehouse_jobs.Run(Warehouse(spark, args.warehouse), as_of)
        result = warehouse_jobs.refresh(run, args.source_dir, set_aside_faulty=args.set_aside_faulty)
    else:
        result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
