"""Command line: run the daily job, finish a stopped run, or run one job to a folder.

    python -m tickframe refresh --tables DIR --out BASE [--run-ts 2024-03-04T15:06:07]
    python -m tickframe resume  --tables DIR --out BASE --run-ts 2024-03-04T15:06:07
    python -m tickframe job pe_ratios --tables DIR --out PATH

Under ``spark-submit`` the session comes from the submit settings; run directly, it is a
local session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from pyspark.sql import SparkSession

from tickframe.session import build_session

# Job name -> module under tickframe that defines ``<name>_job``.
JOB_MODULES = [
    "plans.ingest", "plans.quotes", "plans.cleaning", "plans.valuation", "plans.quality", "plans.screening",
    "plans.staging", "plans.refresh", "plans.incremental", "streaming.landing",
]


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"tickframe.{module_name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickframe")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "resume"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True, help="folder of the landed tables")
        p.add_argument("--out", required=True, help="base folder of the run's outputs")
        p.add_argument("--run-ts", required=command == "resume", help="run time, ISO format")
        p.add_argument("--watchlist", help="CSV file with a column stock_symbol, instead of the landed watchlist")
        p.add_argument("--saved-pages", help="folder of saved HTML pages with their list, instead of the landed pages")
        p.add_argument("--start", default="2014-01-01", help="first bar date kept")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True, help="folder the result is written to as Parquet")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active or build_session()
    if args.command in ("refresh", "resume"):
        from tickframe.plans import refresh
        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None
        manifest = refresh.daily_full_refresh(spark, args.tables, args.out, run_ts, args.start,
                                              watchlist=args.watchlist, saved_pages=args.saved_pages)
        for row in manifest.collect():
            print(f"{row.export}\t{row.row_count}\t{row.path}")
    else:
        find_job(args.name)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
