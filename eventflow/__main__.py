"""Command line: run the daily batch job, the continuous job, or one named job.

    python -m eventflow batch --tables DIR --out DIR --date 2026-03-04
    python -m eventflow streaming --tables DIR --out DIR [--date 2026-03-03] [--every "1 minute"]
    python -m eventflow query NAME --tables DIR --out DIR

``query`` runs one job of ``eventflow.plans`` (module.function, e.g.
``toll_tables.booth_stats``) and writes its result as Parquet.  Set the
master, ``spark.checkpoint.dir`` and other settings through ``spark-submit``
or the usual configuration files.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from datetime import date

from eventflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventflow")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="recompute one day: replace six day partitions")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--date", required=True)
    streaming = sub.add_parser("streaming", help="run the continuous job, by default over every message available now")
    streaming.add_argument("--tables", required=True)
    streaming.add_argument("--out", required=True)
    streaming.add_argument("--date", default=None, help="effective date of the registry snapshot, by default today")
    streaming.add_argument("--every", default=None, help="keep running, with a micro-batch at this interval")
    query = sub.add_parser("query", help="run one job and write its result as Parquet")
    query.add_argument("name", help="module.function under eventflow.plans")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "batch":
        from eventflow.plans.toll_batch import run_toll_batch_job

        for name, path in run_toll_batch_job(spark, args.tables, args.out, args.date).items():
            print(f"{name}\t{path}")
    elif args.command == "streaming":
        from eventflow.streaming.job import TollJob

        job = TollJob(spark, args.tables, args.out, args.date or date.today().isoformat())
        if args.every:
            job.start(args.every)
            spark.streams.awaitAnyTermination()
        else:
            job.run_available()
    else:
        module_name, _, function_name = args.name.rpartition(".")
        job = getattr(importlib.import_module(f"eventflow.plans.{module_name}"), function_name)
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
