"""Command line: run the load, a dry run, or any report, e.g. under ``spark-submit``.

    python -m skyledger refresh --tables DIR --store DIR --as-of 2025-07-01 --run-ts "2025-07-01 06:00:00"
    python -m skyledger dry-run --tables DIR --store DIR --as-of 2025-07-01
    python -m skyledger report route_frequency --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skyledger", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load new legs into the target store")
    r.add_argument("--tables", required=True, help="folder of source tables (Parquet)")
    r.add_argument("--store", required=True, help="folder of the target store (shared storage)")
    r.add_argument("--as-of", required=True)
    r.add_argument("--run-ts", required=True)
    r.add_argument("--strict", action="store_true", help="load nothing while a registration is in no aircraft row")
    d = sub.add_parser("dry-run", help="count what a load would write, writing nothing")
    d.add_argument("--tables", required=True)
    d.add_argument("--store", required=True)
    d.add_argument("--as-of", required=True)
    q = sub.add_parser("report", help="run one report and write it as Parquet")
    q.add_argument("name", help="report name, e.g. route_frequency")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True, help="new folder to write the report to")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"skyledger-{args.command}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    from skyledger.sources.store import LogbookStore
    from skyledger.sources.tables import read_sources

    if args.command == "refresh":
        from skyledger.plans.refresh import refresh

        sources, store = read_sources(spark, args.tables), LogbookStore(spark, args.store)
        result = refresh(spark, sources, store, args.as_of, args.run_ts, strict=args.strict)
        print(f"published version {result.version.number}; new legs: {result.new_legs}")
        store.counts().show()
    elif args.command == "dry-run":
        from skyledger.plans.logbook import dry_run_counts

        dry_run_counts(spark, read_sources(spark, args.tables), LogbookStore(spark, args.store), args.as_of).show()
    else:
        from skyledger.plans import logbook, reports, steps

        for module in (logbook, reports, steps):
            fn = getattr(module, f"run_{args.name}", None)
            if fn is not None:
                fn(spark, args.tables).write.parquet(args.out)
                break
        else:
            print(f"unknown report: {args.name}", file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
