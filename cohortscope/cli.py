"""Command line: run a named query, build the models, or gate a run on the quality checks.

    python -m cohortscope load-seeds --data /data/csv --out /data/book
    python -m cohortscope query mart_cohort_engagement --data /data/book [--out /tables/report]
    python -m cohortscope build-models --data /data/book --out /tables/models
    python -m cohortscope quality-report --data /data/book --out /tables/quality

``load-seeds`` turns headered CSV files into the Parquet tables that the other commands read.
``quality-report`` prints every check and exits with status 1 when any check fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from cohortscope.plans import build, jobs
from cohortscope.session import build_session


def query_jobs() -> dict[str, Callable]:
    """The named queries: the public functions that the jobs module itself defines."""
    own = inspect.getmembers(jobs, inspect.isfunction)
    return {name: f for name, f in own if f.__module__ == jobs.__name__ and not name.startswith("_")}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", help="Spark master; omit on a cluster")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder with the raw Parquet tables")
    q.add_argument("--out", help="write the result as Parquet here instead of printing it")
    s = sub.add_parser("load-seeds", help="turn CSV seeds into the raw Parquet tables")
    s.add_argument("--data", required=True, help="folder with the headered CSV files")
    s.add_argument("--out", required=True, help="folder for the raw Parquet tables")
    for name in ("build-models", "quality-report"):
        c = sub.add_parser(name)
        c.add_argument("--data", required=True, help="folder with the raw Parquet tables")
        c.add_argument("--out", required=True, help="folder for the published models")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "query" and args.name not in query_jobs():
        print(f"unknown query: {args.name}", file=sys.stderr)
        return 2
    spark = build_session("cohortscope", master=args.master)
    if args.command == "query":
        df = query_jobs()[args.name](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            print(*df.columns, sep="\t")
            for row in df.toLocalIterator():  # a partition at a time
                print(*row, sep="\t")
        return 0
    if args.command == "load-seeds":
        build.load_csv_seeds(spark, args.data, args.out)
        return 0
    if args.command == "build-models":
        build.model_build(spark, args.data, args.out).show(truncate=False)
        return 0
    report = build.quality_report(spark, args.data, args.out)
    report.orderBy("check_name", "model", "column_name").show(30, truncate=False)
    failed = build.failed_checks(report)
    for model, column, check, failures in failed:
        print(f"FAILED {check} {model}.{column}: {failures}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
