"""Run one query and write its result.

    spark-submit --py-files reelstats.zip reelstats/cli.py worst_movies \\
        hdfs:///warehouse/ratings-service --output hdfs:///reports/worst_movies

    python -m reelstats.cli --list

Queries are the ``(spark, data_dir) -> DataFrame`` functions of the ``plans``
modules; their other parameters keep their defaults. The result is written as
Parquet to ``--output`` (refusing an existing folder) or, with ``--show N``,
its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def available_queries() -> dict:
    """Query name to function, for every query function in ``reelstats.plans``."""
    from reelstats.plans import analytics, export, ingest, jobs, model_jobs, recommend, release, reports, streams, upkeep, upserts

    found = {}
    for module in (analytics, ingest, export, jobs, upserts, streams, recommend, reports, model_jobs, upkeep, release):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            if fn.__annotations__.get("return") not in ("DataFrame", "DataFrame | None"):
                continue
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a ratings query and write its result.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per table; delivered lines may be text files in a subfolder")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows instead")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.list:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error("give a query name from --list and a data folder")
    if not args.output and not args.show:
        parser.error("give --output or --show")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reelstats {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
