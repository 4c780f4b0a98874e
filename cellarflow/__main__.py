"""Run one query over a data folder and write its result as Parquet.

    python -m cellarflow <query> <data_dir> <output_dir>
    python -m cellarflow --list

Queries are the functions of :mod:`cellarflow.runners`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cellarflow import runners


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runners, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runners.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellarflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if not (args.query and args.data_dir and args.output_dir):
        parser.error("query, data_dir and output_dir are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"cellarflow-{args.query}").getOrCreate()
    queries[args.query](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
