"""Run a named query over a folder of input tables and write or show its result.

    python -m postpulse count_per_second /data/posts --out /shared/results/count_per_second
    python -m postpulse rank_trailing_keywords /data/posts --show 20
    python -m postpulse --list
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import audience, dashboard, feed, store, streams, topic, trailing
from postpulse.session import build_session

_MODULES = (topic, trailing, feed, store, dashboard, streams, audience)


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query of ``postpulse.plans``: public functions taking ``(spark, data_dir)``."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse", description="Run a postpulse query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per input table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, fn in queries.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in queries or not args.data_dir:
        parser.error("give a query from --list and a data folder")
    spark = build_session(f"postpulse-{args.query}", master=args.master)
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
