"""Run one job from the command line and write its result as a new Parquet folder.

    python -m tickband --list
    python -m tickband high_value_ticks /data/ticks /data/out/high_value_ticks
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickband.plans import audits, replay, reports, signals, stores, streams


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of the plan modules: functions of ``(spark, table_dir, ...)`` returning a DataFrame."""
    found = {}
    for module in (signals, replay, reports, stores, streams, audits):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "table_dir"] and sig.return_annotation in (DataFrame, "DataFrame"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickband", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("table_dir", nargs="?", help="folder holding tick_messages, price_history, price_documents")
    parser.add_argument("output", nargs="?", help="new folder for the result (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.table_dir or not args.output:
        parser.error("give a known job, a table folder and an output folder")
    spark = SparkSession.builder.appName(f"tickband-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    available[args.job](spark, args.table_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
