"""Command line: run one job over a folder of tables and write its result.

    python -m rollcall JOB TABLES_DIR OUTPUT [--format parquet|csv|json]
    spark-submit --py-files rollcall.zip rollcall/__main__.py JOB TABLES_DIR OUTPUT
    python -m rollcall --list

The result is written to OUTPUT (which must not exist) in the chosen format.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rollcall.plans import attendance, files, numbers, people, roster

_MODULES = (roster, attendance, files, people, numbers)
# Plain table loaders share the job signature but are not jobs.
_LOADERS = {"roster", "attendance", "number_lists", "landed_lines", "decoded_workbooks"}


def jobs() -> dict:
    """Every public plan function needing only (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and name not in _LOADERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Run one job from the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rollcall-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
