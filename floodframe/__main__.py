"""Run one job from the command line and write its result.

    python -m floodframe flood_feature_table /data/tables /out/features --format csv
    python -m floodframe --list

Every public ``(spark, tables_dir, ...)`` function of ``floodframe.plans`` is a job.
The session comes from ``spark-submit`` (or a local one with ``--local N``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from floodframe.plans import factors, flagship, points, raster, runs, sheets

MODULES = [factors, flagship, points, raster, runs, sheets]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m floodframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="a new folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--local", type=int, default=0, help="run a local session with N cores")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.tables_dir or not args.output:
        parser.error("need a known job, a tables folder and an output path")
    from pyspark.sql import SparkSession

    if args.local:
        from floodframe.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.getOrCreate()
    result = table[args.job](spark, args.tables_dir)
    if args.format == "csv":
        from floodframe.sources.csv_io import write_csv

        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
