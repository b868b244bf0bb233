"""Command line: run one job on a data folder and write its result.

    python -m seriesqc annual_continuity /data/qc /data/out/continuity
    python -m seriesqc monthly_missing /data/qc /data/out/monthly --format csv
    python -m seriesqc export_wide /data/qc /data/out/wide --station Demo --element RR --from-year 2000
    python -m seriesqc --list

The data folder holds the tables as ``<name>.parquet``; the output path must
not exist yet.  The session is taken
from ``spark-submit`` when run there, or a local one is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from seriesqc.plans import (
    completeness, dashboard, exports, gaps, ingest, profile, report, selection, stations, uploads
)

JOB_MODULES = [gaps, completeness, profile, selection, ingest, report, exports, dashboard, stations, uploads]


def jobs() -> dict:
    """Every job function ``(spark, data_dir) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seriesqc", description="Run a completeness job on a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="output path")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--station", action="append", help="only this station; may be repeated")
    parser.add_argument("--element", action="append", help="only this element; may be repeated")
    parser.add_argument("--from-year", type=int, help="only this year and later ones")
    parser.add_argument("--to-year", type=int, help="only this year and earlier ones")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            first = (inspect.getdoc(fn) or "").splitlines()[0:1]
            print(f"{name:32s} {first[0] if first else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and an output path")
    chosen = {
        "stations": args.station, "parameters": args.element, "year_from": args.from_year, "year_to": args.to_year
    }
    options = {"selection": chosen} if any(v is not None for v in chosen.values()) else {}
    if options and "selection" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} takes no selection")
    spark = SparkSession.builder.appName(f"seriesqc-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **options)
    if args.format == "csv":
        from seriesqc.sources.sinks import write_csv

        write_csv(result, args.out)
    else:
        result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
