"""Run one job over a folder of tables.

    python -m tallyframe <job> <tables_dir> [--out FOLDER] [--show N] [--master URL]
    python -m tallyframe <job> --files TEXT_FILES [--runs FOLDER]
    python -m tallyframe <job> --files TABLE=TEXT_FILES [--files TABLE=TEXT_FILES]
    python -m tallyframe --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyframe.plans.catalog import jobs
from tallyframe.session import build_session
from tallyframe.sources.tables import LINE_TABLES, TEXT_FIELDS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description="Run a tallyframe job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--files", action="append", default=[],
                        help="text files to read instead of the job's table; TABLE=FILES, repeated, for jobs of several tables")
    parser.add_argument("--runs", help="folder under which the job writes its run folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(catalog))
        return 0
    if args.job not in catalog or not (args.tables or args.files):
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    named = {table: files for table, _, files in (f.partition("=") for f in args.files)
             if files and table in (*LINE_TABLES, *TEXT_FIELDS)}
    if args.files and len(named) != len(args.files) and len(args.files) > 1:
        parser.error("of several --files, each must name its own table as TABLE=FILES")
    plain = args.files[0] if args.files and not named else None
    given = {k: v for k, v in {"files": plain, "base_out": args.runs}.items() if v}
    if not given.keys() <= inspect.signature(catalog[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --runs, and --files only as TABLE=FILES")
    spark = build_session(args.master, app_name=f"tallyframe-{args.job}")
    result = catalog[args.job](spark, named or args.tables, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
