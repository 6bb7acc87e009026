"""Run one job over a folder of tables and write its result as Parquet.

    python -m faresight JOB TABLES_DIR OUT_DIR [--master local[8]]
    python -m faresight --list

or run the live service, see ``python -m faresight serve --help``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from faresight.plans import drivers, fare, ingest, live, service, trend, upkeep
from faresight.session import build_session


def jobs() -> dict:
    """Every ``(spark, tables_dir)`` job of the plans, by function name."""
    found = {}
    for module in (drivers, ingest, fare, trend, live, service, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main() -> None:
    if sys.argv[1:2] == ["serve"]:
        service.main(sys.argv[2:])
        return
    parser = argparse.ArgumentParser(prog="faresight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name:32s} {summary[0]}")
        return
    if not (args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    spark = build_session(app_name=f"faresight-{args.job}", master=args.master)
    available[args.job](spark, args.tables_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
