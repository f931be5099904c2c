"""Run one query from the command line and write its result as Parquet.

    python -m starmart tool_performance /data/product/raw --out /data/reports/tool_performance
    python -m starmart full_refresh /data/product/raw
    python -m starmart --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import jobs
from starmart.session import build_session

HELPERS = {"warehouse", "source_tables"}


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --out")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return 0
    if args.query not in available() or not args.source_dir:
        parser.error("unknown query or missing source_dir")
    spark = build_session(f"starmart-{args.query}")
    result = getattr(jobs, args.query)(spark, args.source_dir)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
