"""Run a job from the command line.

    python -m ledgerlens --list
    python -m ledgerlens top_claims_previous_quarter /data/folder
    python -m ledgerlens claims_by_insurer_quarter /data/folder --out /data/out/claims --master local[8]

Without ``--out`` the result is shown; with it the result is written as a
Parquet table.  Streaming jobs are started from Python
(:mod:`ledgerlens.streaming.jobs`), since they need landing and checkpoint
folders.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import discovery, ingest, ledger_views, rankings, search

MODULES = (rankings, ledger_views, search, ingest, discovery)


def jobs() -> dict:
    """Every job taking (spark, folder) as its first two parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                rest = [p for p in list(inspect.signature(fn).parameters.values())[2:]]
                if all(p.default is not inspect.Parameter.empty for p in rest):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledger analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="data folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job from --list and a data folder")
    from ledgerlens.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
