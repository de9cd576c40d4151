"""Run one warehouse job from the command line.

    python -m larder mart_courier_ledger /data/staging --out /data/out/ledger
    python -m larder --list

The job reads ``<staging>/<table>.parquet``; its result is shown, or written as
Parquet with ``--out``. Jobs that keep state write it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from larder import jobs
from larder.config import build_session


def available_jobs() -> dict:
    """Public functions of ``larder.jobs`` that take (spark, staging_folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("staging", nargs="?", help="folder holding the staged <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.staging:
        parser.error("give a job name from --list and the staging folder")
    spark = build_session(f"larder-{args.job}", master=args.master)
    result = registry[args.job](spark, args.staging)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
