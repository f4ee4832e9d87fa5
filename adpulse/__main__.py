"""Run a job over a folder of tables: ``python -m adpulse <job> <base_dir> [--out PATH]``.

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (overwriting ``PATH``). ``python -m adpulse --list`` names
every job.
"""

from __future__ import annotations

import argparse
import sys

from adpulse.jobs.catalog import JOBS
from adpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse", description="Campaign traffic jobs on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.base_dir:
        parser.error("give a job from --list and the folder of tables")
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
