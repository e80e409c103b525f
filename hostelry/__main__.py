"""Command line: ``python -m hostelry <job> <table folder> [--show N] [--out PATH]``.

Runs one named job over a folder of ``<table>.parquet`` files and shows its first
rows, or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from .plans.registry import JOBS
from .session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="hostelry")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
