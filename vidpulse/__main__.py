"""Run one job from the command line and write its result as Parquet.

    python -m vidpulse JOB ROOT OUTPUT [--master local[8]] [--as-of 2025-12-01T00:00:00Z]

``ROOT`` holds the tables (``{name}.parquet``); jobs that write their own
outputs put them under ``spark.checkpoint.dir`` unless the job is given
``out``; the returned result is written to ``OUTPUT``.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from vidpulse import jobs
from vidpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="vidpulse", description="Run a vidpulse job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("root", help="folder holding the tables")
    parser.add_argument("output", help="where to write the job's result (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--as-of", default=None, help="ISO-8601 report time for time-dependent jobs")
    parser.add_argument("--files", nargs="+", help="seed CSV files, for rotate_from_csv")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of.replace("Z", "+00:00"))
    if "files" in inspect.signature(fn).parameters:
        kwargs["files"] = args.files
    fn(spark, args.root, **kwargs).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
