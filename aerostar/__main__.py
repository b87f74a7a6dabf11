"""Command-line runner: ``python -m aerostar JOB BASE_DIR [--out PATH] [--show N]``.

Runs one job from :mod:`aerostar.jobs` over a folder of tables and either
writes its result as Parquet to ``--out`` or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerostar import jobs
from aerostar.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerostar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="one of: " + ", ".join(job_names()))
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: taken from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
