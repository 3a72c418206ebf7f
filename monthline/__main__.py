"""Run one job from the command line.

    python -m monthline JOB BASE_DIR [--out PATH [--overwrite]] [--show N] [--cores N] [--explain]

JOB is any job of ``monthline.plans`` (for example ``dashboard_view``,
``quality_report`` or ``incremental_load``); BASE_DIR holds the tables as
``<name>.parquet``.  With ``--out`` the result is written there as Parquet,
otherwise the first ``--show`` rows are printed.  On a cluster, submit the
same module with ``spark-submit`` and the session's own settings are used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from monthline.plans import dashboard, loading, profiles, replies

JOBS = {}
for _module in (dashboard, replies, loading, profiles):
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        if callable(_fn) and not _name.startswith("_") and getattr(_fn, "__module__", "") == _module.__name__:
            JOBS.setdefault(_name, _fn)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m monthline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--overwrite", action="store_true", help="replace --out if it exists")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=0, help="run locally on this many cores")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)

    if args.cores:
        from monthline.session import local_session

        spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    else:
        spark = SparkSession.builder.appName(f"monthline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
