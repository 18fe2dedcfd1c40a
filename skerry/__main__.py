"""Run one job from the command line.

    python -m skerry engagement.hourly_user_stats /data/tables --show 20

On a cluster, submit a two-line launcher that calls ``skerry.__main__.main()``;
the master and resources then come from ``spark-submit``.

The job is ``<plans module>.<function>``, a function of ``(spark, base)`` in
``skerry.plans``. The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from skerry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skerry", description="Run a skerry job over a table folder.")
    parser.add_argument("job", help="plans module and function, such as engagement.hourly_user_stats")
    parser.add_argument("base", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="write the result to this folder as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"skerry.plans.{module}"), name)
    spark = build_session(master=args.master, shuffle_partitions=None)
    result = job(spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
