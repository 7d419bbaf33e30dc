"""Run one job from the command line.

    python -m hyperplane training_jobs:linear_logistic_job /data/tables --out /data/out/history
    python -m hyperplane model_jobs:model_error_counts /data/tables --show 20

The job is ``module:function`` inside ``hyperplane.plans`` (or
``streaming.jobs:...`` for streams); it is called as
``function(spark, data_dir)`` and its DataFrame is written as Parquet to
``--out`` (replacing earlier output) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from hyperplane.session import build_session


def resolve(target: str):
    module_name, _, function = target.partition(":")
    if not function:
        raise SystemExit("give the job as module:function, e.g. training_jobs:linear_logistic_job")
    package = "hyperplane" if module_name.startswith("streaming.") else "hyperplane.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hyperplane", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. training_jobs:linear_logistic_job")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
