"""Run one job over a folder of tables from the command line.

    python -m candela <job> <data_dir> [--out PATH] [--show N] [--master URL] [--target PATH] [--servers HOSTS]

``<job>`` is the name of any ``*_job`` function in :mod:`candela.plans` or
:mod:`candela.streaming.jobs` without the suffix, for example
``price_index``, ``rolling_beta`` or ``ingest_candle_topic``. The result is
written as Parquet to ``--out`` or printed. Jobs that keep tables work on those
in ``--target``, so a later call resumes or replaces them; topic jobs read from
the Kafka brokers that ``--servers`` names instead of the topic dump.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from candela.session import build_session

JOB_MODULES = ["candela.plans.analytics", "candela.plans.snapshots", "candela.plans.universe",
               "candela.plans.topics", "candela.plans.maintenance", "candela.plans.refresh", "candela.plans.restore",
               "candela.streaming.jobs"]


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="candela", description="Run a market-data job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--target", help="folder of the tables that the job keeps")
    parser.add_argument("--servers", help="Kafka bootstrap servers to read the topics from")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {name: value for name in ("target", "servers") if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = build_session(args.master, app_name=f"candela-{args.job}")
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
