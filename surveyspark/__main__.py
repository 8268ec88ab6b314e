"""Run one survey job from the command line and write its result.

    python -m surveyspark JOB ROOT OUT [--format parquet|csv] [--partition-by tenant_id]
    python -m surveyspark nps_summary /data/survey /out/nps_summary

JOB is the name of a job in ``surveyspark.plans`` (for example ``nps_summary`` or
``response_detail``), ROOT the folder of raw survey tables and OUT a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from . import plans
from .session import create_session


def available_jobs() -> dict:
    """Every job ``job(spark, root)`` of the plans modules, by name."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="surveyspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--partition-by", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(jobs))}")
    spark = create_session()
    result = jobs[args.job](spark, args.root)
    writer = result.write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(args.partition_by)
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
