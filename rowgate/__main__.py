"""Run one job over a folder of tables and write its result as Parquet.

    python -m rowgate JOB TABLES_DIR OUTPUT_DIR

The session comes from ``spark-submit`` (or a local one when run directly);
set ``spark.checkpoint.dir`` to a shared folder for jobs that write.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rowgate.jobs import analytics, checks, exports, landing, publish, reports, streams

MODULES = (checks, reports, landing, publish, streams, analytics, exports)


def find_job(name: str):
    """The job function called ``name`` in :mod:`rowgate.jobs`."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m rowgate", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("tables_dir")
    p.add_argument("output_dir")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"rowgate-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
