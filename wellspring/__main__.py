"""Command line: run the full refresh, or any job, against a landing zone.

    python -m wellspring refresh ZONE PROCESSED_DIR PRESENTATION_DIR
    python -m wellspring run plans.findings.gap_change ZONE [--out PATH] [--show N]

With spark-submit, pass this file as the application. ``run`` takes a job by its module path
below the package; its result is written as Parquet to ``--out`` or printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _job(path: str):
    module, _, name = path.rpartition(".")
    if not module:
        raise SystemExit(f"expected module.function below the package, got {path!r}")
    return getattr(importlib.import_module(f"wellspring.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wellspring")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="create both layers, ingest, then analyse")
    refresh.add_argument("zone")
    refresh.add_argument("processed")
    refresh.add_argument("presentation")
    run = sub.add_parser("run", help="run one job and write or show its result")
    run.add_argument("job")
    run.add_argument("zone")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("wellspring").getOrCreate()
    if args.command == "refresh":
        from wellspring.plans.layers import refresh_layers

        refresh_layers(spark, args.zone, args.processed, args.presentation).show(truncate=False)
        return 0
    df = _job(args.job)(spark, args.zone)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
