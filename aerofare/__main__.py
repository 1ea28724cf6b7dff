"""Command line: run the layered refresh, or one job, on a Spark cluster.

    python -m aerofare refresh --source RAW_FILES --root ROOT [--refresh]
    python -m aerofare job MODULE:FUNCTION --folder TABLES --out OUTPUT

(or ``spark-submit aerofare/__main__.py ...`` with the package shipped
to the executors, for example with ``--py-files``).

``job`` runs any job of the form ``function(spark, folder)`` (for example
``aerofare.operators.fares:fare_by_route_job``) and writes its result to
``OUTPUT`` as Parquet, replacing what was there.
"""

import argparse
import importlib

from pyspark.sql import SparkSession

from aerofare.plans.layers import run_layered_refresh


def main(argv=None):
    parser = argparse.ArgumentParser(prog="aerofare")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land, decode, build silver and publish gold")
    refresh.add_argument("--source", required=True, help="raw export files, or a table of their lines")
    refresh.add_argument("--source-format", choices=["files", "lines"], default="files",
                         help="raw delimited files (default) or a Parquet table of lines")
    refresh.add_argument("--root", required=True, help="folder holding the layers")
    refresh.add_argument("--refresh", action="store_true", help="rebuild every layer")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("target", help="MODULE:FUNCTION taking (spark, folder)")
    job.add_argument("--folder", required=True, help="folder of <table>.parquet inputs")
    job.add_argument("--out", required=True, help="Parquet output folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"aerofare-{args.command}").getOrCreate()
    if args.command == "refresh":
        report = run_layered_refresh(spark, args.source, args.root, refresh=args.refresh,
                                     source_format=args.source_format)
        report.show(truncate=False)
    else:
        module, _, name = args.target.partition(":")
        fn = getattr(importlib.import_module(module), name)
        fn(spark, args.folder).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
