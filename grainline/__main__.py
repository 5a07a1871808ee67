"""Command line.

``python -m grainline load --source DIR --warehouse DIR [--dataset NAME] [--cluster]``
refreshes all three datasets, or only the one named, prints each table's
validation report, and exits with status 1 if any selected dataset was not
published, for instance because one of its tables is missing.

``python -m grainline build --source DIR --warehouse DIR [--cluster]``
cleans the extracts first, publishes them, recreates the databases and views by
name, and prints their sizes and control totals.

``python -m grainline run shop.customer_revenue --source DIR --output DIR [--cluster]``
runs one job of ``grainline.plans`` (``module.function``) over the source
folder and writes its result as Parquet to a new output folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from grainline.datasets import DATASETS
from grainline.plans.databases import build_databases
from grainline.plans.loading import LoadFailed, load_all_datasets
from grainline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grainline")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="validated all-or-nothing refresh of datasets")
    load.add_argument("--source", required=True, help="folder holding the extracts")
    load.add_argument("--warehouse", required=True, help="folder holding the published versions")
    load.add_argument("--dataset", choices=sorted(DATASETS), help="refresh only this dataset")
    load.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    build = sub.add_parser("build", help="clean extracts and build databases to query by name")
    build.add_argument("--source", required=True, help="folder holding the extracts")
    build.add_argument("--warehouse", required=True, help="folder holding the published versions")
    build.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", help="module.function under grainline.plans, e.g. shop.customer_revenue")
    run.add_argument("--source", required=True, help="folder holding the tables")
    run.add_argument("--output", required=True, help="new folder for the result")
    run.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)
    if args.command == "run":
        return run_job(args)
    spark = build_session(f"grainline-{args.command}", cluster=args.cluster)
    if args.command == "build":
        build_databases(spark, args.source, args.warehouse).show(100, truncate=False)
        return 0
    try:
        load_all_datasets(spark, args.source, args.warehouse, args.dataset,
                          raise_on_failure=True).show(100, truncate=False)
    except LoadFailed as failure:
        for row in failure.rows:
            print(row)
        print(f"FAILED: {failure}", file=sys.stderr)
        return 1
    print("all selected datasets published")
    return 0


def run_job(args) -> int:
    module_name, _, function_name = args.job.partition(".")
    module = importlib.import_module(f"grainline.plans.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        print(f"no job {args.job} in grainline.plans", file=sys.stderr)
        return 2
    spark = build_session(f"grainline-{function_name}", cluster=args.cluster)
    job(spark, args.source).write.mode("errorifexists").parquet(args.output)
    print(f"{args.job} written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
