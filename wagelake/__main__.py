"""Command line for scheduled runs.

    python -m wagelake full   --raw RAW_DIR --lake LAKE_DIR [--run-date YYYY-MM-DD]
    python -m wagelake bronze --raw RAW_DIR --lake LAKE_DIR [--run-date ...]
    python -m wagelake silver --lake LAKE_DIR [--run-date ...]
    python -m wagelake gold   --lake LAKE_DIR
    python -m wagelake report NAME --raw RAW_DIR --out OUT_DIR

RAW_DIR holds salary, employee, department (and payment_feed) as Parquet
tables or, with --csv, the first three as folders of CSV files. Reports are written as Parquet to OUT_DIR/NAME, replacing earlier
output. The Spark session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from wagelake.plans import from_tables
from wagelake.plans.layers import (
    LayerPaths,
    read_landed,
    run_bronze,
    run_full,
    run_gold,
    run_silver,
)
from wagelake.sources.files import write_layer
from wagelake.sources.tables import load_payroll


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wagelake")
    parser.add_argument("command", choices=["full", "bronze", "silver", "gold", "report"])
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--raw")
    parser.add_argument("--lake")
    parser.add_argument("--out")
    parser.add_argument("--csv", action="store_true", help="RAW_DIR holds CSV folders")
    parser.add_argument("--run-date", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wagelake-{args.command}").getOrCreate()
    if args.command == "report":
        job = getattr(from_tables, args.name or "", None)
        if (job is None or args.name.startswith("_")
                or getattr(job, "__module__", None) != from_tables.__name__):
            parser.error(f"unknown report {args.name!r}")
        write_layer(job(spark, args.raw), f"{args.out.rstrip('/')}/{args.name}")
        return 0
    paths = LayerPaths(args.lake.rstrip("/"))
    if args.command in ("full", "bronze"):
        raw = (read_landed(spark, args.raw) if args.csv
               else load_payroll(spark, args.raw).as_dict())
    if args.command == "full":
        run_full(spark, raw, paths, args.run_date)
    elif args.command == "bronze":
        run_bronze(spark, raw, paths, args.run_date).show()
    elif args.command == "silver":
        run_silver(spark, paths, args.run_date)
    else:
        run_gold(spark, paths)
    return 0


if __name__ == "__main__":
    sys.exit(main())
