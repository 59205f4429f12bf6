"""Command line for scheduled runs.

Ship the package with the job, e.g. ``spark-submit --py-files salesmart.zip
salesmart/cli.py refresh ...``, or run ``python -m salesmart.cli ...`` where
pyspark and the package are importable.

Subcommands:

* ``refresh``: read the orders and products CSV extracts, validate them and
  replace the four star tables of a warehouse;
* ``reports``: run the eight standard reports over a warehouse and write them;
* ``sql``: answer an SQL statement over a warehouse and write the result;
* ``append``: append newly landed order-line files (Parquet) to an incremental fact.

Each prints a small status table.  The session comes from ``getOrCreate``, so
cluster settings given to ``spark-submit`` apply; the recommended runtime
settings are added on top.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.plans import workflows
from salesmart.runtime import apply_recommended_conf, work_path
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.incremental import IncrementalFactLoad


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description="Sales star warehouse jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="validate CSV extracts and replace the star tables")
    refresh.add_argument("--orders", required=True, nargs="+", help="orders CSV files or folders")
    refresh.add_argument("--products", required=True, nargs="+", help="products CSV files or folders")
    refresh.add_argument("--warehouse", required=True, help="warehouse folder")
    refresh.add_argument("--staging", help="staging folder (default: under the checkpoint folder)")

    reports = sub.add_parser("reports", help="run the standard reports over a warehouse")
    reports.add_argument("--warehouse", required=True)
    reports.add_argument("--out", required=True, help="folder receiving one table per report")

    sql = sub.add_parser("sql", help="answer SQL over a warehouse (snake_case or PascalCase names)")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--query", required=True)
    sql.add_argument("--out", required=True)

    append = sub.add_parser("append", help="append newly landed order-line files to an incremental fact")
    append.add_argument("--landed", required=True, nargs="+", help="order-line Parquet files or folders")
    append.add_argument("--target", required=True, help="incremental fact folder")
    return p


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    args = parser().parse_args(list(argv))
    apply_recommended_conf(spark)
    if args.command == "refresh":
        staging = args.staging or work_path(spark, "staging")
        counts = workflows.etl_full_refresh(spark, args.orders, args.products, Warehouse(spark, args.warehouse), staging)
        counts.show(truncate=False)
    elif args.command == "reports":
        workflows.report_suite(spark, Warehouse(spark, args.warehouse), args.out).show(truncate=False)
    elif args.command == "sql":
        result = workflows.adhoc_sql(Warehouse(spark, args.warehouse), args.query)
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
    elif args.command == "append":
        load = IncrementalFactLoad(spark, args.target).load(spark.read.parquet(*args.landed))
        print("nothing new" if load is None else f"committed load {load}")


def main(argv: Sequence[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    parser().parse_args(args)
    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
