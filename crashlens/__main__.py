"""Command line: run the crash report over a folder of extracts.

    python -m crashlens report --tables DIR --out DIR [--select 4,6,7] [--csv]
    spark-submit --py-files crashlens.zip crashlens/__main__.py report --tables DIR --out DIR

``--tables`` holds one ``<table>.parquet`` per table, or with ``--csv`` one
headered CSV file or folder per table named ``<table>.csv``.  The selection is
checked before anything is read or written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import parse_selection, run_report
from crashlens.sources.csv import load_extracts
from crashlens.sources.tables import REPORT_TABLES, from_frames, open_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description="Road-collision analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="answer the standard analyses and write them as CSV")
    rep.add_argument("--tables", required=True, help="folder holding the extracts")
    rep.add_argument("--out", required=True, help="folder for the answers")
    rep.add_argument("--select", default="all", help="'all' or analysis numbers such as 4,6,7")
    rep.add_argument("--csv", action="store_true", help="read headered CSV extracts instead of Parquet")
    args = parser.parse_args(argv)

    try:
        numbers = parse_selection(args.select)
    except ValueError as exc:
        parser.error(str(exc))
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName("crashlens-report").getOrCreate()
    try:
        if args.csv:
            root = args.tables.rstrip("/")
            tables = from_frames(load_extracts(spark, {n: f"{root}/{n}.csv" for n in REPORT_TABLES}))
        else:
            tables = open_tables(spark, args.tables, REPORT_TABLES)
        sheet = run_report(tables, args.out, numbers)
        if sheet is not None:
            sheet.show(truncate=False)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
