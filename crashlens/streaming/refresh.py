"""Incremental refresh of the crash report as new extract files land.

Each table has a landing folder.  A file stream per table appends newly landed
files to a stored copy of the table (exactly once, tracked in the stream's
checkpoint), and the report is then recomputed over the stored tables.  A
file is never counted twice, even when a refresh is stopped half way and run
again, and the answers equal a full run over all files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.report import run_report
from crashlens.sources.tables import REPORT_TABLES, SCHEMAS, from_frames
from crashlens.streaming.files import append_files, read_arrivals, run_until_caught_up


def stored_table(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/tables/{name}"


def ingest_landed_files(spark: SparkSession, landing: Mapping[str, str], store_dir: str,
                        fmt: str = "parquet") -> dict[str, DataFrame]:
    """Appends files that landed since the last call to the stored tables; returns them.

    One stream per table; the streams run side by side in the session.
    """
    queries = []
    for name, landing_dir in landing.items():
        stream = read_arrivals(spark, landing_dir, SCHEMAS[name], fmt)
        queries.append(append_files(stream, stored_table(store_dir, name), f"{store_dir}/checkpoints/{name}",
                                    wait=False))
    for query in queries:
        run_until_caught_up(query)
    return {name: spark.read.schema(SCHEMAS[name]).parquet(stored_table(store_dir, name)) for name in landing}


def refresh_report(spark: SparkSession, landing: Mapping[str, str], store_dir: str, out_dir: str,
                   selection: str | Iterable[int] = "all", fmt: str = "parquet") -> DataFrame | None:
    """Takes in newly landed extract files and rewrites the report over all of them.

    ``landing`` maps each of the six report tables to its landing folder.
    Returns the answer sheet as written.
    """
    missing = [n for n in REPORT_TABLES if n not in landing]
    if missing:
        raise ValueError(f"no landing folder for {missing}")
    tables = ingest_landed_files(spark, landing, store_dir, fmt)
    return run_report(from_frames(tables), out_dir, selection)
