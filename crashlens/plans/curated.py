"""Curated tables kept on storage: the current crash table, its quarantine, and the
person-vehicle fact table shared by the per-unit analyses.

Writers take an explicit folder.  Every write either replaces a folder the job
owns or adds a complete change of a keyed table, so a job that dies half way
can simply be run again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import utc_year
from crashlens.plans import quality
from crashlens.plans.crashes import current_crash_facts
from crashlens.sources.keyed import COMPACT_EVERY, apply_change, read_current
from crashlens.sources.tables import SCHEMAS
from crashlens.sources.workspace import stored


def apply_crash_reports(reports: DataFrame, current_dir: str, change: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> int:
    """Upserts crash report rows into the current crash table at ``current_dir``.

    The rows' latest version per crash is written as one change of the keyed
    table; a stored row is replaced only by a higher version, and applying the
    same rows again leaves the table unchanged.  ``change`` numbers the change
    (a stream passes its batch id, so a replayed batch rewrites the same one).
    """
    return apply_change(reports, current_dir, ["CRASH_ID"], SCHEMAS["crash_reports"], "VERSION_NBR",
                        change, compact_every)


def read_current_crashes(spark: SparkSession, current_dir: str) -> DataFrame:
    """The current crash table: the highest-version report of each crash."""
    return read_current(spark, current_dir, ["CRASH_ID"], SCHEMAS["crash_reports"], "VERSION_NBR")


def quarantine_crash_reports(reports: DataFrame, current_dir: str, quarantine_dir: str,
                             batch: str = "0") -> DataFrame:
    """Validates arriving crash report rows.

    Rows failing a check are written with their reason to
    ``quarantine_dir/batch=<batch>`` (rewritten if the batch is run again);
    rows that pass are upserted into the current crash table.  Returns every
    arriving row's CRASH_ID, VERSION_NBR and reason (NULL for rows that pass).
    """
    spark = reports.sparkSession
    checked = reports.withColumn("reason", quality.crash_report_problem(reports))
    failed = checked.where(F.col("reason").isNotNull())
    passed = checked.where(F.col("reason").isNull())
    failed.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch}")
    apply_crash_reports(passed.drop("reason"), current_dir)
    kept = (spark.read.schema(failed.schema).parquet(f"{quarantine_dir}/batch={batch}")
            .select("CRASH_ID", "VERSION_NBR", "reason"))
    return kept.unionByName(passed.select("CRASH_ID", "VERSION_NBR", "reason"))


def write_person_vehicle_facts(facts: DataFrame, table_dir: str) -> DataFrame:
    """Writes the person-vehicle pairs as a Parquet table (replacing this folder only)
    and returns the table as read back."""
    facts.write.mode("overwrite").parquet(table_dir)
    return facts.sparkSession.read.schema(facts.schema).parquet(table_dir)


def publish_by_year(t: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Writes each table to ``store_dir/<table>``, in one folder per ``crash_year``, so that a
    report on one year reads only that year's files.

    The year is that of the crash's current report, for all its rows and report
    versions; rows without one are stored under NULL.  Returns (table_name, year,
    rows) of the stored tables.
    """
    # Stored once, since each table's write would look for the current reports again.
    years = stored(current_crash_facts(t).select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year")), "crash_years")
    counts = None
    for name, table in t.items():
        dated = table.join(years, "CRASH_ID", "left").select(*table.columns, "crash_year")
        # Each task writes its rows of every year, which saves shuffling the whole table once more.
        dated.write.mode("overwrite").partitionBy("crash_year").parquet(f"{store_dir}/{name}")
        written = table.sparkSession.read.schema(dated.schema).parquet(f"{store_dir}/{name}")
        rows = written.groupBy(F.col("crash_year").alias("year")).agg(F.count(F.lit(1)).alias("rows"))
        rows = rows.select(F.lit(name).alias("table_name"), "year", "rows")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts
