"""Appending arriving person records to a stored table.

Both jobs read the landing folder as a file stream and append to a Parquet
table through the exactly-once file sink; a restart resumes from the
checkpoint, so no file is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.files import append_files, read_arrivals


def ingest_records(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                   table: str = "primary_person", max_files_per_trigger: int | None = None,
                   trigger: dict | None = None):
    """Appends every arriving row (repeats included) to ``table_dir``; returns the
    table once caught up, or the running query for a continuous ``trigger``."""
    stream = read_arrivals(spark, landing_dir, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger)
    query = append_files(stream, table_dir, checkpoint_dir, trigger=trigger)
    return query or spark.read.schema(SCHEMAS[table]).parquet(table_dir)


def ingest_distinct_records(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            table: str = "primary_person", max_files_per_trigger: int | None = None,
                            trigger: dict | None = None):
    """Appends only the first arrival of each distinct row; a later exact repeat is
    dropped however late it comes, also after a restart.

    The seen rows live in the stream's state store.  For large inputs run the
    session with the RocksDB state store provider so that state spills to disk.
    """
    stream = read_arrivals(spark, landing_dir, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger)
    query = append_files(stream.dropDuplicates(), table_dir, checkpoint_dir, trigger=trigger)
    return query or spark.read.schema(SCHEMAS[table]).parquet(table_dir)
