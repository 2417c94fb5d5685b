"""File-stream plumbing shared by the streaming jobs.

Every writer runs with ``trigger(availableNow=True)`` by default: it processes
what has landed and stops, and the job then reads its result.  Passing another
trigger, for example ``{"processingTime": "1 minute"}``, starts the same query
to run continuously and returns its ``StreamingQuery`` handle instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


# Formats whose files carry column names, so a stream binds columns by name.
NAMED_FORMATS = ("parquet", "orc", "json")


def read_arrivals(spark: SparkSession, landing_dir: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing in ``landing_dir``, bound by column name.

    Only self-describing formats are accepted: a CSV stream would bind columns
    by position, so CSV extracts are loaded with :mod:`crashlens.sources.csv`
    and landed as Parquet first.
    """
    if fmt not in NAMED_FORMATS:
        raise ValueError(f"streams read {', '.join(NAMED_FORMATS)} files, not {fmt!r}")
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(writer: DataStreamWriter, trigger: dict | None, path: str | None = None,
           wait: bool = True) -> StreamingQuery | None:
    trigger = trigger or AVAILABLE_NOW
    writer = writer.trigger(**trigger)
    query = writer.start(path) if path else writer.start()
    if trigger == AVAILABLE_NOW and wait:
        run_until_caught_up(query)
        return None
    return query


def append_files(stream: DataFrame, table_dir: str, checkpoint_dir: str, name: str | None = None,
                 trigger: dict | None = None, wait: bool = True) -> StreamingQuery | None:
    """Appends a stream to a Parquet table exactly once.

    The file sink commits each batch to its own log, so a batch replayed after
    a failure is not written twice and readers see only committed files.
    Returns None once caught up (available-now), or the running query (also
    for available-now when ``wait`` is false, so several can run at once).
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    return _start(writer, trigger, table_dir, wait)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str,
                   output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery | None:
    """Runs ``fn(batch, batch_id)`` on each micro-batch.

    ``fn`` must be idempotent per batch id: after a failure the last batch is
    handed over again with the same id.  Returns None once caught up
    (available-now), or the running query.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger)
