"""Running results of stateful streams, kept as a keyed change log on storage.

A streaming aggregation runs in update mode: Spark's state store keeps the
running value per key across batches and restarts (in the checkpoint), and
each micro-batch emits only the keys whose value changed.  The sink applies
those rows as change ``<batch id>`` of a keyed table (see
:mod:`crashlens.sources.keyed`), rewriting it if the batch is replayed, so the
log is exactly-once; the newest change of a key is its current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.sources import fs
from crashlens.sources.keyed import COMPACT_EVERY, apply_change, read_current
from crashlens.sources.workspace import cut_lineage
from crashlens.streaming.files import for_each_batch

BROADCAST_ROWS = 200_000


def read_running(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current value per key: its row from the newest batch that changed it."""
    return read_current(spark, log_dir, keys, schema)


def run_running_aggregate(aggregate: DataFrame, log_dir: str, checkpoint_dir: str, keys: Sequence[str],
                          schema: T.StructType, compact_every: int = COMPACT_EVERY,
                          trigger: dict | None = None) -> StreamingQuery | None:
    """Runs a streaming aggregation, logging changed rows per batch; waits until
    caught up (available-now) or returns the running query."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_change(batch, log_dir, keys, schema, change=batch_id, compact_every=compact_every)
    return for_each_batch(aggregate, sink, checkpoint_dir, output_mode="update", trigger=trigger)


def materialise(df: DataFrame) -> DataFrame:
    """Computes the static side of a stream-static join once, before the stream starts,
    so micro-batches read stored rows instead of re-running its plan."""
    return cut_lineage(df)


def newest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> int | None:
    """The last batch whose state is complete (before batch ``before`` if given), or None.

    A small file names it and the one before it, so finding it takes as long after a
    million batches as after one.
    """
    named = fs.read_text(spark, f"{state_dir}/newest") or ""
    return next((int(n) for n in named.split() if before is None or int(n) < before), None)


def advance_state(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Marks the state of ``batch_id`` as complete; its files must be written before."""
    last = newest_state(spark, state_dir, before=batch_id)
    fs.write_text(spark, f"{state_dir}/newest", f"{batch_id}" if last is None else f"{batch_id} {last}")


def read_totals(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The totals kept by :func:`run_running_totals`."""
    last = newest_state(spark, state_dir)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{state_dir}/batch={last}")


def run_running_totals(arrivals: DataFrame, weights: DataFrame, on: Sequence[str], state_dir: str, schema: T.StructType,
                       trigger: dict | None = None) -> StreamingQuery | None:
    """Adds up the column ``weight`` of ``weights`` over arriving rows with the same ``on`` columns.

    ``schema`` has the label to add up by, from either side, and the total.  The
    stream itself has no state: each batch counts its rows per key, joins the
    counts with the stored weights and adds the result to the totals of the
    batch before.  So a key that holds much of a batch is one row in the join.
    """
    label, total = schema.fieldNames()
    by = [*on, label] if label in arrivals.columns else list(on)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = cut_lineage(batch.groupBy(*by).agg(F.count(F.lit(1)).alias("arrived")))
        if counted.count() <= BROADCAST_ROWS:  # then the weights are not shuffled for every batch
            counted = F.broadcast(counted)
        fresh = weights.join(counted, list(on)).select(label, (F.col("arrived") * F.col("weight")).cast("long").alias(total))
        last = newest_state(spark, f"{state_dir}/totals", before=batch_id)
        if last is not None:
            fresh = fresh.unionByName(spark.read.schema(schema).parquet(f"{state_dir}/totals/batch={last}"))
        (fresh.groupBy(label).agg(F.sum(total).alias(total)).write.mode("overwrite")
         .parquet(f"{state_dir}/totals/batch={batch_id}"))
        advance_state(spark, f"{state_dir}/totals", batch_id)

    return for_each_batch(arrivals, step, f"{state_dir}/checkpoint", trigger=trigger)
