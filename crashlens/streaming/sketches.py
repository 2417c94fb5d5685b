"""Heavy hitters of a stream with bounded state.

Each micro-batch is folded into per-partition Misra-Gries summaries (see
:mod:`crashlens.operators.sketches`), merged with the stored summary of the
batches before it, and cut back to ``capacity`` counters.  The stored state
never exceeds ``capacity`` rows, however long the stream runs, and every
estimate undercounts its item by at most ``N / (capacity + 1)``, ``N`` being
the total weight seen so far.  Batch ``n`` writes ``summary/batch=<n>`` from
the newest summary before it, so a replayed batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.predicates import is_present
from crashlens.operators.relational import top_k
from crashlens.operators.sketches import heavy_hitters, reduce_summary
from crashlens.plans import analyses as A
from crashlens.sources.tables import SCHEMAS, UNIT_KEY, Tables
from crashlens.streaming.files import for_each_batch, read_arrivals
from crashlens.streaming.state import advance_state, materialise, newest_state


def _summary_schema(item: str) -> T.StructType:
    return T.StructType([T.StructField(item, T.StringType()), T.StructField("count_est", T.LongType())])


def read_summary(spark: SparkSession, summary_dir: str, item: str, before: int | None = None) -> DataFrame:
    """The newest stored summary (before batch ``before`` if given); empty if none."""
    last = newest_state(spark, summary_dir, before)
    if last is None:
        return spark.createDataFrame([], _summary_schema(item))
    return spark.read.schema(_summary_schema(item)).parquet(f"{summary_dir}/batch={last}")


def track_heavy_hitters(weighted: DataFrame, item: str, weight: str, state_dir: str, capacity: int = 2000,
                        trigger: dict | None = None):
    """Keeps a bounded heavy-hitter summary of a stream of (item, weight) rows.

    Returns the summary once caught up, or the running query for a continuous
    ``trigger`` (:func:`read_summary` then reads it).
    """
    summary_dir = f"{state_dir}/summary"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = heavy_hitters(batch, item, weight, capacity)
        merged = (read_summary(spark, summary_dir, item, before=batch_id).unionByName(fresh)
                  .groupBy(item).agg(F.sum("count_est").cast("long").alias("count_est")))
        # The merged summary holds at most (tasks + 1) x capacity rows; storing it
        # once means the batch is folded once, not again for the cut below.
        staged = f"{state_dir}/merged/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staged)
        merged = spark.read.schema(_summary_schema(item)).parquet(staged)
        reduce_summary(merged, item, capacity).write.mode("overwrite").parquet(f"{summary_dir}/batch={batch_id}")
        advance_state(spark, summary_dir, batch_id)

    query = for_each_batch(weighted, step, f"{state_dir}/checkpoint", trigger=trigger)
    return query or read_summary(weighted.sparkSession, summary_dir, item)


def running_top_alcohol_zips(spark: SparkSession, persons_landing: str, t: Tables, state_dir: str,
                             k: int = 5, capacity: int = 2000, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None):
    """Heavy-hitter estimate of the top ``k`` alcohol ZIPs over arriving person rows
    (pairs with alcohol unit rows of the same unit; ``t`` holds units), with
    state bounded by ``capacity`` counters."""
    units = materialise(A.alcohol_units(t).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("weight")))
    persons = read_arrivals(spark, persons_landing, SCHEMAS["primary_person"],
                            max_files_per_trigger=max_files_per_trigger).where(is_present("DRVR_ZIP"))
    weighted = persons.select(*UNIT_KEY, "DRVR_ZIP").join(units, list(UNIT_KEY)).select("DRVR_ZIP", "weight")
    result = track_heavy_hitters(weighted, "DRVR_ZIP", "weight", state_dir, capacity, trigger)
    if not isinstance(result, DataFrame):
        return result
    return top_k(result, "count_est", ["DRVR_ZIP"], k)
