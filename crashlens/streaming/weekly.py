"""First reports of crashes per crash week, as reports arrive, with late reports dropped.

Reports arrive in order of ``REPORTED_AT``.  When a report arrives, the
watermark is the latest crash time among reports that arrived strictly
earlier, minus the allowed lateness; a report whose crash time is before the
watermark is too late and is dropped.  Kept reports count once per crash in
the week (Monday 00:00 UTC) of their crash time.

Each micro-batch computes every row's watermark from the stored maxima of
earlier batches and the rows of the batch that arrived before it (a running
maximum along arrival time, see :mod:`crashlens.operators.ordered`).  Reports
that share an arrival time may come in different batches, so the latest arrival
time seen is stored too, with the maxima at it and before it.  State is
the distinct crashes of weeks that can still receive rows.  Once a week ends
at or before the watermark no later row can enter it, so its count is final:
it joins the closed weeks and its state is dropped.  Each batch writes its
state under its own id and then names it as the newest, so a replayed batch
rewrites the same folders and nobody lists older ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.time import utc_week_start
from crashlens.operators.ordered import prior_running_max
from crashlens.sources import fs
from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.files import for_each_batch, read_arrivals
from crashlens.streaming.state import advance_state, newest_state

_DAY_MICROS = 86_400_000_000
OPEN_SCHEMA = T.StructType([T.StructField("week", T.TimestampType()), T.StructField("CRASH_ID", T.LongType())])
RESULT_SCHEMA = T.StructType([T.StructField("week", T.TimestampType()), T.StructField("crashes", T.LongType())])


class Seen(NamedTuple):
    """What earlier batches held, in microseconds: the latest arrival time, the latest
    crash time among reports that arrived then, and among those that arrived before."""

    arrival: int | None = None
    at_arrival: int | None = None
    before: int | None = None


def _latest(*times: int | None) -> int | None:
    return max((t for t in times if t is not None), default=None)


def _joined(old: Seen, new: Seen) -> Seen:
    if old.arrival is None or new.arrival is None:
        return new if old.arrival is None else old
    last = max(old.arrival, new.arrival)
    at_last = _latest(*(s.at_arrival for s in (old, new) if s.arrival == last))
    earlier = _latest(old.before, new.before, *(s.at_arrival for s in (old, new) if s.arrival < last))
    return Seen(last, at_last, earlier)


def _seen(rows: DataFrame) -> Seen:
    arrival, crash = F.unix_micros("REPORTED_AT"), F.unix_micros("CRASH_TS")
    last = rows.agg(F.max(arrival)).first()[0]
    if last is None:
        return Seen()
    return Seen(last, *rows.agg(F.max(F.when(arrival == last, crash)), F.max(F.when(arrival < last, crash))).first())


def _previous(spark: SparkSession, state_dir: str, batch_id: int):
    last = newest_state(spark, state_dir, before=batch_id)
    if last is None:
        return Seen(), spark.createDataFrame([], OPEN_SCHEMA), spark.createDataFrame([], RESULT_SCHEMA)
    text = fs.read_text(spark, f"{state_dir}/max/batch={last}")
    seen = Seen(*(None if part == "none" else int(part) for part in text.split()))
    return (seen, spark.read.schema(OPEN_SCHEMA).parquet(f"{state_dir}/open/batch={last}"),
            spark.read.schema(RESULT_SCHEMA).parquet(f"{state_dir}/closed/batch={last}"))


def _step(state_dir: str, lateness_days: int):
    lateness = lateness_days * _DAY_MICROS

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, prev_open, prev_closed = _previous(spark, state_dir, batch_id)
        rows = batch.select("CRASH_ID", "CRASH_TS", "REPORTED_AT")
        earlier = F.unix_micros(F.col("prior_max"))
        if seen.arrival is not None:
            later = F.unix_micros("REPORTED_AT") > seen.arrival
            stored = F.when(later, F.lit(_latest(seen.at_arrival, seen.before))).otherwise(F.lit(seen.before))
            earlier = F.greatest(earlier, stored.cast("long"))
        watermark = earlier - F.lit(lateness)
        kept = (prior_running_max(rows, "REPORTED_AT", "CRASH_TS")
                .where(watermark.isNull() | (F.unix_micros("CRASH_TS") >= watermark))
                .select(utc_week_start("CRASH_TS").alias("week"), "CRASH_ID"))
        seen = _joined(seen, _seen(rows))
        open_weeks = kept.unionByName(prev_open).distinct()
        if seen.before is None:
            closing = F.lit(False)
        else:
            closing = F.unix_micros("week") + F.lit(7 * _DAY_MICROS) <= F.lit(seen.before - lateness)
        (open_weeks.where(closing).groupBy("week").agg(F.count(F.lit(1)).alias("crashes")).unionByName(prev_closed)
         .coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/closed/batch={batch_id}"))
        open_weeks.where(~closing).write.mode("overwrite").parquet(f"{state_dir}/open/batch={batch_id}")
        fs.write_text(spark, f"{state_dir}/max/batch={batch_id}", " ".join("none" if m is None else str(m) for m in seen))
        advance_state(spark, state_dir, batch_id)

    return step


def weekly_first_reports(spark: SparkSession, landing_dir: str, state_dir: str, lateness_days: int = 14,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Runs the weekly count over reports landed so far; returns (week, crashes) for
    every week with a kept report, closed weeks final and open weeks so far.  With
    a continuous ``trigger`` it returns the running query; :func:`read_weekly`
    reads the result."""
    stream = (read_arrivals(spark, landing_dir, SCHEMAS["crash_reports"],
                            max_files_per_trigger=max_files_per_trigger)
              .where((F.col("VERSION_NBR") == 1) & F.col("CRASH_TS").isNotNull()))
    query = for_each_batch(stream, _step(state_dir, lateness_days), f"{state_dir}/checkpoint", trigger=trigger)
    return query or read_weekly(spark, state_dir)


def read_weekly(spark: SparkSession, state_dir: str) -> DataFrame:
    last = newest_state(spark, state_dir)
    if last is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    closed = spark.read.schema(RESULT_SCHEMA).parquet(f"{state_dir}/closed/batch={last}")
    still_open = (spark.read.schema(OPEN_SCHEMA).parquet(f"{state_dir}/open/batch={last}")
                  .groupBy("week").agg(F.count(F.lit(1)).alias("crashes")))
    return closed.unionByName(still_open)
