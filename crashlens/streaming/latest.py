"""Continuous upsert of arriving crash report versions into the current crash table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.curated import apply_crash_reports, read_current_crashes
from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.files import for_each_batch, read_arrivals


def stream_crash_reports(spark: SparkSession, landing_dir: str, current_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, compact_every: int = 20,
                         trigger: dict | None = None):
    """Merges each micro-batch of arriving reports into the current crash table.

    Batch ``n`` is written as change ``n`` of the keyed crash table (its latest
    version per crash only), so a replayed batch rewrites the same change, a
    lower version never replaces a higher one, and each batch costs its own
    rows rather than a rewrite of the table.  Returns the current table once
    caught up, or the running query for a continuous ``trigger``.
    """
    stream = read_arrivals(spark, landing_dir, SCHEMAS["crash_reports"],
                           max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_crash_reports(batch, current_dir, change=batch_id, compact_every=compact_every)

    query = for_each_batch(stream, merge, checkpoint_dir, trigger=trigger)
    return query or read_current_crashes(spark, current_dir)
