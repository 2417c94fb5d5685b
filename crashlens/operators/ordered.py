"""Running aggregates along a time order, computed without a global sort.

``prior_running_max`` gives each row the maximum of a value over all rows with a
strictly earlier time.  Rows are first reduced to one per distinct time (hot
timestamps collapse in the map-side aggregate), then the times are cut into
fixed buckets: a small window over one row per bucket carries the maximum of
earlier buckets, and a window partitioned by bucket carries it within the
bucket.  Work is spread over buckets; only the per-bucket summary is ordered as
a whole, and it has one row per bucket of the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def prior_running_max(df: DataFrame, time_col: str, value_col: str, out: str = "prior_max",
                      bucket_micros: int = _HOUR_MICROS) -> DataFrame:
    """Adds ``out``: max of ``value_col`` over rows whose ``time_col`` is strictly earlier
    (NULL when there is none).  ``time_col`` must be a timestamp."""
    per_time = (df.groupBy(time_col).agg(F.max(value_col).alias("_m"))
                .withColumn("_b", F.floor(F.unix_micros(time_col) / F.lit(bucket_micros))))
    per_bucket = per_time.groupBy("_b").agg(F.max("_m").alias("_bm"))
    earlier_buckets = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_prior = per_bucket.select("_b", F.max("_bm").over(earlier_buckets).alias("_bp"))
    earlier_times = Window.partitionBy("_b").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    time_prior = per_time.select(time_col, "_b", F.max("_m").over(earlier_times).alias("_tp"))
    prior = time_prior.join(bucket_prior, "_b").select(time_col, F.greatest("_tp", "_bp").alias(out))
    return df.join(prior, time_col)
