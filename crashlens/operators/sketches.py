"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both aggregate
per task and merge sketches, so memory is fixed per group whatever the input
size.

Heavy hitters use a weighted Misra-Gries summary.  Each task folds its rows
into at most ``capacity`` counters: when there are more, the largest
``capacity`` are kept, less the value of the next one.  Counters that reach zero
stay, so equally common items still fill the summary.  Each counter then underestimates its item's true weight by
at most ``W / (capacity + 1)``, where ``W`` is the task's total weight.  Summing
the task summaries per item keeps that bound for the whole input, so the
shuffle carries at most ``tasks x capacity`` rows however skewed or large the
input is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str,
                       lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per key.

    The sketch has 2 to the power ``lg_buckets`` buckets; with 14 the relative
    standard error is under 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_buckets))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(name))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of the non-NULL values of ``col`` per key.

    The rank of each returned value is within ``n / accuracy`` of the exact
    rank.  Groups with no value are left out.
    """
    q = F.percentile_approx(col, list(probs), accuracy)
    out = (df.where(F.col(col).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int, item: str, weight: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            merged = pd.concat([counters, batch.groupby(item, dropna=False)[weight].sum()])
            counters = merged.groupby(level=0, dropna=False).sum()
            if len(counters) > capacity:
                largest = counters.nlargest(capacity + 1)
                counters = largest.iloc[:-1] - largest.iloc[-1]
        yield pd.DataFrame({item: counters.index.astype(object), "count_est": counters.values.astype("int64")})
    return fold


def heavy_hitters(weighted: DataFrame, item: str, weight: str, capacity: int = 2000) -> DataFrame:
    """Estimated total weight per frequent item of ``weighted`` (item, weight) rows.

    Every estimate is at most the true total and at least the true total minus
    ``W / (capacity + 1)`` (``W`` the total weight).  There are at least as many
    items as the input has, or ``capacity``.
    """
    schema = f"`{item}` string, count_est long"
    rows = weighted.select(F.col(item).cast("string").alias(item), F.col(weight).cast("long").alias(weight))
    summaries = rows.mapInPandas(_misra_gries(capacity, item, weight), schema)
    return summaries.groupBy(item).agg(F.sum("count_est").cast("long").alias("count_est"))


def reduce_summary(summary: DataFrame, item: str, capacity: int) -> DataFrame:
    """Cuts a merged heavy-hitter summary (item, count_est) back to ``capacity``
    counters: when it holds more, the largest ``capacity`` are kept, less the
    value of the next one.  The mass
    removed is at least ``capacity + 1`` times what any counter loses, so the
    undercount bound ``W / (capacity + 1)`` still holds for the merged input."""
    ranked = summary.orderBy(F.desc("count_est"), F.asc_nulls_last(item))
    n, cut = ranked.limit(capacity + 1).agg(F.count(F.lit(1)), F.min("count_est")).first()
    if n <= capacity:
        return summary
    return ranked.limit(capacity).withColumn("count_est", F.col("count_est") - F.lit(cut))
