"""Projections, joins, aggregations, rankings and top-k cuts.

All operators are lazy and built from Spark's own DataFrame operations, so
Catalyst prunes columns, pushes filters into the scans and splits aggregations
into a map-side partial step and a final step.

Joins that only feed a count never build the joined rows.  The selective side
is counted per join key (a partial aggregate that collapses repeated keys
before the shuffle) and each row of the other side adds its key's count.  One
crash or unit holding a large share of the rows then never turns into a
quadratic pile of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- projections


def add_total(df: DataFrame, name: str, cols: Sequence[str]) -> DataFrame:
    """Adds the sum of ``cols``; NULL when any input is NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return df.withColumn(name, total)


def project(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Keeps ``cols`` in order, renaming as asked."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


# ---------------------------------------------------------------- joins


def join_on_unit(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the unit key (CRASH_ID, UNIT_NBR)."""
    return left.join(right, ["CRASH_ID", "UNIT_NBR"], how)


def join_on_crash(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on CRASH_ID alone: every pair of rows in a crash."""
    return left.join(right, ["CRASH_ID"], how)


def pair_counts(left: DataFrame, right: DataFrame, on: Sequence[str],
                left_by: Sequence[str] = (), right_by: Sequence[str] = (),
                name: str = "count") -> DataFrame:
    """Number of rows of ``left JOIN right USING (on)`` per ``left_by + right_by``.

    Same answer as joining and counting, without building the pairs.  The left
    side is counted per key and ``left_by`` first (a map-side partial aggregate,
    so a key repeated many times collapses in each task before the shuffle);
    each right row then adds its key's count.  The join yields at most one row
    per right row and ``left_by`` group, whatever the repetition on either side.
    Put the more selective side, or the side with repeated keys, on the left:
    the right side is shuffled once (or not at all when the counted side is
    small enough to broadcast), and a hot key on it is split by adaptive skew
    handling, since its partner is one row per ``left_by`` group.
    """
    on, left_by, right_by = list(on), list(left_by), list(right_by)
    counted = left.groupBy(*on, *left_by).agg(F.count(F.lit(1)).alias("_l"))
    joined = right.select(*on, *right_by).join(counted, on, "inner")
    return joined.groupBy(*left_by, *right_by).agg(F.sum("_l").cast("long").alias(name))


def count_crash_combinations(sides: Sequence[DataFrame], by_side: DataFrame, by: Sequence[str],
                             on: str = "CRASH_ID", name: str = "count") -> DataFrame:
    """Counts the rows of a many-way join on ``on`` per the columns ``by`` of ``by_side``.

    The first side is counted per key, which gives each key a weight.  Each row
    of the next side picks up its key's weight, and their sum is the new weight;
    finally each row of ``by_side`` adds its key's weight.  No combination of rows
    is built.  Put the most selective side first: while its weights are few they
    are broadcast, and rows of other keys are dropped before any shuffle.
    """
    weights = sides[0].groupBy(on).agg(F.count(F.lit(1)).alias("_w"))
    for side in sides[1:]:
        weights = side.select(on).join(weights, on, "inner").groupBy(on).agg(F.sum("_w").alias("_w"))
    return (by_side.select(on, *by).join(weights, on, "inner")
            .groupBy(*by).agg(F.sum("_w").cast("long").alias(name)))


def keep_frequent(df: DataFrame, col: str, k: int, where: Column | None = None,
                  ranked_on: DataFrame | None = None) -> DataFrame:
    """Keeps rows whose ``col`` is among the ``k`` most frequent values.

    Values are ranked by row count over ``ranked_on`` (default ``df``), ties by
    value ascending with NULL last; ``where`` then thins the kept set.  NULL can
    take a place in the ranking but never matches.  The kept set holds at most
    ``k`` rows, so it is broadcast; the join is a semi-join on plain equality.
    """
    top = top_values(ranked_on if ranked_on is not None else df, col, k)
    if where is not None:
        top = top.where(where)
    # A semi-join on a named column moves that column first; keep the input order.
    return df.join(F.broadcast(top.select(col)), col, "left_semi").select(*df.columns)


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their row counts and ranks."""
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("units"))
    top = counted.orderBy(F.desc("units"), F.asc_nulls_last(col)).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc_nulls_last(col))
    # The window runs on at most k rows after the limit.
    return top.withColumn("rank", F.row_number().over(w))


# ---------------------------------------------------------------- aggregations


def count_rows(df: DataFrame, name: str = "value") -> DataFrame:
    """One row holding the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Sum per key, skipping NULL; an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(col).cast("long").alias(name))


def groups_larger_than(df: DataFrame, keys: Sequence[str], n: int, name: str = "count") -> DataFrame:
    """Groups with strictly more than ``n`` rows."""
    return count_by(df, keys, name).where(F.col(name) > n)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key."""
    return df.select(*keys).distinct()


# ---------------------------------------------------------------- order and rank


def _order(by: str, ties: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(by)] + [F.asc_nulls_last(t) for t in ties]


def sort_desc(df: DataFrame, by: str, ties: Sequence[str]) -> DataFrame:
    """Descending on a measure with NULLs last, then ties ascending with NULLs last."""
    return df.orderBy(*_order(by, ties))


def top_k(df: DataFrame, by: str, ties: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of :func:`sort_desc`; ties at the cut are not kept.

    Planned as a bounded top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return sort_desc(df, by, ties).limit(k)


def rank_slice(df: DataFrame, by: str, ties: Sequence[str], first: int, last: int) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based, inclusive) of :func:`sort_desc`."""
    return sort_desc(df, by, ties).offset(first - 1).limit(last - first + 1)


def ranked(df: DataFrame, by: str, ties: Sequence[str], name: str = "position",
           keys: Sequence[str] = ()) -> DataFrame:
    """Adds the 1-based position of each row in :func:`sort_desc` order, per ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*_order(by, ties)) if keys else Window.orderBy(*_order(by, ties))
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], by: str, ties: Sequence[str], n: int = 1,
                  rank: str | None = None) -> DataFrame:
    """The top ``n`` rows of each group, exactly ``n`` even on a tie.

    Spark plans a per-partition group limit before the shuffle, so only the
    candidate rows of each group move.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(by, ties))
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return out.withColumnRenamed("_rank", rank) if rank else out.drop("_rank")
