"""Latest-version selection.

``latest_by_version`` keeps, per key, the row with the highest version.  It is
a max over a struct that leads with the version, which Spark aggregates in two
steps (partial per task, then final per key), so a key with many versions or
many copies costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the highest ``version``; all columns unchanged.

    Rows sharing key and version are assumed identical (any one of them wins).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [version] + others])
            .select(*df.columns))
