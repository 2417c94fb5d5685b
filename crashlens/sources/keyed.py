"""A keyed table kept as change folders plus periodic snapshots, merged on read.

Layout under the table folder:

- ``part=<n>/``            rows applied by change ``n`` (a stream batch or a
                           batch upsert), rewritten whole if ``n`` is replayed
- ``_snapshot/upto=<n>/``  the current row per key as of change ``n``

The current row of a key is the one with the highest version among the
newest snapshot and the changes after it; the version is a column of the rows
(for example a report's version number) or, when none is named, the change
number itself (the newest change wins).  Merging is a max per key, which is
idempotent and order-free, so replaying a change or applying changes in
another order gives the same table, and a lower version never replaces a
higher one.  Writing a change costs the change's rows; a snapshot every
``compact_every`` changes bounds what a reader has to merge.  Nothing is ever
deleted: old folders stay until the operator removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.versions import latest_by_version
from crashlens.sources import fs

CHANGE = "part"
COMPACT_EVERY = 20


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in fs.list_children(spark, folder)
                  if n.startswith(prefix) and fs.exists(spark, f"{folder}/{n}/_SUCCESS"))


def changes(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete changes of a table."""
    return _numbered(spark, table_dir, f"{CHANGE}=")


def _stored_schema(schema: T.StructType, version: str | None) -> T.StructType:
    if version is not None:
        return schema
    return T.StructType(schema.fields + [T.StructField(CHANGE, T.LongType())])


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: T.StructType,
                 version: str | None = None, upto: int | None = None) -> DataFrame:
    """The current row per key (as of change ``upto``, by default the latest)."""
    stored = _stored_schema(schema, version)
    snaps = [s for s in _numbered(spark, f"{table_dir}/_snapshot", "upto=") if upto is None or s <= upto]
    base = snaps[-1] if snaps else -1
    later = [c for c in changes(spark, table_dir) if c > base and (upto is None or c <= upto)]
    parts = []
    if snaps:
        parts.append(spark.read.schema(stored).parquet(f"{table_dir}/_snapshot/upto={base}"))
    if later:
        paths = [f"{table_dir}/{CHANGE}={c}" for c in later]
        if version is None:  # the change number is read back from the folder name
            parts.append(spark.read.schema(stored).option("basePath", table_dir).parquet(*paths))
        else:
            parts.append(spark.read.schema(stored).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by_version(merged, keys, version or CHANGE).select(*schema.fieldNames())


def apply_change(rows: DataFrame, table_dir: str, keys: Sequence[str], schema: T.StructType,
                 version: str | None = None, change: int | None = None,
                 compact_every: int = COMPACT_EVERY) -> int:
    """Writes ``rows`` as change ``change`` (default: the next number) and, every
    ``compact_every`` changes, a snapshot.  Returns the change number."""
    spark = rows.sparkSession
    if change is None:
        done = changes(spark, table_dir)
        change = done[-1] + 1 if done else 0
    rows = rows.select(*schema.fieldNames())
    if version is not None:
        rows = latest_by_version(rows, keys, version)
    rows.write.mode("overwrite").parquet(f"{table_dir}/{CHANGE}={change}")
    if compact_every and change % compact_every == compact_every - 1:
        current = read_current(spark, table_dir, keys, schema, version, upto=change)
        if version is None:
            current = current.withColumn(CHANGE, F.lit(change).cast("long"))
        current.write.mode("overwrite").parquet(f"{table_dir}/_snapshot/upto={change}")
    return change
