import itertools

import pytest
from pyspark.sql import types as T

from crashlens.sources.keyed import apply_change, read_current

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.IntegerType()),
                       T.StructField("note", T.StringType())])

# Made-up versioned rows: key 1 gets three versions, the newest with a NULL note.
ROWS = [(1, 1, "first"), (1, 3, None), (1, 2, "second"), (2, 1, "only"), (3, 5, "x"), (3, 5, "x")]


@pytest.mark.parametrize("order", [0, 1, 2])
@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_highest_version_wins_in_any_order(spark, scratch_dir, order, compact_every):
    batches = list(itertools.permutations([ROWS[:2], ROWS[2:4], ROWS[4:]]))[order * 2]
    table = f"{scratch_dir}/t"
    for i, rows in enumerate(batches):
        apply_change(spark.createDataFrame(rows, SCHEMA), table, ["k"], SCHEMA, "v", compact_every=compact_every)
        if i == 1:  # a replayed change rewrites itself and changes nothing
            apply_change(spark.createDataFrame(rows, SCHEMA), table, ["k"], SCHEMA, "v", change=i,
                         compact_every=compact_every)
    got = sorted(map(tuple, read_current(spark, table, ["k"], SCHEMA, "v").collect()))
    assert got == [(1, 3, None), (2, 1, "only"), (3, 5, "x")]
    # Applying everything again leaves the table unchanged.
    apply_change(spark.createDataFrame(ROWS, SCHEMA), table, ["k"], SCHEMA, "v", compact_every=compact_every)
    assert sorted(map(tuple, read_current(spark, table, ["k"], SCHEMA, "v").collect())) == got


def test_newest_change_wins_without_a_version(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    for i, rows in enumerate([[(1, 10, "a")], [(1, 2, "b"), (2, 7, None)], [(2, 1, "c")]]):
        apply_change(spark.createDataFrame(rows, SCHEMA), table, ["k"], SCHEMA, change=i, compact_every=2)
    got = sorted(map(tuple, read_current(spark, table, ["k"], SCHEMA).collect()))
    assert got == [(1, 2, "b"), (2, 1, "c")]


def test_empty_table_reads_empty(spark, scratch_dir):
    assert read_current(spark, f"{scratch_dir}/none", ["k"], SCHEMA, "v").count() == 0
