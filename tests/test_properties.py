"""Property tests of the counting operators against brute force on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.relational import count_crash_combinations, pair_counts

KEYS = st.one_of(st.none(), st.integers(0, 4))
LABELS = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a "]))
ROWS = st.lists(st.tuples(KEYS, LABELS), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_pair_counts_equal_counting_the_join(spark, left, right):
    ldf = spark.createDataFrame(left, "k long, x string")
    rdf = spark.createDataFrame(right, "k long, y string")
    got = Counter({(r.x, r.y): r["count"] for r in pair_counts(ldf, rdf, ["k"], ["x"], ["y"]).collect()})
    want = Counter((lx, ry) for lk, lx in left for rk, ry in right if lk is not None and lk == rk)
    assert got == want


@SETTINGS
@given(a=ROWS, b=ROWS, units=ROWS)
def test_crash_combinations_equal_the_three_way_join(spark, a, b, units):
    adf = spark.createDataFrame(a, "CRASH_ID long, x string")
    bdf = spark.createDataFrame(b, "CRASH_ID long, x string")
    udf = spark.createDataFrame(units, "CRASH_ID long, make string")
    got = Counter({r.make: r["count"] for r in count_crash_combinations([adf, bdf], udf, ["make"]).collect()})
    want = Counter(m for ka, _ in a for kb, _ in b for ku, m in units
                   if ka is not None and ka == kb == ku)
    assert got == want


TIMES = st.integers(0, 30)


@SETTINGS
@given(rows=st.lists(st.tuples(TIMES, st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=30),
       bucket=st.sampled_from([1, 3, 7, 1000]))
def test_prior_running_max_uses_strictly_earlier_rows(spark, rows, bucket):
    import datetime as dt
    from pyspark.sql import functions as F
    from crashlens.operators.ordered import prior_running_max
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=t), v) for t, v in rows], "ts timestamp, v int")
    out = prior_running_max(df, "ts", "v", bucket_micros=bucket * 1_000_000)
    got = Counter((r.t, r.v, r.prior_max) for r in out.select(
        (F.unix_seconds("ts") - F.unix_seconds(F.lit(base))).alias("t"), "v", "prior_max").collect())
    want = Counter()
    for t, v in rows:
        earlier = [w for s, w in rows if s < t and w is not None]
        want[(t, v, max(earlier) if earlier else None)] += 1
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(1, 4), st.one_of(st.none(), st.text("xyz", max_size=2))),
                     max_size=30))
def test_latest_by_version_keeps_the_highest_version(spark, rows):
    from crashlens.operators.versions import latest_by_version
    # Rows sharing key and version are made identical, as the tables promise.
    first = {}
    for k, v, note in rows:
        first.setdefault((k, v), note)
    rows = [(k, v, first[(k, v)]) for k, v, _ in rows]
    df = spark.createDataFrame(rows, "k long, v int, note string")
    got = sorted(map(tuple, latest_by_version(df, ["k"], "v").collect()))
    best = {}
    for k, v, note in rows:
        if k not in best or v > best[k][1]:
            best[k] = (k, v, note)
    assert got == sorted(best.values())


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text("abAB ", max_size=3)),
                               st.one_of(st.none(), st.integers(0, 3))), max_size=20),
       k=st.integers(1, 6), first=st.integers(1, 4))
def test_rankings_break_ties_by_label_with_nulls_last(spark, rows, k, first):
    from crashlens.operators.relational import rank_slice, top_k
    df = spark.createDataFrame(rows, "label string, n long")

    def order(r):
        label, n = r
        return (n is None, -(n or 0), label is None, (label or "").encode("utf-8"))
    want = sorted(rows, key=order)
    assert [tuple(r) for r in top_k(df, "n", ["label"], k).collect()] == want[:k]
    assert [tuple(r) for r in rank_slice(df, "n", ["label"], first, first + 2).collect()] == \
        want[first - 1:first + 2]
