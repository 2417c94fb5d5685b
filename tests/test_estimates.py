import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components
from crashlens.operators.sketches import heavy_hitters, reduce_summary
from crashlens.plans import estimates as E
from crashlens.sources.tables import open_tables
from tests.oracle import duck_rows


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def brute_components(pairs):
    parent = {}
    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = _find(parent, a), _find(parent, b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(_find(parent, n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    # A long chain, a few stars and random edges, with repeats and self-loops.
    pairs = [(i, i + 1) for i in range(0, 60)]
    pairs += [(100, 100 + j) for j in range(1, 30)] + [(200 + j, 200) for j in range(1, 20)]
    pairs += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(80)]
    pairs += [(5, 5), (0, 1), (1, 0)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: c for n, c in brute_components([(a, b) for a, b in pairs if a != b]).items()}
    assert got == want


def test_vehicle_crash_components_match_union_find(spark, odd):
    t = open_tables(spark, odd)
    rows = t["units"].where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").collect()
    by_vin = {}
    for r in rows:
        by_vin.setdefault(r.VIN, set()).add(r.CRASH_ID)
    pairs = [(min(s), c) for s in by_vin.values() for c in s if len(s) > 1]
    comp = brute_components(pairs)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    want = sorted((n, c, sizes[c]) for n, c in comp.items())
    got = sorted(tuple(r) for r in E.vehicle_crash_components(t).collect())
    assert got == want


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(7)
    # Skewed item weights: one item holds about a third of the total.
    rows = [("hot", 1)] * 3000 + [(f"z{rng.randrange(400)}", rng.randrange(1, 4)) for _ in range(6000)]
    rows += [(None, 2)] * 10
    df = spark.createDataFrame(rows, "item string, w long").repartition(6)
    total = sum(w for _, w in rows)
    exact = {}
    for i, w in rows:
        exact[i] = exact.get(i, 0) + w
    capacity = 20
    est = {r.item: r.count_est for r in heavy_hitters(df, "item", "w", capacity).collect()}
    for item, e in est.items():
        assert e <= exact[item]
    for item, c in exact.items():
        assert c - est.get(item, 0) <= total / (capacity + 1)
    assert max(est, key=est.get) == "hot"


def test_equally_common_items_still_fill_the_summary(spark):
    df = spark.range(40_000).selectExpr("format_string('%05d', id) AS item", "1L AS w").repartition(4)
    summary = heavy_hitters(df, "item", "w", 2000)
    assert summary.count() >= 2000 and summary.where("count_est NOT BETWEEN 0 AND 1").count() == 0
    assert reduce_summary(summary, "item", 2000).count() == 2000


def test_approx_top_alcohol_zips_bounds(spark, sf001):
    t = open_tables(spark, sf001)
    pairs = duck_rows("""
        SELECT p.DRVR_ZIP, count(*) FROM units u JOIN primary_person p
          ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
        WHERE (u.CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
            OR u.CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
            OR u.CONTRIB_FACTR_P1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))
          AND p.DRVR_ZIP IS NOT NULL GROUP BY 1""", sf001)
    exact = dict(pairs)
    n = sum(exact.values())
    fifth = sorted(exact.values(), reverse=True)[4]
    for capacity in (2000, 50):
        got = E.approx_top_alcohol_zips(t, capacity=capacity).collect()
        assert len(got) == 5 and len({r.DRVR_ZIP for r in got}) == 5
        for r in got:
            assert abs(r.count_est - exact[r.DRVR_ZIP]) <= n / (capacity + 1)
            assert exact[r.DRVR_ZIP] >= fifth - 2 * n / (capacity + 1)


def test_approx_distinct_within_five_percent(spark, sf001):
    t = open_tables(spark, sf001)
    exact = dict(duck_rows("SELECT VEH_LIC_STATE_ID, count(DISTINCT CRASH_ID) FROM units GROUP BY 1", sf001))
    got = {r[0]: r[1] for r in E.approx_distinct_crashes_by_plate_state(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = dict(duck_rows("SELECT VEH_MAKE_ID, count(DISTINCT VIN) FROM units WHERE VIN IS NOT NULL GROUP BY 1",
                           sf001))
    got = {r[0]: r[1] for r in E.approx_distinct_vehicles_by_make(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_age_quartiles_rank_error(spark, odd):
    t = open_tables(spark, odd)
    ages = {}
    for sev, age in duck_rows("SELECT PRSN_INJRY_SEV_ID, PRSN_AGE FROM primary_person WHERE PRSN_AGE IS NOT NULL",
                              odd):
        ages.setdefault(sev, []).append(age)
    got = {r.PRSN_INJRY_SEV_ID: r for r in E.approx_age_quartiles_by_severity(t).collect()}
    assert set(got) == set(ages)
    for sev, values in ages.items():
        values.sort()
        n = len(values)
        row = got[sev]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.25, row.age_p25), (0.5, row.age_p50), (0.75, row.age_p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
