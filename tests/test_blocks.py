import pytest

from crashlens.plans import analyses as A
from crashlens.plans import blocks as B
from tests.oracle import assert_same

CASES = [(getattr(B, n[:-4].lower()), getattr(B, n)) for n in dir(B) if n.endswith("_SQL")]
CASES.append((B.rank_slice, A.CASUALTY_RANKED_MAKES_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_block_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_sort_desc_orders_sums(spark, sf001):
    rows = B.sort_desc(spark, sf001).collect()
    keys = [(-(r[1]) if r[1] is not None else float("inf"), r[0]) for r in rows]
    assert keys == sorted(keys)


def test_scalar_summary_matches_each_analysis(spark, sf001):
    from crashlens.sources.tables import open_tables
    t = open_tables(spark, sf001)
    got = [(r.analysis_no, r.value) for r in B.scalar_summary(spark, sf001).collect()]
    assert got == [(n, A.ANALYSES[n][0](t).first().value) for n in (1, 2, 4, 9)]


def test_sort_desc_matches_sql_order(spark, sf001):
    assert_same(B.sort_desc(spark, sf001), B.SORT_DESC_SQL, sf001, ordered=True)
