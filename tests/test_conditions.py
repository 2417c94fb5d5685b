"""Sets of conditions against an enumeration of all subsets."""

from collections import Counter
from itertools import combinations

import pytest

from crashlens.plans.conditions import condition_sets_fatality
from crashlens.sources.tables import open_tables
from tests.test_edge_cases import frame, person, unit


def plain_sets(units, reports, persons, one_in):
    light = {}
    for r in sorted(reports, key=lambda r: r["VERSION_NBR"]):
        light[r["CRASH_ID"]] = r["LIGHT_COND_ID"], r["WTHR_COND_ID"]
    killed = {(p["CRASH_ID"], p["UNIT_NBR"]) for p in persons if p["PRSN_INJRY_SEV_ID"] == "KILLED"}
    factors = {}
    for u in units:
        factors.setdefault((u["CRASH_ID"], u["UNIT_NBR"]), set()).update(
            u[c] for c in ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"))
    total, fatal = Counter(), Counter()
    for key, labels in factors.items():
        items = [("factor", x) for x in labels] + list(zip(("light", "weather"), light.get(key[0], (None, None))))
        items = sorted(i for i in items if i[1] not in (None, "NA"))
        for size in range(1, len(items) + 1):
            for chosen in combinations(items, size):
                total[chosen] += 1
                fatal[chosen] += key in killed
    return {(tuple(x for k, x in s if k == "factor"), dict(s).get("light"), dict(s).get("weather"), n, fatal[s], fatal[s] / n)
            for s, n in total.items() if n * one_in >= len(factors)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_sets_equal_an_enumeration(spark, data_root, size):
    t = open_tables(spark, f"{data_root}/{size}")
    rows = [[r.asDict() for r in t[name].collect()] for name in ("units", "crash_reports", "primary_person")]
    for one_in in (1000, 40):
        found = [(tuple(r.factors), *r[1:]) for r in condition_sets_fatality(t, one_in).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_sets(*rows, one_in)


def test_conditions_of_all_rows_of_a_unit(spark):
    units = [unit(1, CONTRIB_FACTR_1_ID="B", CONTRIB_FACTR_2_ID="A"), unit(1, CONTRIB_FACTR_1_ID="C", CONTRIB_FACTR_2_ID="NA"), unit(2, CONTRIB_FACTR_P1_ID="A"), unit(3)]
    reports = [{"CRASH_ID": 1, "VERSION_NBR": v, "LIGHT_COND_ID": x, "WTHR_COND_ID": "NA"} for v, x in ((1, "DAY"), (2, "DARK"))]
    t = {"units": frame(spark, "units", units), "crash_reports": frame(spark, "crash_reports", reports),
         "primary_person": frame(spark, "primary_person", [person(1, PRSN_INJRY_SEV_ID="KILLED"), person(1, nbr=2, PRSN_INJRY_SEV_ID="KILLED")])}
    found = {(*r.factors, r.light): (r.units, r.fatal_units, r.fatal_share) for r in condition_sets_fatality(t).collect()}
    assert len(found) == 15 and found["A", "B", "C", "DARK"] == (1, 1, 1.0) and found["A", None] == (2, 1, 0.5)
    assert condition_sets_fatality({name: df.limit(0) for name, df in t.items()}).count() == 0
