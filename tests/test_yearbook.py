"""Yearbook tables against plain SQL, and against answers worked out by hand."""

import datetime as dt

import pytest

from crashlens import jobs
from crashlens.plans import yearbook
from tests.oracle import assert_same
from tests.test_edge_cases import frame, person, tables


@pytest.mark.parametrize("name", ["casualty_cube", "severity_by_speed_limit", "driver_age_charge_rates"])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, size):
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{size}"), getattr(yearbook, f"{name.upper()}_SQL"), f"{data_root}/{size}")


def test_subtotals_by_hand(spark):
    at = dt.datetime(2023, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    t = {"crash_reports": frame(spark, "crash_reports", [{"CRASH_ID": i, "VERSION_NBR": 1, "CNTY_ID": c, "CRASH_TS": at} for i, c in ((1, 7), (2, None))]),
         "primary_person": frame(spark, "primary_person", [person(1, PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="KILLED"), person(1, nbr=2), person(1, nbr=2),
                                                           person(2, PRSN_TYPE_ID="DRIVER"), person(3)])}
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in yearbook.casualty_cube(t).collect()}
    assert rows[None, None, None, True, True, True] == (2, 3, 1)
    assert rows[None, None, None, False, True, True] == (1, 1, 0) and rows[7, None, None, False, True, True] == (1, 2, 1)
    assert rows[None, 2023, "DRIVER", True, False, False] == (2, 2, 1) and rows[None, None, None, True, True, False] == (1, 1, 0)


def test_charges_by_hand(spark):
    t = tables(spark, primary_person=[person(1, PRSN_TYPE_ID="DRIVER", PRSN_AGE=19), person(1, PRSN_TYPE_ID="DRIVER", PRSN_AGE=19), person(2, PRSN_TYPE_ID="DRIVER")],
               charges=[person(1, CHARGE="SPEEDING, NO LICENSE"), person(1, CHARGE="speeding"), person(1, CHARGE="speeding"), person(2), person(9, CHARGE="DWI")])
    found = {(r.age_from, r.family): (r.drivers, r.charges) for r in yearbook.driver_age_charge_rates(t).collect() if r.charges}
    assert found == {(10, "speed"): (1, 1), (10, "other"): (1, 1), (None, "other"): (1, 1)}
