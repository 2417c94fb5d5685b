"""Street name variants against a comparison of all pairs, and against pairs found by hand."""

import pytest

from crashlens import jobs
from crashlens.plans import streets
from tests.oracle import assert_same
from tests.test_edge_cases import frame


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_a_comparison_of_all_pairs(spark, data_root, size):
    assert_same(jobs.street_name_variants(spark, f"{data_root}/{size}"), streets.STREET_NAME_VARIANTS_SQL, f"{data_root}/{size}")


def test_variants_by_hand(spark):
    names = ["Main St.", "MAIN ST", "MAIN ST", "MAIN STREET", "FM 1960", "F.M. 1961", "fm-1960", "A", "a", "", "éé", "ÉÉ", None]
    rows = [{"CRASH_ID": i, "VERSION_NBR": 1, "CNTY_ID": 1, "RPT_STREET_NAME": n} for i, n in enumerate(names)]
    rows += [{"CRASH_ID": 90, "VERSION_NBR": 1, "CNTY_ID": 2, "RPT_STREET_NAME": "MAIN ST"}]
    found = streets.street_name_variants({"crash_reports": frame(spark, "crash_reports", rows)}).collect()
    assert sorted((r.name_a, r.name_b, round(r.similarity, 3), r.crashes_a, r.crashes_b) for r in found) == [
        ("FM 1960", "fm-1960", 1.0, 1, 1), ("MAIN ST", "MAIN STREET", 0.556, 2, 1), ("MAIN ST", "Main St.", 1.0, 2, 1), ("MAIN STREET", "Main St.", 0.556, 1, 1)]
