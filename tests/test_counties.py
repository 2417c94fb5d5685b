"""Forecasts on later months, and segments of short series against trying all of them."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens import jobs
from crashlens.plans import counties
from tests.test_edge_cases import frame


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_year(spark, data_root, size):
    d = f"{data_root}/{size}"
    months = {(r.CNTY_ID, r.month): r.crashes for r in counties.county_months({"crash_reports": spark.read.parquet(f"{d}/crash_reports.parquet")}).collect()}
    rows = jobs.county_crash_forecast(spark, d).collect()
    assert {(r.CNTY_ID, r.month) for r in rows} == {(c, dt.date(2024, m, 1)) for c, month in months if month.year < 2024 for m in range(1, 13)}
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    actual = [months.get((r.CNTY_ID, r.month), 0) for r in rows]
    repeated = [months.get((r.CNTY_ID, r.month.replace(year=2023)), 0) for r in rows]
    assert sum((a - r.forecast) ** 2 for a, r in zip(actual, rows)) <= 0.75 * sum((a - b) ** 2 for a, b in zip(actual, repeated))


def report(crash, year, month, county=1, **other):
    return {"CRASH_ID": crash, "VERSION_NBR": 1, "CNTY_ID": county, "CRASH_TS": dt.datetime(year, month, 5, tzinfo=dt.timezone.utc), **other}


def test_later_crashes_do_not_influence_a_forecast(spark):
    early = [report(i, 2022 + i % 2, 1 + i % 12) for i in range(60)] + [report(90, 2023, 7, county=2), report(91, 2023, 7, county=None)]
    late = [report(100 + i, 2024, 3, county=1 + i % 3) for i in range(50)]
    with_late, without = (sorted(map(tuple, counties.county_crash_forecast({"crash_reports": frame(spark, "crash_reports", rows)}).collect()))
                          for rows in (early + late, early))
    assert with_late == without and len(without) == 24
    assert counties.county_crash_forecast({"crash_reports": frame(spark, "crash_reports", late)}).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=9))
def test_segments_equal_trying_all(series):
    def cost(cuts):
        total = 2 * math.log(len(series)) * (len(cuts) - 2)
        for a, b in itertools.pairwise(cuts):
            s = sum(series[a:b])
            total += 2 * s * math.log((b - a) / s) if s else 0
        return total

    ways = [(0, *inner, len(series)) for k in range(len(series)) for inner in itertools.combinations(range(1, len(series)), k)]
    least = min(map(cost, ways))
    best = min((w for w in ways if cost(w) <= least + 1e-9), key=lambda w: (len(w), w))
    assert counties.cheapest_segments(np.array(series)) == [(a, b - a) for a, b in itertools.pairwise(best)]


def test_change_points_by_hand(spark):
    rows = [report(1000 * n + i, 2019 + n // 12, n % 12 + 1, county=5) for n in range(72) for i in range(2 if n < 40 else 9)]
    rows += [report(999_001, 2020, 2, county=6), report(999_001, 2020, 2, county=6), report(999_002, 2018, 12, county=7)]
    found = counties.county_change_points({"crash_reports": frame(spark, "crash_reports", rows)}).collect()
    assert sorted(map(tuple, found)) == [(5, dt.date(2019, 1, 1), 40, 80), (5, dt.date(2022, 5, 1), 32, 288), (6, dt.date(2019, 1, 1), 72, 1)]
