"""Patterns across crashes against plain SQL, and against answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import curated
from crashlens.plans import patterns as P
from crashlens.plans import patterns_sql as SQL
from crashlens.sources.tables import CRASH_TABLES, open_tables
from tests.oracle import duck_rows, normalized
from tests.test_edge_cases import frame, person, tables, unit

NAMES = ["crash_hotspots", "secondary_crashes", "factor_pair_fatality", "unit_person_count_outliers", "public_person_release",
         "crash_report_history"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, size):
    d = f"{data_root}/{size}"
    want = duck_rows(getattr(SQL, f"{name.upper()}_SQL"), d, (*CRASH_TABLES, "vehicle_registry"))
    assert normalized([tuple(r) for r in getattr(jobs, name)(spark, d).collect()]) == normalized(want)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_years_add_up_to_the_whole_report(spark, data_root, size):
    t = open_tables(spark, f"{data_root}/{size}")
    by_year = jobs.crash_report_by_year(spark, f"{data_root}/{size}").collect()
    for number in (1, 2, 4, 9):
        assert sum(r.value for r in by_year if r.analysis_no == number) == A.ANALYSES[number][0](t).first().value
    assert len({(r.year, r.analysis_no) for r in by_year}) == len(by_year) == 4 * len({r.year for r in by_year})


def test_published_years_hold_every_row_once(spark, odd, scratch_dir):
    t = open_tables(spark, odd)
    for _ in range(2):
        rows = jobs.publish_tables_by_year(spark, odd, scratch_dir).collect()
        for name in CRASH_TABLES:
            assert sum(r.rows for r in rows if r.table_name == name) == t[name].count()
    one = next(r for r in rows if r.table_name == "units" and r.year is not None)
    stored = spark.read.parquet(f"{scratch_dir}/units/crash_year={one.year}")
    assert stored.count() == one.rows and stored.dtypes == t["units"].dtypes


def test_publishing_looks_for_the_current_reports_once(spark, scratch_dir):
    crash_reports = frame(spark, "crash_reports", [{"CRASH_ID": i, "VERSION_NBR": v} for i in range(5) for v in (1, 2)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    curated.publish_by_year({**tables(spark, units=[unit(1), unit(7)]), "crash_reports": crash_reports.mapInArrow(counted, crash_reports.schema)}, scratch_dir)
    assert read.value == 2 * 10  # for the years, and to store the reports themselves


def reports(spark, *rows):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return frame(spark, "crash_reports", [
        {"VERSION_NBR": 1, "CNTY_ID": 1, "RPT_STREET_NAME": "MAIN ST", **r,
         **{c: day + dt.timedelta(hours=r[c]) for c in ("CRASH_TS", "REPORTED_AT") if r.get(c) is not None}} for r in rows])


def test_secondary_crashes_by_hand(spark):
    t = {"crash_reports": reports(
        spark, {"CRASH_ID": 5, "CRASH_TS": 1.0}, {"CRASH_ID": 4, "CRASH_TS": 1.0}, {"CRASH_ID": 6, "CRASH_TS": 3.0},
        {"CRASH_ID": 7, "CRASH_TS": 5.01}, {"CRASH_ID": 8, "CRASH_TS": 3.5, "RPT_STREET_NAME": "main st"},
        {"CRASH_ID": 9, "CRASH_TS": 3.5, "CNTY_ID": None}, {"CRASH_ID": 6, "CRASH_TS": 9.0, "VERSION_NBR": 0})}
    # Two hours count, a little more does not; of two crashes at once the smaller id is named.
    assert [tuple(r) for r in P.secondary_crashes(t).collect()] == [(6, 4, 7200.0)]


def test_history_answers_for_past_moments(spark):
    t = {"crash_reports": reports(
        spark, {"CRASH_ID": 1, "REPORTED_AT": 1, "SPEED_LIMIT": 30}, {"CRASH_ID": 1, "REPORTED_AT": 5, "VERSION_NBR": 2, "SPEED_LIMIT": 50},
        {"CRASH_ID": 1, "REPORTED_AT": 5, "VERSION_NBR": 2, "SPEED_LIMIT": 50}, {"CRASH_ID": 2, "REPORTED_AT": 4, "VERSION_NBR": 1},
        {"CRASH_ID": 2, "REPORTED_AT": 3, "VERSION_NBR": 2})}
    history = P.crash_report_history(t)
    assert sorted((r.CRASH_ID, r.VERSION_NBR, r.valid_to is None) for r in history.collect()) == [(1, 1, False), (1, 2, True), (2, 2, True)]
    seen = {hour: sorted((r.CRASH_ID, r.VERSION_NBR) for r in P.reports_as_of(history, f"2024-03-01 0{hour}:00:00").collect()) for hour in (0, 1, 4, 5)}
    assert seen == {0: [], 1: [(1, 1)], 4: [(1, 1), (2, 2)], 5: [(1, 2), (2, 2)]}


def test_factor_pairs_by_hand(spark):
    t = tables(spark, units=[unit(1, CONTRIB_FACTR_1_ID="B", CONTRIB_FACTR_2_ID="a"), unit(1, CONTRIB_FACTR_P1_ID="a"), unit(2, CONTRIB_FACTR_1_ID="a", CONTRIB_FACTR_P1_ID="B"),
                             unit(3, CONTRIB_FACTR_1_ID="NA", CONTRIB_FACTR_2_ID="a"), unit(4)],
               primary_person=[person(1, PRSN_INJRY_SEV_ID="KILLED"), person(1, nbr=2, PRSN_INJRY_SEV_ID="KILLED"), person(9, PRSN_INJRY_SEV_ID="KILLED")])
    assert [tuple(r) for r in P.factor_pair_fatality(t).collect()] == [("B", "a", 2, 1, 2.0)]


def test_small_groups_are_not_published(spark):
    people = [person(i, PRSN_AGE=30 + i % 10, PRSN_GNDR_ID="MALE", DRVR_ZIP=z) for i, z in enumerate(["75001"] * 12 + ["76001"] * 6 + ["77001"] * 5)]
    t = tables(spark, primary_person=[*people, people[0], *(person(90 + i, PRSN_AGE=80) for i in range(9))])
    assert sorted(map(str, map(tuple, P.public_person_release(t).collect()))) == [str((30, "MALE", None, "750", 12, 0)), str((30, "MALE", None, None, 11, 0))]


def test_crowded_units_by_hand(spark):
    t = tables(spark, units=[unit(1, VIN="A"), unit(1, VIN="A"), unit(2, VIN="B"), unit(3)],
               primary_person=[*(person(1, nbr=i) for i in range(4)), *(person(2, nbr=1) for _ in range(6)), *(person(3, nbr=i) for i in range(5))])
    registry = spark.createDataFrame([(1, "A", 2), (2, "A", 0), (3, "B", None), (4, None, 1)], "REG_ID long, VIN string, SEAT_CNT int")
    got = sorted(map(tuple, P.unit_person_count_outliers(t, registry).collect()))
    assert got == [(1, 1, 4, 4, 1, 2, False, True), (2, 1, 6, 1, 1, None, True, False)]
    assert P.unit_person_count_outliers(t, registry).where(F.col("seats") == 0).count() == 0
