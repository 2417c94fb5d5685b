import os
import random

import pytest

from crashlens import jobs
from crashlens.plans import curated, quality
from crashlens.plans import report as R
from crashlens.sources.tables import REPORT_TABLES, SCHEMAS, empty_tables, open_tables
from crashlens.streaming.refresh import refresh_report
from tests.oracle import assert_same, normalized

# Labels made up for the test: commas, quotes, inner and trailing spaces, both
# Unicode forms of one name, an empty string and NULL.
TRICKY = ["PASSENGER CAR, 4-DOOR", 'SAY "HI"', "OTHER  (EXPLAIN IN NARRATIVE)", "Texas ",
          " lead", "Nuevo León", "Nuevo León", "", None, "a,\"b\", c "]


@pytest.mark.parametrize("text,want", [
    ("all", list(range(1, 11))), ("ALL", list(range(1, 11))), (" 4, 6 ,7", [4, 6, 7]),
    ("9,2,6,2", [9, 2, 6]), ("10", [10])])
def test_parse_selection(text, want):
    assert R.parse_selection(text) == want


@pytest.mark.parametrize("text", ["0", "11", "a", "4,,6", "", "4;6", "1.5", "-1"])
def test_parse_selection_rejects(text):
    with pytest.raises(ValueError):
        R.parse_selection(text)


def test_selected_report_leaves_other_outputs(spark, sf0001, scratch_dir):
    t = open_tables(spark, sf0001)
    os.makedirs(R.answer_path(scratch_dir, 3))
    marker = os.path.join(R.answer_path(scratch_dir, 3), "keep.txt")
    open(marker, "w").write("earlier")
    sheet = R.run_report(t, scratch_dir, "9,2,6,2")
    assert [r.analysis_no for r in sheet.collect()] == [9, 2]
    assert os.path.isdir(R.answer_path(scratch_dir, 6))
    assert not os.path.exists(R.answer_path(scratch_dir, 7))
    assert open(marker).read() == "earlier"
    # No scalar selected: no answer sheet.
    other = f"{scratch_dir}/tables_only"
    assert R.run_report(t, other, "3,5") is None
    assert not os.path.exists(R.sheet_path(other))
    assert sorted(os.listdir(other)) == ["analysis_3", "analysis_5"]


def test_bad_selection_touches_nothing(spark, sf0001, scratch_dir):
    with pytest.raises(ValueError):
        R.run_report(open_tables(spark, sf0001), f"{scratch_dir}/out", "1,12")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_empty_tables_give_zero_and_no_rows(spark, scratch_dir):
    t = empty_tables(spark)
    sheet = R.run_report(t, scratch_dir, "all")
    assert {r.analysis_no: r.value for r in sheet.collect()} == {1: 0, 2: 0, 4: 0, 9: 0}
    for n in R.ANSWER_SCHEMAS:
        assert R.read_table_answer(spark, scratch_dir, n).count() == 0


def test_clean_report_matches_sql(spark, odd):
    assert_same(jobs.clean_crash_report(spark, odd), R.CLEAN_CRASH_REPORT_SQL, odd)


def test_incremental_refresh_equals_full_run(spark, sf0001, scratch_dir):
    t = open_tables(spark, sf0001)
    landing = {n: f"{scratch_dir}/landing/{n}" for n in REPORT_TABLES}
    for n in REPORT_TABLES:
        rows = t[n].collect()
        cut = int(len(rows) * 0.7)
        spark.createDataFrame(rows[:cut], SCHEMAS[n]).write.parquet(f"{landing[n]}/part1")
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/out"
    refresh_report(spark, {n: f"{landing[n]}/*" for n in REPORT_TABLES}, store, out)
    for n in REPORT_TABLES:
        rows = t[n].collect()
        cut = int(len(rows) * 0.7)
        spark.createDataFrame(rows[cut:], SCHEMAS[n]).write.parquet(f"{landing[n]}/part2")
    refresh_report(spark, {n: f"{landing[n]}/*" for n in REPORT_TABLES}, store, out)
    # A third run with nothing new changes nothing.
    sheet = refresh_report(spark, {n: f"{landing[n]}/*" for n in REPORT_TABLES}, store, out)
    full = R.run_report(t, f"{scratch_dir}/full", "all")
    assert sorted(map(tuple, sheet.collect())) == sorted(map(tuple, full.collect()))
    for n in R.ANSWER_SCHEMAS:
        assert (normalized(R.read_table_answer(spark, out, n).collect())
                == normalized(R.read_table_answer(spark, f"{scratch_dir}/full", n).collect()))


def test_stored_tables_take_a_second_run(spark, odd, scratch_dir):
    reports = open_tables(spark, odd)["crash_reports"]
    valid = quality.crash_report_problem(reports).isNull()
    for _ in range(2):
        latest = jobs.latest_crash_reports(spark, odd, f"{scratch_dir}/latest")
        checked = jobs.quarantine_crash_reports(spark, odd, f"{scratch_dir}/checked")
        facts = jobs.person_vehicle_facts(spark, odd, f"{scratch_dir}/facts")
        assert latest.count() == reports.select("CRASH_ID").distinct().count()
        assert checked.count() == reports.count()
        current = curated.read_current_crashes(spark, f"{scratch_dir}/checked/current")
        assert current.count() == reports.where(valid).select("CRASH_ID").distinct().count()
        assert spark.read.parquet(f"{scratch_dir}/checked/quarantine").count() == reports.where(~valid).count()
        assert spark.read.parquet(f"{scratch_dir}/facts/facts").count() == facts.count()
