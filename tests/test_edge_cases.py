"""Hand-worked cases on tiny tables built here: ties, repeated keys, NULLs, empty input."""

import pytest

from crashlens.operators.relational import keep_frequent
from crashlens.functions.predicates import is_real_label
from crashlens.plans import analyses as A
from crashlens.sources.tables import SCHEMAS, from_frames


def frame(spark, table, rows):
    """Rows given as dicts; unnamed columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def tables(spark, **rows):
    return from_frames({name: frame(spark, name, rows.get(name, []))
                        for name in ("units", "primary_person", "charges", "damages")})


def person(crash, unit=1, nbr=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": nbr, **kw}


def unit(crash, nbr=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, **kw}


def test_more_than_two_killed_males(spark):
    killed = {"PRSN_GNDR_ID": "MALE", "PRSN_INJRY_SEV_ID": "KILLED"}
    t = tables(spark, primary_person=[person(1, nbr=i, **killed) for i in range(3)]
               + [person(2, nbr=i, **killed) for i in range(2)]
               + [person(3, nbr=i, PRSN_GNDR_ID="male", PRSN_INJRY_SEV_ID="KILLED") for i in range(4)])
    assert A.multi_fatality_crashes(t).first().value == 1


def test_hit_and_run_unit_counted_once(spark):
    t = tables(spark, units=[unit(1, VEH_HNR_FL="Y"), unit(1, VEH_HNR_FL="Y")],
               primary_person=[person(1, nbr=1, DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
                               person(1, nbr=2, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC."),
                               person(1, nbr=3, DRVR_LIC_TYPE_ID="Driver License")])
    assert A.licensed_hit_and_run_units(t).first().value == 1


def test_non_female_state_counts_unknown_not_null(spark):
    t = tables(spark, primary_person=[person(1, nbr=i, PRSN_GNDR_ID=g, DRVR_LIC_STATE_ID="Texas")
                                      for i, g in enumerate(["MALE", "UNKNOWN", "FEMALE", None])])
    assert [tuple(r) for r in A.top_non_female_state(t).collect()] == [("Texas", 2)]


def test_casualty_ranks_ties_by_make_and_nulls_last(spark):
    rows = []
    for make, n in (("A", 9), ("B", 9), ("C", 9), ("D", 1)):
        rows.append(unit(len(rows) + 1, VEH_MAKE_ID=make, TOT_INJRY_CNT=n, DEATH_CNT=0))
    rows.append(unit(10, VEH_MAKE_ID="E", TOT_INJRY_CNT=5, DEATH_CNT=None))
    t = tables(spark, units=rows)
    assert [tuple(r) for r in A.casualty_ranked_makes(t).collect()] == [("C", 9), ("D", 1), ("E", None)]
    t2 = tables(spark, units=rows[:2])
    assert A.casualty_ranked_makes(t2).count() == 0


def test_top_ethnicity_tie_goes_to_first_name(spark):
    people = ([person(1, nbr=i, PRSN_ETHNICITY_ID="WHITE") for i in range(2)]
              + [person(1, nbr=10 + i, PRSN_ETHNICITY_ID="BLACK") for i in range(2)]
              + [person(1, nbr=20 + i, PRSN_ETHNICITY_ID="NA") for i in range(5)])
    t = tables(spark, units=[unit(1, VEH_BODY_STYL_ID="VAN")], primary_person=people)
    assert [tuple(r) for r in A.top_ethnicity_by_body_style(t).collect()] == [("VAN", "BLACK", 2)]


def test_alcohol_in_any_factor_counts_once_per_pair(spark):
    t = tables(spark, units=[unit(1, CONTRIB_FACTR_1_ID="HAD BEEN DRINKING", CONTRIB_FACTR_2_ID="HAD BEEN DRINKING",
                                  CONTRIB_FACTR_P1_ID="UNDER INFLUENCE - ALCOHOL"),
                             unit(2, CONTRIB_FACTR_2_ID="under influence - alcohol")],
               primary_person=[person(1, DRVR_ZIP="02134"), person(2, DRVR_ZIP="02134")])
    assert [tuple(r) for r in A.alcohol_driver_zips(t).collect()] == [("02134", 1)]


def test_insured_severe_damage_counts_pairs(spark):
    insured = {"VEH_DMAG_SCL_1_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": "INSURANCE BINDER"}
    t = tables(spark, units=[unit(1, n, **insured) for n in (1, 2, 3)] + [unit(2, **insured)],
               damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}] * 2
               + [{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE "}])
    assert A.insured_severe_damage_pairs(t).first().value == 6
    lonely = tables(spark, units=[unit(2, **insured)])
    assert A.insured_severe_damage_pairs(lonely).first().value == 0


def test_speeding_triples_share_only_the_crash(spark):
    t = tables(spark,
               charges=[{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
                        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"},
                        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "CHARGE": "speeding"}],
               primary_person=[person(1, 1, i, DRVR_LIC_TYPE_ID="DRIVER LICENSE") for i in range(3)],
               units=[unit(1, 1, VEH_MAKE_ID="FORD", VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX"),
                      unit(1, 2, VEH_MAKE_ID="KIA", VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX")])
    assert [tuple(r) for r in A.speeding_makes(t).collect()] == [("FORD", 6), ("KIA", 6)]


def test_frequent_set_cuts_before_dropping_codes(spark):
    colours = ["99"] * 5 + [None] * 4 + ["RED"] * 3 + ["BLU"] * 2
    units = frame(spark, "units", [unit(i, VEH_COLOR_ID=c) for i, c in enumerate(colours)])
    kept = keep_frequent(units, "VEH_COLOR_ID", 3, where=is_real_label("VEH_COLOR_ID"))
    assert sorted(r.VEH_COLOR_ID for r in kept.collect()) == ["RED"] * 3


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9])
def test_empty_tables_give_zero(spark, n):
    t = tables(spark)
    fn, _, scalar = A.ANALYSES[n] if n in A.ANALYSES else (None, None, None)
    out = fn(t)
    if scalar:
        assert out.first().value == 0
    else:
        assert out.count() == 0


def test_building_plans_starts_no_spark_job(spark, sf001):
    from crashlens.sources.tables import open_tables
    from crashlens.plans import questions, crashes, quality, estimates
    t = open_tables(spark, sf001)
    for name in t:  # opening a Parquet table reads its footers with a small job
        assert t[name].schema is not None
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    plans = [fn(t) for fn, _, _ in A.ANALYSES.values()]
    plans += [questions.casualty_makes_ranked(t), questions.ethnicity_mix_by_body_style(t),
              crashes.crash_summary(t), crashes.county_year_casualties(t), quality.units_key_conflicts(t),
              quality.missing_value_profile(t), estimates.approx_top_alcohol_zips(t)]
    assert set(tracker.getJobIdsForGroup(None)) == before
    for p in plans:
        physical = p._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in physical and "NestedLoopJoin" not in physical
        assert "BatchEvalPython" not in physical


@pytest.mark.parametrize("label,numeric", [
    ("98", True), (" 97 ", True), ("-1", True), ("+1.5", True), ("1.", True), (".5", True), ("007", True),
    ("TX", False), ("tx", False), ("Tx ", False), ("", False), ("1e3", False), ("1.2.3", False),
    ("9 8", False), (".", False), ("NA", False), ("98A", False)])
def test_numeric_codes(spark, label, numeric):
    from crashlens.functions.predicates import is_not_numeric, is_real_label
    row = spark.createDataFrame([(label,)], "v string").select(
        is_not_numeric("v").alias("not_numeric"), is_real_label("v").alias("real")).first()
    assert row.not_numeric is (not numeric)
    assert row.real is (not numeric)


def test_null_is_not_numeric_and_not_a_real_label(spark):
    from crashlens.functions.predicates import is_not_numeric, is_real_label
    row = spark.createDataFrame([(None,)], "v string").select(
        is_not_numeric("v").alias("not_numeric"), is_real_label("v").alias("real")).first()
    assert row.not_numeric is True and row.real is False
