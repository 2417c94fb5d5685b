"""Each building block of the analyses, applied to the full tables the way the
analyses use it.

These jobs take ``(spark, tables_dir)`` and return the block's own output, so a
block can be run, timed and checked on its own: a filter returns the rows it
keeps, a join its rows, an aggregate its groups.  ``*_SQL`` constants state the
same rows in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.predicates import (
    all_equal as _all_equal, any_column_in as _any_column_in, contains_text as _contains_text,
    is_not_numeric as _is_not_numeric, is_present as _is_present, is_real_label, none_of as _none_of,
    not_equal as _not_equal, one_of as _one_of)
from crashlens.operators import relational as R
from crashlens.plans import analyses as A
from crashlens.plans import report
from crashlens.sources.tables import UNIT_KEY, open_tables

_ALC = "('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')"


def _t(spark: SparkSession, tables_dir: str):
    return open_tables(spark, tables_dir)


# ---------------------------------------------------------------- sources and sinks


def scalar_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer sheet of the four scalar analyses, assembled as one DataFrame."""
    return report.scalar_answers(_t(spark, tables_dir), A.SCALAR_ANALYSES)


# ---------------------------------------------------------------- projections


def add_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with injuries plus deaths added up (NULL when either is NULL)."""
    units = _t(spark, tables_dir)["units"].select(*UNIT_KEY, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    return R.add_total(units, "TOTAL_INJRY_AND_DEATH", ["TOT_INJRY_CNT", "DEATH_CNT"])


ADD_TOTAL_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT, TOT_INJRY_CNT + DEATH_CNT AS TOTAL_INJRY_AND_DEATH
FROM units
"""


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes and their casualty sums under new names, helper columns dropped."""
    sums = A.casualty_sums(_t(spark, tables_dir))
    return R.project(sums, ["VEH_MAKE_ID", "TOTAL_INJRY_AND_DEATH_SUM"],
                     {"VEH_MAKE_ID": "make", "TOTAL_INJRY_AND_DEATH_SUM": "casualties"})


PROJECT_SQL = """
SELECT VEH_MAKE_ID AS make, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS casualties FROM units
WHERE VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)') GROUP BY 1
"""

# ---------------------------------------------------------------- filters


def all_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who are male and killed."""
    return _t(spark, tables_dir)["primary_person"].where(
        _all_equal({"PRSN_GNDR_ID": L.MALE, "PRSN_INJRY_SEV_ID": L.KILLED}))


ALL_EQUAL_SQL = "SELECT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'"


def not_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose gender is known and not female."""
    return _t(spark, tables_dir)["primary_person"].where(_not_equal("PRSN_GNDR_ID", L.FEMALE))


NOT_EQUAL_SQL = "SELECT * FROM primary_person WHERE PRSN_GNDR_ID <> 'FEMALE'"


def one_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons holding a driver or commercial licence."""
    return _t(spark, tables_dir)["primary_person"].where(_one_of("DRVR_LIC_TYPE_ID", L.LICENSED))


ONE_OF_SQL = "SELECT * FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"


def none_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of a known make (not NULL, 'NA' or 'OTHER (EXPLAIN IN NARRATIVE)')."""
    return _t(spark, tables_dir)["units"].where(_none_of("VEH_MAKE_ID", L.NO_MAKE))


NONE_OF_SQL = "SELECT * FROM units WHERE VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')"


def any_column_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with alcohol in any of the three contributing factors."""
    return _t(spark, tables_dir)["units"].where(_any_column_in(A.ALCOHOL_FACTORS, L.ALCOHOL))


ANY_COLUMN_IN_SQL = f"""
SELECT * FROM units WHERE CONTRIB_FACTR_1_ID IN {_ALC} OR CONTRIB_FACTR_2_ID IN {_ALC}
  OR CONTRIB_FACTR_P1_ID IN {_ALC}
"""


def is_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with a driver ZIP."""
    return _t(spark, tables_dir)["primary_person"].where(_is_present("DRVR_ZIP"))


IS_PRESENT_SQL = "SELECT * FROM primary_person WHERE DRVR_ZIP IS NOT NULL"


def contains_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose body style mentions 'MOTORCYCLE' (case-sensitive)."""
    return _t(spark, tables_dir)["units"].where(_contains_text("VEH_BODY_STYL_ID", L.MOTORCYCLE))


CONTAINS_TEXT_SQL = "SELECT * FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')"


def is_not_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plate-state value with its unit rows and whether it is a real label
    (NULL and numeric codes such as '98' are not)."""
    units = _t(spark, tables_dir)["units"]
    return units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("units")).select(
        "VEH_LIC_STATE_ID", "units", _is_not_numeric("VEH_LIC_STATE_ID").alias("not_numeric"),
        F.coalesce(is_real_label("VEH_LIC_STATE_ID"), F.lit(False)).alias("kept"))


IS_NOT_NUMERIC_SQL = r"""
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS units,
       VEH_LIC_STATE_ID IS NULL OR NOT regexp_matches(VEH_LIC_STATE_ID, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$')
         AS not_numeric,
       coalesce(VEH_LIC_STATE_ID IS NOT NULL
         AND NOT regexp_matches(VEH_LIC_STATE_ID, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$'), false) AS kept
FROM units GROUP BY 1
"""

# ---------------------------------------------------------------- joins


def join_on_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each killed driver with the make and body style of every row of their unit."""
    t = _t(spark, tables_dir)
    persons = t["primary_person"].where(_all_equal({"PRSN_TYPE_ID": L.DRIVER, "PRSN_INJRY_SEV_ID": L.KILLED}))
    units = t["units"].select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID")
    return R.join_on_unit(persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AIRBAG_ID"), units)


JOIN_ON_UNIT_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_AIRBAG_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
"""


def join_on_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (no-property-damage record, insured severely damaged unit) pair of a crash."""
    t = _t(spark, tables_dir)
    units = A.insured_severe_units(t).select("CRASH_ID", "UNIT_NBR", "FIN_RESP_TYPE_ID")
    return R.join_on_crash(A.no_damage_records(t), units)


JOIN_ON_CRASH_SQL = """
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.UNIT_NBR, u.FIN_RESP_TYPE_ID
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
"""


def count_crash_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(speeding charge, licensed person, frequent unit) triples of a crash per make,
    counted without building the triples."""
    return A.speeding_make_counts(_t(spark, tables_dir))


COUNT_CRASH_COMBINATIONS_SQL = A.SPEEDING_MAKES_SQL.replace(
    "ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5", "")


def keep_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose colour is among the ten most frequent real colour labels."""
    units = _t(spark, tables_dir)["units"]
    return R.keep_frequent(units, "VEH_COLOR_ID", 10, where=is_real_label("VEH_COLOR_ID"))


KEEP_FREQUENT_SQL = r"""
SELECT * FROM units WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM (SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY 1
                            ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
  WHERE VEH_COLOR_ID IS NOT NULL AND NOT regexp_matches(VEH_COLOR_ID, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$'))
"""

# ---------------------------------------------------------------- aggregations


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unit rows."""
    return R.count_rows(_t(spark, tables_dir)["units"])


COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS value FROM units"


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows per make and body style (NULL is a group)."""
    return R.count_by(_t(spark, tables_dir)["units"], ["VEH_MAKE_ID", "VEH_BODY_STYL_ID"])


COUNT_BY_SQL = "SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, count(*)::BIGINT AS count FROM units GROUP BY 1, 2"


def sum_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties (injuries plus deaths) per make of a known make."""
    return A.casualty_sums(_t(spark, tables_dir))


SUM_BY_SQL = """
SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS TOTAL_INJRY_AND_DEATH_SUM FROM units
WHERE VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)') GROUP BY 1
"""


def groups_larger_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes with more than two killed males, with their count."""
    persons = _t(spark, tables_dir)["primary_person"].where(
        _all_equal({"PRSN_GNDR_ID": L.MALE, "PRSN_INJRY_SEV_ID": L.KILLED}))
    return R.groups_larger_than(persons, ["CRASH_ID"], 2)


GROUPS_LARGER_THAN_SQL = """
SELECT CRASH_ID, count(*)::BIGINT AS count FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1 HAVING count(*) > 2
"""


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unit keys of hit-and-run units."""
    units = _t(spark, tables_dir)["units"].where(F.col("VEH_HNR_FL") == L.HIT_AND_RUN)
    return R.distinct_keys(units, UNIT_KEY)


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y'"

# ---------------------------------------------------------------- order and rank


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All makes by casualties, largest first, NULL last, ties by make."""
    return R.sort_desc(A.casualty_sums(_t(spark, tables_dir)), "TOTAL_INJRY_AND_DEATH_SUM", ["VEH_MAKE_ID"])


SORT_DESC_SQL = SUM_BY_SQL + "ORDER BY TOTAL_INJRY_AND_DEATH_SUM DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST\n"


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten makes with most unit rows, ties by make with NULL last."""
    counts = R.count_by(_t(spark, tables_dir)["units"], ["VEH_MAKE_ID"])
    return R.top_k(counts, "count", ["VEH_MAKE_ID"], 10)


TOP_K_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count FROM units GROUP BY 1
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 10
"""


def rank_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes at positions 3 to 5 by casualties."""
    return A.casualty_ranked_makes(_t(spark, tables_dir))


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each body style, its two most frequent ethnicities among paired persons."""
    counts = A.ethnicity_body_style_counts(_t(spark, tables_dir))
    top = R.top_per_group(counts, ["VEH_BODY_STYL_ID"], "count", ["PRSN_ETHNICITY_ID"], n=2, rank="rank")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", "rank")


TOP_PER_GROUP_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS count
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY 1, 2)
SELECT * FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count,
         (row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST))::INT
           AS rank FROM pairs)
WHERE rank <= 2
"""
