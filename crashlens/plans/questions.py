"""Analyses that follow the wording of the standard questions, and their generalisations.

The standard analyses (:mod:`crashlens.plans.analyses`) count rows of joins;
several of their titles ask about distinct crashes or vehicles instead.  The
functions here answer the questions as worded, and widen the top-k answers to
full rankings and distributions.  Each ``*_SQL`` constant states the same answer
as plain SQL over the tables (DuckDB dialect).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.predicates import (
    all_equal, contains_text, is_present, is_real_label, none_of, one_of)
from crashlens.operators.relational import count_rows, distinct_keys, ranked, top_k, top_values
from crashlens.plans import analyses as A
from crashlens.sources.tables import PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]

_ALCOHOL_IN = "IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')"
_NUMERIC_SQL = r"'^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$'"


def casualty_makes_ranked(t: Tables) -> DataFrame:
    """Every make with its summed injuries plus deaths and its 1-based position.

    Positions follow the order of the standard ranking (sum descending, NULL
    last, ties by make), so positions 3 to 5 are the standard answer.  The
    ranking runs over one row per make.
    """
    return ranked(A.casualty_sums(t), "TOTAL_INJRY_AND_DEATH_SUM", ["VEH_MAKE_ID"], "position")


CASUALTY_MAKES_RANKED_SQL = """
SELECT VEH_MAKE_ID, s AS TOTAL_INJRY_AND_DEATH_SUM,
       (row_number() OVER (ORDER BY s DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST))::INT AS position
FROM (SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS s FROM units
      WHERE VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)') GROUP BY 1)
"""


def ethnicity_mix_by_body_style(t: Tables) -> DataFrame:
    """Per body style, every ethnicity with its pair count, share of the style and rank."""
    counts = A.ethnicity_body_style_counts(t)
    style = Window.partitionBy("VEH_BODY_STYL_ID")
    order = style.orderBy(F.desc("count"), F.asc_nulls_last("PRSN_ETHNICITY_ID"))
    return counts.select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count",
        (F.col("count") / F.sum("count").over(style)).alias("share"),
        F.row_number().over(order).alias("rank"))


ETHNICITY_MIX_BY_BODY_STYLE_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS count
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count,
       count / sum(count) OVER (PARTITION BY VEH_BODY_STYL_ID) AS share,
       (row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                           ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST))::INT AS rank
FROM pairs
"""


def multi_fatality_crashes_by_gender(t: Tables, more_than: int = 2) -> DataFrame:
    """For each gender label among killed persons (NULL included), the number of
    crashes with more than ``more_than`` killed persons of that gender."""
    killed = t["primary_person"].where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED)
    per_crash = killed.groupBy("CRASH_ID", "PRSN_GNDR_ID").agg(F.count(F.lit(1)).alias("n"))
    return per_crash.groupBy("PRSN_GNDR_ID").agg(
        F.count(F.when(F.col("n") > more_than, True)).cast("long").alias("crashes"))


MULTI_FATALITY_CRASHES_BY_GENDER_SQL = """
SELECT PRSN_GNDR_ID, (count(*) FILTER (WHERE n > 2))::BIGINT AS crashes FROM (
  SELECT CRASH_ID, PRSN_GNDR_ID, count(*) AS n FROM primary_person
  WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1, 2)
GROUP BY 1
"""


def frequent_colors_and_plate_states(t: Tables, colours: int = 10, states: int = 25) -> DataFrame:
    """The colour and plate-state rankings behind the speeding analysis.

    One row per value within the cut of its kind, with its unit rows, rank and
    whether it survives the NULL and numeric-code filter.
    """
    def kind(name: str, col: str, k: int) -> DataFrame:
        return top_values(t["units"], col, k).select(
            F.lit(name).alias("kind"), F.col(col).alias("value"), "units",
            F.col("rank").cast("int").alias("rank"),
            F.coalesce(is_real_label(col), F.lit(False)).alias("kept"))
    return kind("color", "VEH_COLOR_ID", colours).unionByName(kind("state", "VEH_LIC_STATE_ID", states))


FREQUENT_COLORS_AND_PLATE_STATES_SQL = f"""
WITH c AS (SELECT VEH_COLOR_ID AS value, count(*)::BIGINT AS units FROM units GROUP BY 1),
     s AS (SELECT VEH_LIC_STATE_ID AS value, count(*)::BIGINT AS units FROM units GROUP BY 1),
     rc AS (SELECT 'color' AS kind, value, units,
                   (row_number() OVER (ORDER BY units DESC, value ASC NULLS LAST))::INT AS rank FROM c),
     rs AS (SELECT 'state' AS kind, value, units,
                   (row_number() OVER (ORDER BY units DESC, value ASC NULLS LAST))::INT AS rank FROM s)
SELECT kind, value, units, rank,
       coalesce(value IS NOT NULL AND NOT regexp_matches(value, {_NUMERIC_SQL}), false) AS kept
FROM (SELECT * FROM rc WHERE rank <= 10 UNION ALL SELECT * FROM rs WHERE rank <= 25)
"""


def alcohol_crash_zips(t: Tables, k: int = 5) -> DataFrame:
    """Top driver ZIPs by distinct crashes in which the driver's own unit had alcohol
    as a contributing factor."""
    alcohol_keys = distinct_keys(A.alcohol_units(t), UNIT_KEY)
    drivers = t["primary_person"].where(one_of("PRSN_TYPE_ID", L.DRIVER_TYPES) & is_present("DRVR_ZIP"))
    crashes = (drivers.join(alcohol_keys, list(UNIT_KEY), "left_semi")
               .select("DRVR_ZIP", "CRASH_ID").distinct()
               .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes")))
    return top_k(crashes, "crashes", ["DRVR_ZIP"], k)


ALCOHOL_CRASH_ZIPS_SQL = f"""
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID)::BIGINT AS crashes
FROM primary_person p
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND p.DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
              AND (u.CONTRIB_FACTR_1_ID {_ALCOHOL_IN} OR u.CONTRIB_FACTR_2_ID {_ALCOHOL_IN}
                   OR u.CONTRIB_FACTR_P1_ID {_ALCOHOL_IN}))
GROUP BY 1 ORDER BY crashes DESC, p.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


def charged_motorcycle_units(t: Tables) -> DataFrame:
    """Number of distinct motorcycle unit keys with a charge against a person of that unit."""
    motorcycles = distinct_keys(t["units"].where(contains_text("VEH_BODY_STYL_ID", L.MOTORCYCLE)), UNIT_KEY)
    return count_rows(motorcycles.join(t["charges"].select(*UNIT_KEY), list(UNIT_KEY), "left_semi"))


CHARGED_MOTORCYCLE_UNITS_SQL = """
SELECT count(*)::BIGINT AS value FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
  WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE')
    AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR))
"""


def no_female_crash_states(t: Tables) -> DataFrame:
    """Per licence state (not NULL or 'Other'), the number of distinct crashes with no
    female person that have a person with that state."""
    persons = t["primary_person"]
    female_crashes = persons.where(F.col("PRSN_GNDR_ID") == L.FEMALE).select("CRASH_ID").distinct()
    return (persons.where(none_of("DRVR_LIC_STATE_ID", [L.OTHER_STATE]))
            .join(female_crashes, "CRASH_ID", "left_anti")
            .select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
            .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes")))


NO_FEMALE_CRASH_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID)::BIGINT AS crashes FROM primary_person p
WHERE DRVR_LIC_STATE_ID <> 'Other'
  AND NOT EXISTS (SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY 1
"""


def distinct_insured_severe_crashes(t: Tables) -> DataFrame:
    """Number of distinct crashes with a no-property-damage record and an insured unit
    damaged at level 5 or above."""
    damaged = A.no_damage_records(t).select("CRASH_ID").distinct()
    insured = A.insured_severe_units(t).select("CRASH_ID").distinct()
    return count_rows(damaged.join(insured, "CRASH_ID", "inner"))


DISTINCT_INSURED_SEVERE_CRASHES_SQL = """
SELECT count(DISTINCT d.CRASH_ID)::BIGINT AS value
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
"""


def charged_vehicle_speeding_makes(t: Tables, k: int = 5, colours: int = 10, states: int = 25) -> DataFrame:
    """Top makes of vehicles whose own licensed person was charged with a speed offence,
    among vehicles of frequent colours and plate states; counts distinct vehicle keys."""
    charged = (A.speeding_charges(t).select(*PERSON_KEY)
               .join(A.licensed_persons(t).select(*PERSON_KEY), list(PERSON_KEY), "left_semi")
               .select(*UNIT_KEY).distinct())
    vehicles = (A.frequent_units(t, colours, states).select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
                .join(charged, list(UNIT_KEY), "left_semi")
                .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicles")))
    return top_k(vehicles, "vehicles", ["VEH_MAKE_ID"], k)


CHARGED_VEHICLE_SPEEDING_MAKES_SQL = f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY 1
    ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
  WHERE VEH_COLOR_ID IS NOT NULL AND NOT regexp_matches(VEH_COLOR_ID, {_NUMERIC_SQL})),
states AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT VEH_LIC_STATE_ID, count(*) AS n FROM units GROUP BY 1
    ORDER BY n DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND NOT regexp_matches(VEH_LIC_STATE_ID, {_NUMERIC_SQL})),
charged AS (
  SELECT DISTINCT c.CRASH_ID, c.UNIT_NBR FROM charges c JOIN primary_person p
    ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
  WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
SELECT VEH_MAKE_ID, count(*)::BIGINT AS vehicles FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM units u JOIN charged k
    ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states))
GROUP BY 1 ORDER BY vehicles DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def fatal_crash_vehicle_makes(t: Tables, k: int = 5) -> DataFrame:
    """Top makes among all vehicles of crashes in which a driver died with the airbag
    not deployed; counts distinct vehicle keys, whichever unit the driver was in."""
    crashes = (t["primary_person"].where(all_equal(
        {"PRSN_TYPE_ID": L.DRIVER, "PRSN_INJRY_SEV_ID": L.KILLED, "PRSN_AIRBAG_ID": L.NOT_DEPLOYED}))
        .select("CRASH_ID").distinct())
    vehicles = (t["units"].where(none_of("VEH_MAKE_ID", L.NO_MAKE))
                .select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
                .join(crashes, "CRASH_ID", "left_semi")
                .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicles")))
    return top_k(vehicles, "vehicles", ["VEH_MAKE_ID"], k)


FATAL_CRASH_VEHICLE_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS vehicles FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM units u
  WHERE u.VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
    AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_TYPE_ID = 'DRIVER'
                AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'))
GROUP BY 1 ORDER BY vehicles DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
