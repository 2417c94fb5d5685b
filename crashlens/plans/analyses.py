"""The ten standard crash analyses.

Each takes the table mapping (see :mod:`crashlens.sources.tables`) and returns
a lazy DataFrame.  Scalar answers are one row with a ``value`` column.  Where
the standard analysis counts something other than its title suggests, the
docstring says what is counted; :mod:`crashlens.plans.questions` has versions
that follow the titles instead.

Rankings break ties by the label ascending with NULL last, so answers are
deterministic.  The ``*_SQL`` constants state the same answers as plain SQL
joins over the tables (DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.predicates import (
    all_equal, any_column_in, contains_text, is_present, is_real_label, none_of, not_equal, one_of)
from crashlens.operators.relational import (
    add_total, count_crash_combinations, count_rows, distinct_keys, groups_larger_than,
    pair_counts, rank_slice, sum_by, top_k, top_per_group, top_values)
from crashlens.sources.tables import UNIT_KEY

Tables = Mapping[str, DataFrame]

# ------------------------------------------------------------------ analysis 1


def multi_fatality_crashes(t: Tables, gender: str = L.MALE, more_than: int = 2) -> DataFrame:
    """Number of crashes with more than ``more_than`` killed persons of ``gender``.

    Person rows are counted per crash, repeated rows each time.
    """
    killed = t["primary_person"].where(all_equal({"PRSN_GNDR_ID": gender, "PRSN_INJRY_SEV_ID": L.KILLED}))
    return count_rows(groups_larger_than(killed, ["CRASH_ID"], more_than))


MULTI_FATALITY_CRASHES_SQL = """
SELECT count(*)::BIGINT AS value FROM (
  SELECT CRASH_ID FROM primary_person
  WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
  GROUP BY CRASH_ID HAVING count(*) > 2)
"""

# ------------------------------------------------------------------ analysis 2


def motorcycle_units(t: Tables) -> DataFrame:
    """Number of unit rows whose body style contains 'MOTORCYCLE' (case-sensitive).

    Every row counts, repeats included; no charge is required although the
    question speaks of two-wheelers "booked".
    """
    return count_rows(t["units"].where(contains_text("VEH_BODY_STYL_ID", L.MOTORCYCLE)))


MOTORCYCLE_UNITS_SQL = """
SELECT count(*)::BIGINT AS value FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

# ------------------------------------------------------------------ analysis 3


def fatal_no_airbag_makes(t: Tables, k: int = 5) -> DataFrame:
    """Top ``k`` makes of the units whose driver was killed with the airbag not deployed.

    Counts (person row, unit row) pairs on the unit key, so only the dead
    driver's own unit counts, of any body style; repeats multiply.
    """
    persons = t["primary_person"].where(all_equal(
        {"PRSN_TYPE_ID": L.DRIVER, "PRSN_INJRY_SEV_ID": L.KILLED, "PRSN_AIRBAG_ID": L.NOT_DEPLOYED}))
    units = t["units"].where(none_of("VEH_MAKE_ID", L.NO_MAKE))
    counts = pair_counts(persons, units, UNIT_KEY, right_by=["VEH_MAKE_ID"])
    return top_k(counts, "count", ["VEH_MAKE_ID"], k).select("VEH_MAKE_ID", "count")


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  AND u.VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------------------------ analysis 4


def licensed_hit_and_run_units(t: Tables) -> DataFrame:
    """Number of distinct hit-and-run unit keys with a person holding a listed licence type.

    Tests licence type only, on any person of the unit, not only the driver.
    """
    hnr = distinct_keys(t["units"].where(F.col("VEH_HNR_FL") == L.HIT_AND_RUN), UNIT_KEY)
    licensed = distinct_keys(t["primary_person"].where(one_of("DRVR_LIC_TYPE_ID", L.LICENSED)), UNIT_KEY)
    return count_rows(hnr.join(licensed, list(UNIT_KEY), "left_semi"))


LICENSED_HIT_AND_RUN_UNITS_SQL = """
SELECT count(*)::BIGINT AS value FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
  FROM units u JOIN primary_person p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""

# ------------------------------------------------------------------ analysis 5


def non_female_state_counts(t: Tables) -> DataFrame:
    """Non-female person rows per licence state, without NULL and 'Other' states."""
    persons = t["primary_person"].where(
        not_equal("PRSN_GNDR_ID", L.FEMALE) & none_of("DRVR_LIC_STATE_ID", [L.OTHER_STATE]))
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))


def top_non_female_state(t: Tables, k: int = 1) -> DataFrame:
    """Licence state with the most non-female person rows.

    Counts person rows, not crashes: a crash with a female still adds its
    other persons.  'UNKNOWN' gender counts, NULL does not; 'NA' states stay.
    """
    return top_k(non_female_state_counts(t), "count", ["DRVR_LIC_STATE_ID"], k)


TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS count FROM primary_person
WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID <> 'Other'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""

# ------------------------------------------------------------------ analysis 6


def casualty_sums(t: Tables) -> DataFrame:
    """Per make (without NULL and placeholder makes), the sum of injuries plus deaths.

    A unit with either count NULL adds nothing; a make with no complete unit
    sums to NULL.  Repeated rows add each time.
    """
    units = add_total(t["units"].where(none_of("VEH_MAKE_ID", L.NO_MAKE)),
                      "TOTAL_INJRY_AND_DEATH", ["TOT_INJRY_CNT", "DEATH_CNT"])
    return sum_by(units, ["VEH_MAKE_ID"], "TOTAL_INJRY_AND_DEATH", "TOTAL_INJRY_AND_DEATH_SUM")


def casualty_ranked_makes(t: Tables, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by summed injuries plus deaths."""
    return rank_slice(casualty_sums(t), "TOTAL_INJRY_AND_DEATH_SUM", ["VEH_MAKE_ID"], first, last)


CASUALTY_RANKED_MAKES_SQL = """
SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS TOTAL_INJRY_AND_DEATH_SUM
FROM units WHERE VEH_MAKE_ID NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
GROUP BY VEH_MAKE_ID
ORDER BY TOTAL_INJRY_AND_DEATH_SUM DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""

# ------------------------------------------------------------------ analysis 7


def ethnicity_body_style_counts(t: Tables) -> DataFrame:
    """(person, unit) pairs per body style and ethnicity, without placeholder labels."""
    persons = t["primary_person"].where(none_of("PRSN_ETHNICITY_ID", L.NO_ETHNICITY))
    units = t["units"].where(none_of("VEH_BODY_STYL_ID", L.NO_BODY))
    # Units are counted per key and style; each person row adds its unit's count.
    return pair_counts(units, persons, UNIT_KEY, left_by=["VEH_BODY_STYL_ID"],
                       right_by=["PRSN_ETHNICITY_ID"])


def top_ethnicity_by_body_style(t: Tables, n: int = 1) -> DataFrame:
    """For each body style, its most frequent ethnicity (ties to the first by name).

    A style with no person of known ethnicity is absent.  Rows come sorted by
    body style.
    """
    top = top_per_group(ethnicity_body_style_counts(t), ["VEH_BODY_STYL_ID"], "count",
                        ["PRSN_ETHNICITY_ID"], n)
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count").orderBy("VEH_BODY_STYL_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS count
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM pairs) WHERE rn = 1
ORDER BY VEH_BODY_STYL_ID
"""

# ------------------------------------------------------------------ analysis 8


ALCOHOL_FACTORS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def alcohol_units(t: Tables) -> DataFrame:
    """Unit rows with an alcohol label in any of the three contributing factors."""
    return t["units"].where(any_column_in(ALCOHOL_FACTORS, L.ALCOHOL))


def alcohol_zip_counts(t: Tables) -> DataFrame:
    """(alcohol unit row, person row with a ZIP) pairs per ZIP."""
    persons = t["primary_person"].where(is_present("DRVR_ZIP"))
    # The few alcohol units are counted per key; each person row adds its unit's count.
    return pair_counts(alcohol_units(t), persons, UNIT_KEY, right_by=["DRVR_ZIP"])


def alcohol_driver_zips(t: Tables, k: int = 5) -> DataFrame:
    """Top ``k`` person ZIPs in units with alcohol as a contributing factor.

    Counts person rows of any person type (not only drivers), paired with
    every qualifying unit row of the same unit key.
    """
    return top_k(alcohol_zip_counts(t), "count", ["DRVR_ZIP"], k)


ALCOHOL_DRIVER_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(*)::BIGINT AS count
FROM units u JOIN primary_person p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE (u.CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
    OR u.CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
    OR u.CONTRIB_FACTR_P1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))
  AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, p.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------------------------ analysis 9


def insured_severe_units(t: Tables) -> DataFrame:
    """Insured unit rows damaged at level 5 or above on either damage scale."""
    return t["units"].where(any_column_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], L.SEVERE_DAMAGE)
                            & one_of("FIN_RESP_TYPE_ID", L.INSURED))


def no_damage_records(t: Tables) -> DataFrame:
    return t["damages"].where(F.col("DAMAGED_PROPERTY") == L.NO_PROPERTY_DAMAGE)


def insured_severe_damage_pairs(t: Tables) -> DataFrame:
    """Number of (no-property-damage row, insured severely damaged unit row) pairs in a crash.

    Not a distinct crash count: repeats count each time.
    """
    pairs = pair_counts(no_damage_records(t), insured_severe_units(t), ["CRASH_ID"], name="pairs")
    return pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("value"))


INSURED_SEVERE_DAMAGE_PAIRS_SQL = """
SELECT count(*)::BIGINT AS value
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
"""

# ------------------------------------------------------------------ analysis 10


def frequent_sets(t: Tables, colours: int = 10, states: int = 25) -> tuple[DataFrame, DataFrame]:
    """The colour and plate-state sets: the most frequent values over all unit rows,
    ties by value with NULL last, cut first, then NULL and numeric codes removed.

    Each set has at most ``colours`` / ``states`` rows.
    """
    units = t["units"]
    colour_set = top_values(units, "VEH_COLOR_ID", colours).where(is_real_label("VEH_COLOR_ID"))
    state_set = top_values(units, "VEH_LIC_STATE_ID", states).where(is_real_label("VEH_LIC_STATE_ID"))
    return colour_set.select("VEH_COLOR_ID"), state_set.select("VEH_LIC_STATE_ID")


def frequent_units(t: Tables, colours: int = 10, states: int = 25) -> DataFrame:
    """Unit rows whose colour and plate state are in the frequent sets."""
    colour_set, state_set = frequent_sets(t, colours, states)
    # Both sets are bounded by the cut sizes, so broadcasting them is safe.
    units = t["units"]
    return (units
            .join(F.broadcast(colour_set), "VEH_COLOR_ID", "left_semi")
            .join(F.broadcast(state_set), "VEH_LIC_STATE_ID", "left_semi")
            .select(*units.columns))


def speeding_charges(t: Tables) -> DataFrame:
    return t["charges"].where(contains_text("CHARGE", L.SPEED))


def licensed_persons(t: Tables) -> DataFrame:
    return t["primary_person"].where(one_of("DRVR_LIC_TYPE_ID", L.LICENSED))


def speeding_make_counts(t: Tables, colours: int = 10, states: int = 25) -> DataFrame:
    """(speeding charge, licensed person, frequent unit) triples in a crash, per make."""
    return count_crash_combinations([speeding_charges(t), licensed_persons(t)],
                                    frequent_units(t, colours, states), ["VEH_MAKE_ID"])


def speeding_makes(t: Tables, k: int = 5, colours: int = 10, states: int = 25) -> DataFrame:
    """Top ``k`` makes over (speeding charge, licensed person, unit) triples in a crash.

    The three sides share only the crash, so each vehicle counts once per
    speeding charge and licensed person of its crash.  Colours and plate
    states are ranked over all units, unfiltered.  NULL and 'NA' makes stay.
    """
    return top_k(speeding_make_counts(t, colours, states), "count", ["VEH_MAKE_ID"], k)


_NUMERIC_SQL = r"'^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$'"

SPEEDING_MAKES_SQL = f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY 1
    ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
  WHERE VEH_COLOR_ID IS NOT NULL AND NOT regexp_matches(VEH_COLOR_ID, {_NUMERIC_SQL})),
states AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT VEH_LIC_STATE_ID, count(*) AS n FROM units GROUP BY 1
    ORDER BY n DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND NOT regexp_matches(VEH_LIC_STATE_ID, {_NUMERIC_SQL}))
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID JOIN units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------------------------ catalogue

# Analysis number -> (function, short description, True for a scalar answer).
ANALYSES: dict[int, tuple] = {
    1: (multi_fatality_crashes, "Number of crashes in which more than two males were killed", True),
    2: (motorcycle_units, "Number of unit rows whose body style is a motorcycle", True),
    3: (fatal_no_airbag_makes, "Top 5 makes of units whose driver died with the airbag not deployed", False),
    4: (licensed_hit_and_run_units, "Number of hit-and-run units with a person holding a valid licence", True),
    5: (top_non_female_state, "Licence state with the most non-female persons", False),
    6: (casualty_ranked_makes, "Makes ranked 3rd to 5th by injuries plus deaths", False),
    7: (top_ethnicity_by_body_style, "Top ethnicity of each vehicle body style", False),
    8: (alcohol_driver_zips, "Top 5 person ZIP codes in units with alcohol as a contributing factor", False),
    9: (insured_severe_damage_pairs,
        "Pairs of a no-property-damage record and an insured unit damaged above level 4 in a crash", True),
    10: (speeding_makes, "Top 5 makes over speeding charges, licensed persons and frequent colours and states",
         False),
}

SCALAR_ANALYSES: Sequence[int] = tuple(n for n, (_, _, s) in ANALYSES.items() if s)
TABLE_ANALYSES: Sequence[int] = tuple(n for n, (_, _, s) in ANALYSES.items() if not s)
