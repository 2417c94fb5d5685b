"""Crash-level tables and calendar rollups.

Crash reports arrive in versions; the current report of a crash is its highest
``VERSION_NBR`` row.  Rollups below take crash time, county and year from that
row, and count distinct units and persons, so repeated rows never inflate them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.time import utc_month, utc_year
from crashlens.operators.versions import latest_by_version
from crashlens.plans import analyses as A
from crashlens.sources.tables import PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]

_DAY_MICROS = 86_400_000_000


def latest_crash_reports(t: Tables) -> DataFrame:
    """One row per crash: its highest-version report, all columns unchanged."""
    return latest_by_version(t["crash_reports"], ["CRASH_ID"], "VERSION_NBR")


LATEST_CRASH_REPORTS_SQL = """
SELECT DISTINCT r.* FROM crash_reports r
JOIN (SELECT CRASH_ID, max(VERSION_NBR) AS v FROM crash_reports GROUP BY 1) m
  ON r.CRASH_ID = m.CRASH_ID AND r.VERSION_NBR = m.v
"""


def current_crash_facts(t: Tables) -> DataFrame:
    """Per crash with a report: CRASH_TS and CNTY_ID of its highest version."""
    return latest_by_version(t["crash_reports"].select("CRASH_ID", "VERSION_NBR", "CRASH_TS", "CNTY_ID"),
                             ["CRASH_ID"], "VERSION_NBR")


def killed_persons(t: Tables) -> DataFrame:
    """Distinct person keys with a row whose injury severity is exactly 'KILLED'."""
    return t["primary_person"].where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select(*PERSON_KEY).distinct()


def fatalities_by_month(t: Tables) -> DataFrame:
    """Killed persons and fatal crashes per UTC month of the current crash time.

    Crashes without a report, or whose current report has no time, fall in
    the NULL month.
    """
    times = current_crash_facts(t).select("CRASH_ID", "CRASH_TS")
    return (killed_persons(t).join(times, "CRASH_ID", "left")
            .groupBy(utc_month("CRASH_TS").alias("month"))
            .agg(F.count(F.lit(1)).alias("killed"), F.countDistinct("CRASH_ID").alias("fatal_crashes")))


_CURRENT_SQL = """
current AS (
  SELECT DISTINCT r.CRASH_ID, r.CRASH_TS, r.CNTY_ID FROM crash_reports r
  JOIN (SELECT CRASH_ID, max(VERSION_NBR) AS v FROM crash_reports GROUP BY 1) m
    ON r.CRASH_ID = m.CRASH_ID AND r.VERSION_NBR = m.v)"""

FATALITIES_BY_MONTH_SQL = f"""
WITH {_CURRENT_SQL},
killed AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT date_trunc('month', timezone('UTC', c.CRASH_TS))::DATE AS month,
       count(*)::BIGINT AS killed, count(DISTINCT k.CRASH_ID)::BIGINT AS fatal_crashes
FROM killed k LEFT JOIN current c ON k.CRASH_ID = c.CRASH_ID
GROUP BY 1
"""


def report_delay_by_month(t: Tables, delay_days: int = 30) -> DataFrame:
    """Per UTC month of the current crash time: crashes, and those first reported
    more than ``delay_days`` days after the crash."""
    per_crash = t["crash_reports"].groupBy("CRASH_ID").agg(
        F.max_by("CRASH_TS", "VERSION_NBR").alias("CRASH_TS"),
        F.min("REPORTED_AT").alias("FIRST_REPORTED_AT"))
    late = (F.unix_micros("FIRST_REPORTED_AT") - F.unix_micros("CRASH_TS")) > F.lit(delay_days * _DAY_MICROS)
    return (per_crash.where(F.col("CRASH_TS").isNotNull())
            .groupBy(utc_month("CRASH_TS").alias("month"))
            .agg(F.count(F.lit(1)).alias("crashes"), F.count(F.when(late, True)).cast("long").alias("late")))


REPORT_DELAY_BY_MONTH_SQL = f"""
WITH {_CURRENT_SQL},
first AS (SELECT CRASH_ID, min(REPORTED_AT) AS f FROM crash_reports GROUP BY 1)
SELECT date_trunc('month', timezone('UTC', c.CRASH_TS))::DATE AS month, count(*)::BIGINT AS crashes,
       (count(*) FILTER (WHERE epoch_us(f.f) - epoch_us(c.CRASH_TS) > 30 * 86400000000))::BIGINT AS late
FROM current c JOIN first f ON c.CRASH_ID = f.CRASH_ID
WHERE c.CRASH_TS IS NOT NULL
GROUP BY 1
"""


def county_year_casualties(t: Tables) -> DataFrame:
    """Crashes, distinct vehicles and distinct killed persons per county and UTC year
    of the current crash report; crashes without a report are left out."""
    crashes = current_crash_facts(t).select("CRASH_ID", "CNTY_ID", utc_year("CRASH_TS").alias("year"))
    vehicles = (t["units"].select(*UNIT_KEY).distinct()
                .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("v")))
    killed = killed_persons(t).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("k"))
    return (crashes.join(vehicles, "CRASH_ID", "left").join(killed, "CRASH_ID", "left")
            .groupBy("CNTY_ID", "year")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("vehicles"),
                 F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("killed")))


COUNTY_YEAR_CASUALTIES_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT CRASH_ID, count(*) AS v FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units) GROUP BY 1),
k AS (SELECT CRASH_ID, count(*) AS k FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1)
SELECT c.CNTY_ID, year(timezone('UTC', c.CRASH_TS))::INT AS year, count(*)::BIGINT AS crashes,
       coalesce(sum(v.v), 0)::BIGINT AS vehicles, coalesce(sum(k.k), 0)::BIGINT AS killed
FROM current c LEFT JOIN v ON c.CRASH_ID = v.CRASH_ID LEFT JOIN k ON c.CRASH_ID = k.CRASH_ID
GROUP BY 1, 2
"""


def alcohol_fatalities_by_month(t: Tables) -> DataFrame:
    """Distinct killed persons in alcohol-involved units per UTC month of the current
    crash time (NULL month when there is no report or no time)."""
    alcohol_keys = A.alcohol_units(t).select(*UNIT_KEY).distinct()
    times = current_crash_facts(t).select("CRASH_ID", "CRASH_TS")
    return (killed_persons(t).join(alcohol_keys, list(UNIT_KEY), "left_semi")
            .join(times, "CRASH_ID", "left")
            .groupBy(utc_month("CRASH_TS").alias("month"))
            .agg(F.count(F.lit(1)).alias("killed")))


ALCOHOL_FATALITIES_BY_MONTH_SQL = f"""
WITH {_CURRENT_SQL},
killed AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person p WHERE PRSN_INJRY_SEV_ID = 'KILLED'
  AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
    AND (u.CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
      OR u.CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
      OR u.CONTRIB_FACTR_P1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))))
SELECT date_trunc('month', timezone('UTC', c.CRASH_TS))::DATE AS month, count(*)::BIGINT AS killed
FROM killed k LEFT JOIN current c ON k.CRASH_ID = c.CRASH_ID
GROUP BY 1
"""


def crash_summary(t: Tables) -> DataFrame:
    """One row per crash found in units or persons: distinct units, distinct persons,
    killed persons and distinct charge rows (0 when a table has none)."""
    units = (t["units"].select(*UNIT_KEY).distinct()
             .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units")))
    person_keys = (t["primary_person"]
                   .groupBy(*PERSON_KEY)
                   .agg(F.max((F.col("PRSN_INJRY_SEV_ID") == L.KILLED).cast("int")).alias("k")))
    persons = person_keys.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("killed"))
    charges = t["charges"].distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    return (units.join(persons, "CRASH_ID", "full").join(charges, "CRASH_ID", "left")
            .select("CRASH_ID",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("units", "persons", "killed", "charges")]))


CRASH_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units FROM units GROUP BY 1),
pk AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
       FROM primary_person GROUP BY 1, 2, 3),
p AS (SELECT CRASH_ID, count(*) AS persons, sum(k) AS killed FROM pk GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS charges FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p)
SELECT ids.CRASH_ID, coalesce(u.units, 0)::BIGINT AS units, coalesce(p.persons, 0)::BIGINT AS persons,
       coalesce(p.killed, 0)::BIGINT AS killed, coalesce(c.charges, 0)::BIGINT AS charges
FROM ids LEFT JOIN u ON ids.CRASH_ID = u.CRASH_ID LEFT JOIN p ON ids.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON ids.CRASH_ID = c.CRASH_ID
"""


def licence_conditions_by_unit(t: Tables) -> DataFrame:
    """Per unit key in endorsements or restrictions: the sorted distinct non-NULL
    endorsement and restriction codes (empty lists, not NULL, when none)."""
    def gather(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_set(col)).alias(name))
    empty = F.array().cast("array<string>")
    return (gather(t["endorsements"], "DRVR_ENDORS_ID", "endorsements")
            .join(gather(t["restrictions"], "DRVR_RESTRIC_ID", "restrictions"), list(UNIT_KEY), "full")
            .select(*UNIT_KEY, F.coalesce("endorsements", empty).alias("endorsements"),
                    F.coalesce("restrictions", empty).alias("restrictions")))


LICENCE_CONDITIONS_BY_UNIT_SQL = """
WITH e AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_ENDORS_ID))) AS endorsements
           FROM endorsements GROUP BY 1, 2),
r AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_RESTRIC_ID))) AS restrictions
      FROM restrictions GROUP BY 1, 2)
SELECT coalesce(e.CRASH_ID, r.CRASH_ID) AS CRASH_ID, coalesce(e.UNIT_NBR, r.UNIT_NBR) AS UNIT_NBR,
       coalesce(e.endorsements, []::VARCHAR[]) AS endorsements,
       coalesce(r.restrictions, []::VARCHAR[]) AS restrictions
FROM e FULL JOIN r ON e.CRASH_ID = r.CRASH_ID AND e.UNIT_NBR = r.UNIT_NBR
"""

# Unit columns carried into the person-vehicle table.
FACT_UNIT_COLUMNS = ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
                     "VEH_HNR_FL", "FIN_RESP_TYPE_ID", "CONTRIB_FACTR_1_ID")


def person_vehicle_facts(t: Tables) -> DataFrame:
    """Each person row paired with every unit row of its unit key (repeats multiply)."""
    persons = t["primary_person"]
    units = t["units"].select(*UNIT_KEY, *FACT_UNIT_COLUMNS)
    return persons.join(units, list(UNIT_KEY), "inner").select(*persons.columns, *FACT_UNIT_COLUMNS)


PERSON_VEHICLE_FACTS_SQL = """
SELECT p.*, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_COLOR_ID, u.VEH_LIC_STATE_ID, u.VEH_HNR_FL,
       u.FIN_RESP_TYPE_ID, u.CONTRIB_FACTR_1_ID
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def repeat_vehicles(t: Tables) -> DataFrame:
    """VINs seen in at least two crashes, with distinct crash and hit-and-run counts
    and the sorted distinct makes recorded for them."""
    units = t["units"].where(F.col("VIN").isNotNull())
    per_crash = units.groupBy("VIN", "CRASH_ID").agg(
        F.max((F.col("VEH_HNR_FL") == L.HIT_AND_RUN).cast("int")).alias("hnr"))
    counts = per_crash.groupBy("VIN").agg(
        F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("hnr"), F.lit(0)).cast("long").alias("hit_and_run"))
    makes = (units.where(F.col("VEH_MAKE_ID").isNotNull()).select("VIN", "VEH_MAKE_ID").distinct()
             .groupBy("VIN").agg(F.array_sort(F.collect_list("VEH_MAKE_ID")).alias("makes")))
    return (counts.where(F.col("crashes") >= 2).join(makes, "VIN", "left")
            .select("VIN", "crashes", "hit_and_run",
                    F.coalesce("makes", F.array().cast("array<string>")).alias("makes")))


REPEAT_VEHICLES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID)::BIGINT AS crashes,
       count(DISTINCT CRASH_ID) FILTER (WHERE VEH_HNR_FL = 'Y')::BIGINT AS hit_and_run,
       coalesce(list_sort(list_distinct(list(VEH_MAKE_ID))), []::VARCHAR[]) AS makes
FROM units WHERE VIN IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""


def current_conditions(t: Tables) -> DataFrame:
    """Per crash with a report: county, UTC year, light and weather of its highest version."""
    reports = t["crash_reports"].select("CRASH_ID", "VERSION_NBR", "CNTY_ID", "CRASH_TS",
                                        "LIGHT_COND_ID", "WTHR_COND_ID")
    return latest_by_version(reports, ["CRASH_ID"], "VERSION_NBR").select(
        "CRASH_ID", "CNTY_ID", utc_year("CRASH_TS").alias("year"), "LIGHT_COND_ID", "WTHR_COND_ID")


def speeding_charges_by_county(t: Tables) -> DataFrame:
    """Speed-related charges (CHARGE containing 'SPEED', case-sensitive; every row counts)
    and the distinct crashes carrying them, per county and UTC year of the current
    crash report.  Crashes without a report are left out."""
    per_crash = (A.speeding_charges(t).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n")))
    return (per_crash.join(current_conditions(t), "CRASH_ID")
            .groupBy("CNTY_ID", "year")
            .agg(F.sum("n").cast("long").alias("speeding_charges"), F.count(F.lit(1)).alias("crashes")))


SPEEDING_CHARGES_BY_COUNTY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT c.CNTY_ID, year(timezone('UTC', c.CRASH_TS))::INT AS year, count(*)::BIGINT AS speeding_charges,
       count(DISTINCT ch.CRASH_ID)::BIGINT AS crashes
FROM charges ch JOIN current c ON ch.CRASH_ID = c.CRASH_ID
WHERE contains(ch.CHARGE, 'SPEED')
GROUP BY 1, 2
"""


def light_weather_fatality_rates(t: Tables) -> DataFrame:
    """Per light and weather condition of the current crash report: crashes, crashes
    with a killed person, distinct killed persons and the share of fatal crashes."""
    killed = killed_persons(t).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("k"))
    return (current_conditions(t).join(killed, "CRASH_ID", "left")
            .groupBy("LIGHT_COND_ID", "WTHR_COND_ID")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.count("k").alias("fatal_crashes"),
                 F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("killed"))
            .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


LIGHT_WEATHER_FATALITY_RATES_SQL = """
WITH cur AS (
  SELECT DISTINCT r.CRASH_ID, r.LIGHT_COND_ID, r.WTHR_COND_ID FROM crash_reports r
  JOIN (SELECT CRASH_ID, max(VERSION_NBR) AS v FROM crash_reports GROUP BY 1) m
    ON r.CRASH_ID = m.CRASH_ID AND r.VERSION_NBR = m.v),
k AS (SELECT CRASH_ID, count(*) AS k FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1)
SELECT LIGHT_COND_ID, WTHR_COND_ID, count(*)::BIGINT AS crashes, count(k.k)::BIGINT AS fatal_crashes,
       coalesce(sum(k.k), 0)::BIGINT AS killed, count(k.k) / count(*) AS fatal_share
FROM cur LEFT JOIN k ON cur.CRASH_ID = k.CRASH_ID
GROUP BY 1, 2
"""


def unit_death_count_agreement(t: Tables) -> DataFrame:
    """Per make, distinct unit rows with a reported death count, and how many of them
    agree with the number of distinct killed persons recorded for the unit key."""
    killed = killed_persons(t).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("k"))
    units = t["units"].where(F.col("DEATH_CNT").isNotNull()).dropDuplicates()
    joined = units.join(killed, list(UNIT_KEY), "left").withColumn("k", F.coalesce("k", F.lit(0)))
    return joined.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("DEATH_CNT") == F.col("k"), True)).alias("agree"),
        F.count(F.when(F.col("DEATH_CNT") > F.col("k"), True)).alias("more_reported"),
        F.count(F.when(F.col("DEATH_CNT") < F.col("k"), True)).alias("fewer_reported"))


UNIT_DEATH_COUNT_AGREEMENT_SQL = """
WITH k AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS k FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR
           FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1, 2),
u AS (SELECT DISTINCT * FROM units WHERE DEATH_CNT IS NOT NULL)
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS units,
       (count(*) FILTER (WHERE u.DEATH_CNT = coalesce(k.k, 0)))::BIGINT AS agree,
       (count(*) FILTER (WHERE u.DEATH_CNT > coalesce(k.k, 0)))::BIGINT AS more_reported,
       (count(*) FILTER (WHERE u.DEATH_CNT < coalesce(k.k, 0)))::BIGINT AS fewer_reported
FROM u LEFT JOIN k ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR
GROUP BY 1
"""


def late_report_revisions(t: Tables) -> DataFrame:
    """Per UTC month of a crash's first report: crashes reported in more than one
    version, and how many of those moved to another county or speed limit between
    the first and the latest version (NULL compared as a value)."""
    reports = t["crash_reports"]
    fields = [F.col("VERSION_NBR"), F.col("CNTY_ID"), F.col("SPEED_LIMIT")]
    per_crash = reports.groupBy("CRASH_ID").agg(
        F.min(F.struct(*fields)).alias("first"), F.max(F.struct(*fields)).alias("last"),
        F.min("REPORTED_AT").alias("first_reported"))
    revised = per_crash.where(F.col("first.VERSION_NBR") != F.col("last.VERSION_NBR"))
    moved_county = ~F.col("first.CNTY_ID").eqNullSafe(F.col("last.CNTY_ID"))
    moved_limit = ~F.col("first.SPEED_LIMIT").eqNullSafe(F.col("last.SPEED_LIMIT"))
    return (revised.groupBy(utc_month("first_reported").alias("month"))
            .agg(F.count(F.lit(1)).alias("revised_crashes"),
                 F.count(F.when(moved_county, True)).alias("county_changed"),
                 F.count(F.when(moved_limit, True)).alias("speed_limit_changed")))


LATE_REPORT_REVISIONS_SQL = """
WITH v AS (SELECT CRASH_ID, min(VERSION_NBR) AS lo, max(VERSION_NBR) AS hi, min(REPORTED_AT) AS f
           FROM crash_reports GROUP BY 1 HAVING min(VERSION_NBR) <> max(VERSION_NBR)),
a AS (SELECT DISTINCT r.CRASH_ID, r.CNTY_ID, r.SPEED_LIMIT FROM crash_reports r JOIN v
      ON r.CRASH_ID = v.CRASH_ID AND r.VERSION_NBR = v.lo),
b AS (SELECT DISTINCT r.CRASH_ID, r.CNTY_ID, r.SPEED_LIMIT FROM crash_reports r JOIN v
      ON r.CRASH_ID = v.CRASH_ID AND r.VERSION_NBR = v.hi)
SELECT date_trunc('month', timezone('UTC', v.f))::DATE AS month, count(*)::BIGINT AS revised_crashes,
       (count(*) FILTER (WHERE a.CNTY_ID IS DISTINCT FROM b.CNTY_ID))::BIGINT AS county_changed,
       (count(*) FILTER (WHERE a.SPEED_LIMIT IS DISTINCT FROM b.SPEED_LIMIT))::BIGINT AS speed_limit_changed
FROM v JOIN a ON v.CRASH_ID = a.CRASH_ID JOIN b ON v.CRASH_ID = b.CRASH_ID
GROUP BY 1
"""

def speed_limit_band(col: str = "SPEED_LIMIT") -> Column:
    """'<=30', '31-45', '46-60' or '61+' for a valid limit; NULL for a missing or
    non-positive one."""
    c = F.col(col)
    return (F.when(c.isNull() | (c <= 0), F.lit(None).cast("string"))
            .when(c <= 30, "<=30").when(c <= 45, "31-45").when(c <= 60, "46-60").otherwise("61+"))


def county_speed_limit_fatality_rates(t: Tables) -> DataFrame:
    """Per county and posted speed-limit band of the current crash report: crashes,
    crashes with a killed person and the fatal share; invalid limits are left out."""
    reports = t["crash_reports"].select("CRASH_ID", "VERSION_NBR", "CNTY_ID", "SPEED_LIMIT")
    current = latest_by_version(reports, ["CRASH_ID"], "VERSION_NBR").withColumn("band", speed_limit_band())
    fatal = killed_persons(t).select("CRASH_ID").distinct().withColumn("fatal", F.lit(1))
    return (current.where(F.col("band").isNotNull()).join(fatal, "CRASH_ID", "left")
            .groupBy("CNTY_ID", F.col("band").alias("speed_limit_band"))
            .agg(F.count(F.lit(1)).alias("crashes"), F.count("fatal").alias("fatal_crashes"))
            .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


COUNTY_SPEED_LIMIT_FATALITY_RATES_SQL = """
WITH cur AS (
  SELECT DISTINCT r.CRASH_ID, r.CNTY_ID, r.SPEED_LIMIT FROM crash_reports r
  JOIN (SELECT CRASH_ID, max(VERSION_NBR) AS v FROM crash_reports GROUP BY 1) m
    ON r.CRASH_ID = m.CRASH_ID AND r.VERSION_NBR = m.v),
f AS (SELECT DISTINCT CRASH_ID FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT CNTY_ID,
       CASE WHEN SPEED_LIMIT <= 30 THEN '<=30' WHEN SPEED_LIMIT <= 45 THEN '31-45'
            WHEN SPEED_LIMIT <= 60 THEN '46-60' ELSE '61+' END AS speed_limit_band,
       count(*)::BIGINT AS crashes, count(f.CRASH_ID)::BIGINT AS fatal_crashes,
       count(f.CRASH_ID) / count(*) AS fatal_share
FROM cur LEFT JOIN f ON cur.CRASH_ID = f.CRASH_ID
WHERE SPEED_LIMIT > 0
GROUP BY 1, 2
"""


def repeat_vehicle_hit_and_run_rate(t: Tables) -> DataFrame:
    """Hit-and-run share of vehicles seen in several crashes against those seen in one.

    Per group ('repeat' for a VIN in two or more distinct crashes, 'single'
    otherwise): distinct VINs, distinct unit keys carrying them, unit keys with a
    hit-and-run row, and that share.
    """
    units = t["units"].where(F.col("VIN").isNotNull())
    per_vin = units.groupBy("VIN").agg(F.countDistinct("CRASH_ID").alias("crashes"))
    per_unit = units.groupBy("VIN", *UNIT_KEY).agg(
        F.max((F.col("VEH_HNR_FL") == L.HIT_AND_RUN).cast("int")).alias("hnr"))
    grouped = per_unit.join(per_vin, "VIN").withColumn(
        "vehicle_group", F.when(F.col("crashes") >= 2, "repeat").otherwise("single"))
    return (grouped.groupBy("vehicle_group")
            .agg(F.countDistinct("VIN").alias("vins"), F.count(F.lit(1)).alias("units"),
                 F.coalesce(F.sum("hnr"), F.lit(0)).cast("long").alias("hit_and_run_units"))
            .withColumn("hit_and_run_share", F.col("hit_and_run_units") / F.col("units")))


REPEAT_VEHICLE_HIT_AND_RUN_RATE_SQL = """
WITH u AS (SELECT * FROM units WHERE VIN IS NOT NULL),
v AS (SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM u GROUP BY 1),
k AS (SELECT VIN, CRASH_ID, UNIT_NBR, max(CASE WHEN VEH_HNR_FL = 'Y' THEN 1 ELSE 0 END) AS hnr FROM u GROUP BY 1, 2, 3)
SELECT CASE WHEN v.crashes >= 2 THEN 'repeat' ELSE 'single' END AS vehicle_group,
       count(DISTINCT k.VIN)::BIGINT AS vins, count(*)::BIGINT AS units, sum(k.hnr)::BIGINT AS hit_and_run_units,
       sum(k.hnr) / count(*) AS hit_and_run_share
FROM k JOIN v ON k.VIN = v.VIN
GROUP BY 1
"""


def zip_alcohol_trend(t: Tables) -> DataFrame:
    """Distinct persons with a driver ZIP in alcohol-involved units, per ZIP and UTC
    year of the current crash time (NULL year without a report or a time)."""
    alcohol_keys = A.alcohol_units(t).select(*UNIT_KEY).distinct()
    persons = (t["primary_person"].where(F.col("DRVR_ZIP").isNotNull())
               .select(*PERSON_KEY, "DRVR_ZIP").distinct()
               .join(alcohol_keys, list(UNIT_KEY), "left_semi"))
    times = current_crash_facts(t).select("CRASH_ID", utc_year("CRASH_TS").alias("year"))
    return (persons.join(times, "CRASH_ID", "left")
            .groupBy("DRVR_ZIP", "year").agg(F.count(F.lit(1)).alias("persons")))


ZIP_ALCOHOL_TREND_SQL = f"""
WITH {_CURRENT_SQL},
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM primary_person pp
      WHERE DRVR_ZIP IS NOT NULL AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = pp.CRASH_ID
        AND u.UNIT_NBR = pp.UNIT_NBR
        AND (u.CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
          OR u.CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
          OR u.CONTRIB_FACTR_P1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))))
SELECT p.DRVR_ZIP, year(timezone('UTC', c.CRASH_TS))::INT AS year, count(*)::BIGINT AS persons
FROM p LEFT JOIN current c ON p.CRASH_ID = c.CRASH_ID
GROUP BY 1, 2
"""


def night_alcohol_share_by_county(t: Tables) -> DataFrame:
    """Per county of the current crash report: night-time crashes (light condition
    starting with 'DARK', case-sensitive), those with an alcohol-involved unit, and
    that share.  Crashes without a report or a light condition are left out."""
    night = (current_conditions(t).where(F.col("LIGHT_COND_ID").startswith("DARK"))
             .select("CRASH_ID", "CNTY_ID"))
    alcohol = A.alcohol_units(t).select("CRASH_ID").distinct().withColumn("alcohol", F.lit(1))
    return (night.join(alcohol, "CRASH_ID", "left")
            .groupBy("CNTY_ID")
            .agg(F.count(F.lit(1)).alias("night_crashes"), F.count("alcohol").alias("alcohol_crashes"))
            .withColumn("alcohol_share", F.col("alcohol_crashes") / F.col("night_crashes")))


NIGHT_ALCOHOL_SHARE_BY_COUNTY_SQL = """
WITH cur AS (
  SELECT DISTINCT r.CRASH_ID, r.CNTY_ID, r.LIGHT_COND_ID FROM crash_reports r
  JOIN (SELECT CRASH_ID, max(VERSION_NBR) AS v FROM crash_reports GROUP BY 1) m
    ON r.CRASH_ID = m.CRASH_ID AND r.VERSION_NBR = m.v),
a AS (SELECT DISTINCT CRASH_ID FROM units
      WHERE CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
         OR CONTRIB_FACTR_2_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
         OR CONTRIB_FACTR_P1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING'))
SELECT cur.CNTY_ID, count(*)::BIGINT AS night_crashes, count(a.CRASH_ID)::BIGINT AS alcohol_crashes,
       count(a.CRASH_ID) / count(*) AS alcohol_share
FROM cur LEFT JOIN a ON cur.CRASH_ID = a.CRASH_ID
WHERE starts_with(cur.LIGHT_COND_ID, 'DARK')
GROUP BY 1
"""
