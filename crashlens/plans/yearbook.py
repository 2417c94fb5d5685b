"""Tables for a yearbook: casualties with all subtotals, severity by speed limit, and charges by age."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.time import utc_year
from crashlens.plans.crashes import current_crash_facts, latest_crash_reports
from crashlens.sources.tables import PERSON_KEY

Tables = Mapping[str, DataFrame]

# Charge families: the first whose text a charge contains.
CHARGE_FAMILIES = {"speed": ("SPEED",), "alcohol": ("INTOXICAT", "DWI"), "licence": ("LICENSE",), "insurance": ("INSURANCE", "FINANCIAL RESPONSIBILITY")}


def casualty_cube(t: Tables) -> DataFrame:
    """Crashes, persons and deaths by county, year and kind of road user, with every subtotal.

    Persons are first added up per crash and kind, so that the eight groupings work on fewer rows.
    """
    keys = ["CNTY_ID", "year", "PRSN_TYPE_ID"]
    crashes = current_crash_facts(t).select("CRASH_ID", "CNTY_ID", utc_year("CRASH_TS").alias("year"))
    killed = F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == L.KILLED, 1)).alias("killed")
    persons = t["primary_person"].distinct().groupBy("CRASH_ID", "PRSN_TYPE_ID").agg(F.count(F.lit(1)).alias("persons"), killed)
    flags = [F.grouping(key).cast("boolean").alias(flag) for key, flag in zip(keys, ("all_counties", "all_years", "all_types"))]
    return persons.join(crashes, "CRASH_ID").cube(*keys).agg(
        *flags, F.countDistinct("CRASH_ID").alias("crashes"), F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))


def _union_of_groupings() -> str:
    parts = []
    for chosen in range(8):
        kept = [chosen >> i & 1 for i in range(3)]
        columns = [name if keep else f"NULL AS {name}" for name, keep in zip(("CNTY_ID", "year", "PRSN_TYPE_ID"), kept)]
        parts.append(f"SELECT {', '.join(columns)}, {', '.join(str(not keep) for keep in kept)}, count(DISTINCT CRASH_ID), count(*), "
                     f"count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') FROM p GROUP BY {', '.join(['CRASH_ID IS NULL', *(n for n, k in zip(('CNTY_ID', 'year', 'PRSN_TYPE_ID'), kept) if k)])}")
    return " UNION ALL ".join(parts)


_CURRENT = "current AS (SELECT DISTINCT ON (CRASH_ID) * FROM crash_reports ORDER BY CRASH_ID, VERSION_NBR DESC)"

CASUALTY_CUBE_SQL = f"""
WITH {_CURRENT}, p AS (SELECT a.*, c.CNTY_ID, year(timezone('UTC', c.CRASH_TS)) AS year FROM (SELECT DISTINCT * FROM primary_person) a JOIN current c USING (CRASH_ID))
{_union_of_groupings()}
"""


def severity_by_speed_limit(t: Tables) -> DataFrame:
    """Persons per injury severity and band of ten of the posted speed limit, and their share of the band."""
    limits = latest_crash_reports(t).where("SPEED_LIMIT > 0").select("CRASH_ID", (F.floor(F.col("SPEED_LIMIT") / 10) * 10).cast("int").alias("limit_from"))
    persons = t["primary_person"].distinct().join(limits, "CRASH_ID").groupBy("limit_from", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("persons"))
    bands = persons.groupBy("limit_from").agg(F.sum("persons").alias("_all"))
    return persons.join(bands, "limit_from").select("limit_from", "PRSN_INJRY_SEV_ID", "persons", (F.col("persons") / F.col("_all")).alias("share"))


SEVERITY_BY_SPEED_LIMIT_SQL = f"""
WITH {_CURRENT}, p AS (SELECT (c.SPEED_LIMIT // 10 * 10)::INT AS b, a.PRSN_INJRY_SEV_ID AS s FROM (SELECT DISTINCT * FROM primary_person) a
  JOIN current c USING (CRASH_ID) WHERE c.SPEED_LIMIT > 0)
SELECT b, s, count(*), count(*) / sum(count(*)) OVER (PARTITION BY b) FROM p GROUP BY b, s
"""


def driver_age_charge_rates(t: Tables) -> DataFrame:
    """Charges per driver by age band of ten years and family of charge; every band has a row for each family."""
    drivers = t["primary_person"].where(F.col("PRSN_TYPE_ID") == L.DRIVER).select(*PERSON_KEY, "PRSN_AGE").distinct().select(
        *PERSON_KEY, (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_from"))
    family = F.lit("other")
    for name, texts in reversed(CHARGE_FAMILIES.items()):
        fits = F.lit(False)
        for text in texts:
            fits = fits | F.coalesce(F.contains("CHARGE", F.lit(text)), F.lit(False))
        family = F.when(fits, name).otherwise(family)
    filed = t["charges"].distinct().groupBy(*PERSON_KEY, family.alias("family")).agg(F.count(F.lit(1)).alias("charges"))
    bands = drivers.groupBy("age_from").agg(F.count(F.lit(1)).alias("drivers"))
    every = bands.select("age_from", F.explode(F.array(*map(F.lit, [*CHARGE_FAMILIES, "other"]))).alias("family"), "drivers", F.lit(0).cast("long").alias("charges"))
    charged = drivers.join(filed, list(PERSON_KEY)).select("age_from", "family", F.lit(0).cast("long").alias("drivers"), "charges")
    return every.unionByName(charged).groupBy("age_from", "family").agg(F.sum("drivers").alias("drivers"), F.sum("charges").alias("charges")).withColumn(
        "rate", F.col("charges") / F.col("drivers"))


DRIVER_AGE_CHARGE_RATES_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE, (floor(PRSN_AGE / 10) * 10)::INT AS a FROM primary_person WHERE PRSN_TYPE_ID = 'DRIVER'),
c AS (SELECT *, CASE WHEN CHARGE LIKE '%SPEED%' THEN 'speed' WHEN CHARGE LIKE '%INTOXICAT%' OR CHARGE LIKE '%DWI%' THEN 'alcohol' WHEN CHARGE LIKE '%LICENSE%' THEN 'licence'
  WHEN CHARGE LIKE '%INSURANCE%' OR CHARGE LIKE '%FINANCIAL RESPONSIBILITY%' THEN 'insurance' ELSE 'other' END AS f FROM (SELECT DISTINCT * FROM charges)),
b AS (SELECT a, count(*) AS n FROM d GROUP BY a),
x AS (SELECT a, f, count(*) AS n FROM d JOIN c USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY a, f)
SELECT b.a, f.f, b.n, coalesce(x.n, 0), coalesce(x.n, 0) / b.n
FROM b CROSS JOIN (VALUES ('speed'), ('alcohol'), ('licence'), ('insurance'), ('other')) f(f) LEFT JOIN x ON x.a IS NOT DISTINCT FROM b.a AND x.f = f.f
"""
