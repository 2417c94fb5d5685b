"""Data-quality checks and profiles of the extracts.

The analyses assume things the extracts do not enforce: that the unit key is
unique, that every person has a unit, that labels are spelled one way.  These
jobs measure how far the data departs from that, and offer the cleaned or
completed inputs (distinct rows, inferred makes, validated crash reports).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.functions.predicates import none_of
from crashlens.operators.relational import top_per_group
from crashlens.sources.tables import CRASH_TABLES, PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and strings compare exactly.

    Planned as an aggregate on all columns with a map-side partial step, so a
    row repeated many times is collapsed in each task before the shuffle.
    """
    return df.dropDuplicates()


def distinct_persons(t: Tables) -> DataFrame:
    """The person extract without exact repeated rows."""
    return distinct_rows(t["primary_person"])


DISTINCT_PERSONS_SQL = "SELECT DISTINCT * FROM primary_person"


def units_key_conflicts(t: Tables) -> DataFrame:
    """Unit keys carrying at least two distinct rows: total rows and distinct versions."""
    units = t["units"]
    per_row = units.groupBy(*units.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(*UNIT_KEY)
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


UNITS_KEY_CONFLICTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT *, count(*) AS n FROM units GROUP BY ALL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def orphan_persons(t: Tables) -> DataFrame:
    """Person keys whose unit key has no units row, with their row count and whether
    the crash itself appears in units."""
    units = t["units"]
    persons = t["primary_person"].groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("rows"))
    known_crashes = units.select("CRASH_ID").distinct().withColumn("_known", F.lit(True))
    return (persons.join(units.select(*UNIT_KEY).distinct(), list(UNIT_KEY), "left_anti")
            .join(known_crashes, "CRASH_ID", "left")
            .select(*PERSON_KEY, "rows", F.coalesce("_known", F.lit(False)).alias("crash_known")))


ORPHAN_PERSONS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, count(*)::BIGINT AS rows,
       EXISTS (SELECT 1 FROM units u2 WHERE u2.CRASH_ID = p.CRASH_ID) AS crash_known
FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY 1, 2, 3
"""

# Free-text and identifier columns of units that are not coded labels.
_NOT_LABELS = ("VIN", "OWNR_ZIP")


def label_columns(df: DataFrame) -> list[str]:
    """String columns of units that hold coded labels."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in _NOT_LABELS]


def unit_label_counts(t: Tables) -> DataFrame:
    """Every (label column, value) of units with its row count; NULL is a value.

    The columns are unpivoted into (column_name, value) rows and counted in one
    pass; the partial aggregate keeps one row per distinct label per task.
    """
    units = t["units"]
    cols = label_columns(units)
    long = units.select(*cols).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


UNIT_LABEL_COLUMNS = ("UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VEH_COLOR_ID",
                      "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
                      "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
                      "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")

UNIT_LABEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows FROM units GROUP BY {c}"
    for c in UNIT_LABEL_COLUMNS)


def _missing_counts(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, NULLs and placeholder labels, from one scan."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), True)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(f.name).isin(list(L.PLACEHOLDERS)), True)).alias(f"p_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"p_{f.name}"))
    wide = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                 F.col(f"p_{c}").alias("placeholders"))
        for c in df.columns])).alias("c")
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), per_column).select(
        "table_name", "c.column_name", "rows", F.col("c.nulls").cast("long").alias("nulls"),
        F.col("c.placeholders").cast("long").alias("placeholders"))


def missing_value_profile(t: Tables, names=CRASH_TABLES) -> DataFrame:
    """Per table and column: row count, NULLs and placeholder labels ('NA', 'UNKNOWN',
    'NOT REPORTED', exact)."""
    out = None
    for name in names:
        part = _missing_counts(name, t[name])
        out = part if out is None else out.unionByName(part)
    return out


def missing_value_profile_sql(schemas: Mapping[str, T.StructType]) -> str:
    """The profile as SQL, generated from the table schemas."""
    parts = []
    for name, schema in schemas.items():
        for f in schema.fields:
            ph = (f"count(*) FILTER (WHERE {f.name} IN ('NA', 'UNKNOWN', 'NOT REPORTED'))"
                  if isinstance(f.dataType, T.StringType) else "0")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*)::BIGINT AS rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS nulls, ({ph})::BIGINT AS placeholders "
                         f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


def usable_make(col: str = "VEH_MAKE_ID") -> Column:
    """A make that names the maker: not NULL, 'NA', 'UNKNOWN' or 'OTHER (EXPLAIN IN NARRATIVE)'."""
    return none_of(col, L.UNUSABLE_MAKE)


def fill_missing_makes(t: Tables) -> DataFrame:
    """Units with a VIN but no usable make, with the make most often recorded for the
    VIN's three-character maker prefix (ties to the first by name; NULL if none)."""
    units = t["units"].where(F.col("VIN").isNotNull()).withColumn("_prefix", F.substring("VIN", 1, 3))
    by_prefix = (units.where(usable_make())
                 .groupBy("_prefix", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n")))
    inferred = top_per_group(by_prefix, ["_prefix"], "n", ["VEH_MAKE_ID"]).select(
        "_prefix", F.col("VEH_MAKE_ID").alias("inferred_make"))
    missing = units.where(~F.coalesce(usable_make(), F.lit(False)))
    return (missing.join(inferred, "_prefix", "left")
            .select("CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "inferred_make"))


FILL_MISSING_MAKES_SQL = """
WITH u AS (SELECT *, substr(VIN, 1, 3) AS prefix FROM units WHERE VIN IS NOT NULL),
c AS (SELECT prefix, VEH_MAKE_ID, count(*) AS n FROM u
      WHERE VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER (EXPLAIN IN NARRATIVE)') GROUP BY 1, 2),
best AS (SELECT prefix, VEH_MAKE_ID AS inferred_make FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, VEH_MAKE_ID) AS rn FROM c) WHERE rn = 1)
SELECT u.CRASH_ID, u.UNIT_NBR, u.VIN, u.VEH_MAKE_ID, best.inferred_make
FROM u LEFT JOIN best ON u.prefix = best.prefix
WHERE u.VEH_MAKE_ID IS NULL OR u.VEH_MAKE_ID IN ('NA', 'UNKNOWN', 'OTHER (EXPLAIN IN NARRATIVE)')
"""


def crash_report_problem(df: DataFrame) -> Column:
    """The first failed check of a crash report row, or NULL when it passes.

    Checks, in order: no crash time; reported before the crash; latitude and
    longitude both exactly 0.0; a speed limit of 0 or below.  NULL coordinates
    or speed limit pass.
    """
    return (F.when(F.col("CRASH_TS").isNull(), F.lit("no_crash_time"))
            .when(F.col("REPORTED_AT") < F.col("CRASH_TS"), F.lit("reported_before_crash"))
            .when((F.col("LATITUDE") == 0.0) & (F.col("LONGITUDE") == 0.0), F.lit("zero_location"))
            .when(F.col("SPEED_LIMIT") <= 0, F.lit("bad_speed_limit")))


def checked_crash_reports(t: Tables) -> DataFrame:
    """Every crash report row with the reason it fails validation (NULL when it passes)."""
    reports = t["crash_reports"]
    return reports.withColumn("reason", crash_report_problem(reports))


QUARANTINE_CRASH_REPORTS_SQL = """
SELECT CRASH_ID, VERSION_NBR,
  CASE WHEN CRASH_TS IS NULL THEN 'no_crash_time'
       WHEN REPORTED_AT < CRASH_TS THEN 'reported_before_crash'
       WHEN LATITUDE = 0.0 AND LONGITUDE = 0.0 THEN 'zero_location'
       WHEN SPEED_LIMIT <= 0 THEN 'bad_speed_limit' END AS reason
FROM crash_reports
"""
