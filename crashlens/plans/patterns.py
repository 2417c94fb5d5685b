"""Patterns across crashes: places and times where they cluster, factors that go with
deaths, and unit records that look wrong.

Crash time, county and position come from the current version of each report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.predicates import all_equal, contains_text, one_of
from crashlens.functions.time import utc_year
from crashlens.plans.crashes import current_crash_facts, latest_crash_reports
from crashlens.sources.tables import UNIT_KEY

Tables = Mapping[str, DataFrame]

FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def crash_hotspots(t: Tables, cells_a_degree: int = 16) -> DataFrame:
    """Crashes per map cell and how unusual the cell's surroundings are (Getis-Ord Gi*).

    Positions that are missing, outside the map or exactly (0, 0) are left out.
    The score is NULL where the cells do not differ or all are neighbours.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    on_map = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    cells = (latest_crash_reports(t).where(on_map)
             .groupBy(F.floor(lat * cells_a_degree).cast("int").alias("lat_cell"),
                      F.floor(lon * cells_a_degree).cast("int").alias("lon_cell"))
             .agg(F.count(F.lit(1)).alias("crashes")))
    x = F.col("crashes").cast("double")
    n, mean, squares = cells.agg(F.count(F.lit(1)), F.avg(x), F.avg(x * x)).first()
    spread = max((squares or 0.0) - (mean or 0.0) ** 2, 0.0) ** 0.5
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    around = (cells.withColumn("step", steps)
              .groupBy((F.col("lat_cell") + F.col("step.i")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.j")).alias("lon_cell"))
              .agg(F.count(F.lit(1)).alias("w"), F.sum("crashes").alias("total")))
    w = F.col("w").cast("double")
    score = (F.col("total") - w * F.lit(mean)) / (F.lit(spread) * F.sqrt((n * w - w * w) / (n - 1))) if n > 1 and spread > 0 else F.lit(None)
    return cells.join(around, ["lat_cell", "lon_cell"]).select(
        "lat_cell", "lon_cell", "crashes", F.when(F.col("w") < n, score).cast("double").alias("z"))


def secondary_crashes(t: Tables, within_seconds: int = 7200) -> DataFrame:
    """Crashes that follow another one on the same road within two hours, with the latest one before.

    Times are cut into spans of that length.  A crash only needs those of its own
    span and the one before, so a busy road is spread over many tasks.
    """
    span = within_seconds * 1_000_000
    road = ["CNTY_ID", "RPT_STREET_NAME"]
    crashes = latest_crash_reports(t).dropna(subset=[*road, "CRASH_TS"]).select(*road, "CRASH_ID", F.unix_micros("CRASH_TS").alias("at"))
    times = crashes.groupBy(*road, "at").agg(F.min("CRASH_ID").alias("first_id"))
    own = F.floor(F.col("at") / span)
    seen = times.withColumn("span", F.explode(F.array(own, own + 1)))
    before = Window.partitionBy(*road, "span").orderBy("at").rowsBetween(-1, -1)
    linked = (seen.withColumn("before", F.max(F.struct("at", "first_id")).over(before)).where(F.col("span") == own)
              .where(F.col("at") - F.col("before.at") <= span))
    return crashes.join(linked.select(*road, "at", "before"), [*road, "at"]).select(
        "CRASH_ID", F.col("before.first_id").alias("primary_id"), ((F.col("at") - F.col("before.at")) / 1e6).alias("gap_seconds"))


def factor_pair_fatality(t: Tables) -> DataFrame:
    """Pairs of contributing factors of one unit: units, fatal units, and their share against that of all units."""
    labels = F.array_distinct(F.flatten(F.collect_set(F.array(*FACTOR_COLUMNS))))
    units = t["units"].groupBy(*UNIT_KEY).agg(F.array_sort(F.filter(labels, lambda x: x != "NA")).alias("factors"))
    killed = t["primary_person"].where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select(*UNIT_KEY, F.lit(1).alias("fatal")).distinct()
    units = units.join(killed, list(UNIT_KEY), "left")
    n, fatal = units.agg(F.count(F.lit(1)), F.sum("fatal")).first()
    pairs = (units.withColumn("factor_a", F.explode("factors")).withColumn("factor_b", F.explode("factors"))
             .where("factor_a < factor_b").groupBy("factor_a", "factor_b")
             .agg(F.count(F.lit(1)).alias("units"), F.count("fatal").alias("fatal_units")))
    return pairs.withColumn("lift", (F.col("fatal_units") / F.col("units") / F.lit(fatal / n if fatal else None)).cast("double"))


def unit_person_count_outliers(t: Tables, registry: DataFrame, persons_a_vehicle: int = 5, over_seats: int = 2) -> DataFrame:
    """Units with far more person rows than the crash has vehicles, or than the vehicle has seats."""
    units = t["units"].select(*UNIT_KEY).distinct()
    persons = t["primary_person"].groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("person_rows"), F.countDistinct("PRSN_NBR").alias("persons"))
    vehicles = units.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("vehicles"))
    seats = registry.where("SEAT_CNT > 0").groupBy("VIN").agg(F.max("SEAT_CNT").alias("seats"))
    seats = t["units"].select(*UNIT_KEY, "VIN").join(seats, "VIN").groupBy(*UNIT_KEY).agg(F.max("seats").alias("seats"))
    found = units.join(persons, list(UNIT_KEY)).join(vehicles, "CRASH_ID").join(seats, list(UNIT_KEY), "left")
    return found.select(
        *UNIT_KEY, "person_rows", "persons", "vehicles", "seats",
        (F.col("person_rows") > persons_a_vehicle * F.col("vehicles")).alias("over_vehicles"),
        F.coalesce(F.col("person_rows") >= F.col("seats") + over_seats, F.lit(False)).alias("over_seats")).where("over_vehicles OR over_seats")


def crash_report_by_year(t: Tables) -> DataFrame:
    """The four scalar analyses per UTC year of the crash; NULL for crashes without a report or a time."""
    killed = t["primary_person"].where(all_equal({"PRSN_GNDR_ID": L.MALE, "PRSN_INJRY_SEV_ID": L.KILLED}))
    licensed = t["primary_person"].where(one_of("DRVR_LIC_TYPE_ID", L.LICENSED)).select(*UNIT_KEY).distinct()
    fled = t["units"].where(F.col("VEH_HNR_FL") == L.HIT_AND_RUN).select(*UNIT_KEY).distinct()
    undamaged = t["damages"].where(F.col("DAMAGED_PROPERTY") == L.NO_PROPERTY_DAMAGE).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    severe = (one_of("VEH_DMAG_SCL_1_ID", L.SEVERE_DAMAGE) | one_of("VEH_DMAG_SCL_2_ID", L.SEVERE_DAMAGE)) & one_of("FIN_RESP_TYPE_ID", L.INSURED)
    count = F.count(F.lit(1)).alias("value")
    answers = {
        1: killed.groupBy("CRASH_ID").count().where("count > 2").select("CRASH_ID", F.lit(1).cast("long").alias("value")),
        2: t["units"].where(contains_text("VEH_BODY_STYL_ID", L.MOTORCYCLE)).groupBy("CRASH_ID").agg(count),
        4: fled.join(licensed, list(UNIT_KEY)).groupBy("CRASH_ID").agg(count),
        9: t["units"].where(severe).join(undamaged, "CRASH_ID").groupBy("CRASH_ID").agg(F.sum("n").alias("value"))}
    years = current_crash_facts(t).select("CRASH_ID", utc_year("CRASH_TS").alias("year"))
    crashes = years.select("CRASH_ID")
    for name in ("units", "primary_person", "damages"):
        crashes = crashes.unionByName(t[name].select("CRASH_ID"))
    # Every year gets a zero for each analysis, so that no year is missing.
    rows = (crashes.distinct().join(years, "CRASH_ID", "left").select("year").distinct()
            .select("year", F.explode(F.array(*map(F.lit, answers))).alias("analysis_no"), F.lit(0).cast("long").alias("value")))
    for number, answer in answers.items():
        rows = rows.unionByName(answer.join(years, "CRASH_ID", "left").select("year", F.lit(number).alias("analysis_no"), "value"))
    return rows.groupBy("year", "analysis_no").agg(F.sum("value").alias("value"))


def public_person_release(t: Tables, smallest_group: int = 10) -> DataFrame:
    """Persons and killed persons by age band, gender, ethnicity and area, for publication.

    Areas of small groups are merged, and groups still small are left out.
    """
    group = ["age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]
    sizes = [F.sum("persons").alias("persons"), F.sum("killed").alias("killed")]
    persons = t["primary_person"].distinct().select(
        (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_from"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.substring("DRVR_ZIP", 1, 3).alias("zip3"), F.lit(1).alias("persons"),
        F.coalesce((F.col("PRSN_INJRY_SEV_ID") == L.KILLED).cast("int"), F.lit(0)).alias("killed"))
    by_area = persons.groupBy(*group).agg(*sizes)
    merged = by_area.withColumn("zip3", F.when(F.col("persons") >= smallest_group, F.col("zip3")))
    return merged.groupBy(*group).agg(*sizes).where(F.col("persons") >= smallest_group)


def crash_report_history(t: Tables) -> DataFrame:
    """The period in which each report version was the current one; versions that never were are left out."""
    reports = t["crash_reports"].dropDuplicates(["CRASH_ID", "VERSION_NBR"])
    higher = Window.partitionBy("CRASH_ID").orderBy(F.desc("VERSION_NBR")).rowsBetween(Window.unboundedPreceding, -1)
    periods = reports.withColumn("valid_to", F.min("REPORTED_AT").over(higher)).withColumnRenamed("REPORTED_AT", "valid_from")
    kept = periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    others = [c for c in t["crash_reports"].columns if c not in ("CRASH_ID", "VERSION_NBR", "REPORTED_AT")]
    return kept.select("CRASH_ID", "VERSION_NBR", "valid_from", "valid_to", *others)


def reports_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The crash table as it stood at a timestamp: one row per crash reported by then."""
    at = F.to_timestamp(F.lit(moment))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
